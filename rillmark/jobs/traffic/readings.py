"""Parsing and validation of sensor lines in the format ``sensor,vehicles``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, split, when

from rillmark.functions.text import parse_integer
from rillmark.operators import decoding
from rillmark.sources.tables import read_table

LINES = "traffic_lines"


def decode_readings(lines: DataFrame, *, strict: bool = False) -> DataFrame:
    """Add a validation verdict to each line, and parse valid lines into ``sensor_id`` and ``vehicles``.

    A line is valid if its second comma-separated field is a plain 32-bit integer. The first
    field is used verbatim as the sensor id, and extra fields are ignored.
    """
    tokens = split("raw_line", ",", 3)
    parsed = lines.withColumns(
        {"sensor_id": tokens[0], "vehicles": parse_integer(get(tokens, 1), "int")}
    )
    verdict = when(col("vehicles").isNull(), "bad_count").otherwise(decoding.OK)
    fields = {name: col(name) for name in ("sensor_id", "vehicles")}
    return decoding.with_verdict(parsed, verdict, col("raw_line"), fields, strict).drop(
        "raw_line"
    )


def get_valid_readings(lines: DataFrame) -> DataFrame:
    return decoding.get_accepted_rows(decode_readings(lines))


def traffic_parse(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse sensor lines into typed columns and flag invalid ones. With ``strict``, an invalid line fails the job."""
    decoded = decode_readings(read_table(spark, data_dir, LINES), strict=strict)
    return decoded.select(
        "seq",
        (col(decoding.VERDICT) == decoding.OK).alias("is_valid"),
        "sensor_id",
        "vehicles",
    )
