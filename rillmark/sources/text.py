"""Text line sources for files and sockets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace, url_decode

from rillmark.operators.unions import union_all
from rillmark.sources.hidden_text import read_hidden_lines, stream_hidden_lines


def _file_name() -> Column:
    # Spark returns URI-encoded names. Escape literal plus signs so they aren't decoded as spaces.
    return url_decode(replace(col("_metadata.file_name"), lit("+"), lit("%2B"))).alias(
        "file_name"
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, or all files under a directory, as one ``file_name`` and ``raw_line`` row per line.

    Compressed files are detected by extension and can be mixed with uncompressed ones. Only writers'
    marker and temporary files are skipped. A single leading byte order mark (U+FEFF) is stripped from each file.
    """
    text_df = spark.read.option("recursiveFileLookup", True).text(path)
    return union_all(
        text_df.select(_file_name(), col("value").alias("raw_line")),
        read_hidden_lines(spark, path),
    )


def stream_lines(
    spark: SparkSession, folder: str, *, include_hidden: bool = True
) -> DataFrame:
    """Stream lines from the files in a directory, including files moved into it later.

    ``include_hidden`` requires a file system that Arrow can access; disable it otherwise.
    """
    text_df = spark.readStream.option("recursiveFileLookup", True).text(folder)
    lines_df = text_df.select(_file_name(), col("value").alias("raw_line"))
    return (
        union_all(lines_df, stream_hidden_lines(spark, folder))
        if include_hidden
        else lines_df
    )


def stream_socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Stream lines from a socket with their arrival timestamps. They can't be replayed after a failure."""
    lines_df = (
        spark.readStream.format("socket")
        .options(host=host, port=port, includeTimestamp=True)
        .load()
    )
    return lines_df.select(
        col("timestamp").alias("arrival_ts"), col("value").alias("raw_line")
    )
