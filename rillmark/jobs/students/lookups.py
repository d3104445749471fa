"""Lookup joins that enrich exam scores with student names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    max_by,
    monotonically_increasing_id,
    regexp_extract,
    struct,
)

from rillmark.functions.text import unquote
from rillmark.operators.joins import lookup_with_defaults
from rillmark.sinks.text import write_lines
from rillmark.sources.tables import read_table

NAME_ENTRY_PATTERN = r"(?s)\A([0-9]{1,18}),(.*)\z"


def join_student_names(scores: DataFrame, names: DataFrame) -> DataFrame:
    """Replace each score's student id with the name, or with an empty string if the student is unknown."""
    return lookup_with_defaults(
        scores, names, "student_id", {"student_name": ""}
    ).select("student_name", "subject", "score")


def read_name_file(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Parse a file of lines such as ``7, "Ada"`` and return the names and the malformed lines.

    Duplicate ids are resolved by keeping the last entry in the file.
    """
    # Splits are ordered by their offset and read sequentially, so this preserves the file's line order.
    position = struct(
        "_metadata.file_block_start", monotonically_increasing_id()
    ).alias("position")
    lines = spark.read.text(path)
    is_valid = col("value").rlike(NAME_ENTRY_PATTERN)
    student_id = (
        regexp_extract("value", NAME_ENTRY_PATTERN, 1)
        .cast("bigint")
        .alias("student_id")
    )
    name = max_by(
        unquote(regexp_extract("value", NAME_ENTRY_PATTERN, 2)), "position"
    ).alias("student_name")
    return lines.where(is_valid).select("value", position).groupBy(student_id).agg(
        name
    ), lines.where(~is_valid)


def join_student_names_from_file(
    scores: DataFrame, path: str, rejects_path: str
) -> DataFrame:
    """Join scores to the names in a lookup file, and write its malformed lines to a new directory."""
    names, malformed_lines = read_name_file(scores.sparkSession, path)
    write_lines(malformed_lines, rejects_path)
    return join_student_names(scores, names)


def score_name_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every exam score with the student's name from the students table."""
    return join_student_names(
        read_table(spark, data_dir, "student_scores"),
        read_table(spark, data_dir, "students"),
    )
