"""Write lines of UTF-8 text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    shiftleft,
    spark_partition_id,
    when,
)

from rillmark.storage import SharedPath


def escape_leading_bom(line: Column, is_first_line: Column) -> Column:
    """Prepend a BOM if a file's first line starts with U+FEFF, which readers would otherwise strip."""
    return when(
        is_first_line & line.startswith("\ufeff"), concat(lit("\ufeff"), line)
    ).otherwise(line)


def write_lines(
    lines_df: DataFrame,
    path: str,
    *,
    writers: int | None = None,
    overwrite: bool = False,
) -> None:
    """Write a single text column to a folder, with one file per writer. Nothing is quoted or escaped."""
    partitioned_df = (lines_df.repartition(writers) if writers else lines_df).toDF(
        "line"
    )
    is_first_line = monotonically_increasing_id() == shiftleft(
        spark_partition_id().cast("bigint"), 33
    )
    writer = partitioned_df.select(escape_leading_bom(col("line"), is_first_line)).write
    writer.mode("overwrite" if overwrite else "errorifexists").text(path)


def write_and_count_lines(lines_df: DataFrame, path: str) -> int:
    """Write lines and return the line count observed during the write.

    The metric is collected in the write stage, where Spark counts each partition once regardless
    of task retries.
    """
    observation = Observation()
    write_lines(lines_df.observe(observation, count("*").alias("lines")), path)
    return observation.get["lines"]


class TextFolderSink:
    """Writes a stream's lines exactly once, with one subfolder per batch."""

    def __init__(self, spark: SparkSession, path: str, *, writers: int | None = None):
        self.folder = SharedPath(spark, path)
        self.writers = writers

    def start_over(self) -> None:
        """Clear the folder by writing an empty DataFrame in overwrite mode."""
        empty_writer = (
            self.folder.spark.range(0)
            .selectExpr("'' AS value", "id AS batch")
            .write.partitionBy("batch")
        )
        empty_writer.mode("overwrite").option("partitionOverwriteMode", "static").text(
            self.folder.path
        )

    def write(self, df: DataFrame, batch_id: int) -> None:
        (self.folder / f"batch={batch_id}").create_once(
            lambda tmp_dir: write_lines(df, tmp_dir, writers=self.writers)
        )
