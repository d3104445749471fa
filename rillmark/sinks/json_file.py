"""Sink that keeps the latest document, such as chart data, in a single small JSON file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from rillmark.storage import SharedPath


class LatestJsonFileSink:
    """Writes the latest ``document`` to a file, ordered by the integer ``as_of`` column.

    The latest ``as_of`` is stored in a sidecar file, so an older document never overwrites a newer
    one, even when a job reprocesses its input from the beginning.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.file = SharedPath(spark, path)
        self._stamp = SharedPath(spark, f"{path}.as-of")

    def as_of(self) -> int | None:
        return int(self._stamp.read_text()) if self._stamp.exists() else None

    def write(self, df: DataFrame, batch_id: int) -> None:
        latest_row = df.orderBy(desc("as_of")).first()
        published_as_of = self.as_of()
        if latest_row is not None and (
            published_as_of is None or latest_row.as_of >= published_as_of
        ):
            self._stamp.write_text(str(latest_row.as_of))
            self.file.write_text(f"{latest_row.document}\n")

    def read(self) -> DataFrame:
        """Return the file's ``as_of`` and ``document``, or an empty DataFrame if nothing has been published."""
        text_df = self.spark.read.text([self.file.path] if self.file.exists() else [])
        return text_df.select(
            lit(self.as_of()).cast("bigint").alias("as_of"),
            col("value").alias("document"),
        )
