"""Replay stored tables as streams."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, unix_micros
from pyspark.sql.types import StructType, TimestampType

from rillmark.plans.sizing import MIN_TASK_BYTES, estimate_size_bytes, get_parallelism
from rillmark.plans.spans import estimate_range_bounds, find_range_index
from rillmark.storage import SharedPath, work_root

# Minimum number of micro-batches per replay. Larger inputs use more.
MIN_BATCHES_SETTING = "spark.rillmark.replay.minBatches"
# Target number of stored bytes per task in each micro-batch.
TASK_BYTES_SETTING = "spark.rillmark.replay.bytesPerTask"
# Delete consumed slices synchronously so that cleanup does not race with file listing.
REPLAY_SETTINGS = {"spark.sql.streaming.fileSource.cleaner.numThreads": "0"}


def batch_count(spark: SparkSession, stored_bytes: int) -> int:
    batch_bytes = int(
        spark.conf.get(TASK_BYTES_SETTING, str(128 * 2**20))
    ) * get_parallelism(spark)
    return max(
        int(spark.conf.get(MIN_BATCHES_SETTING, "2")),
        math.ceil(stored_bytes / batch_bytes),
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: str | StructType
) -> DataFrame:
    """Stream a Parquet file or folder in place, in batches of whole files with no ordering guarantee."""
    stored_bytes = estimate_size_bytes(spark.read.schema(schema).parquet(path))
    location = SharedPath(spark, path)
    # The file stream source only accepts a single file as a glob pattern.
    pattern = f"{location.parent}/{{{location.name}}}" if location.is_file() else path
    batch_bytes = stored_bytes // batch_count(spark, stored_bytes) + 1
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(pattern)
    )


def stream_folder(
    spark: SparkSession, folder: str, schema: str | StructType
) -> DataFrame:
    """Stream the Parquet files under a folder, reading all new files in each micro-batch.

    This preserves ordering for data that is committed one complete subfolder at a time, such as an
    ``AppendTable``.
    """
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(folder)
    )


class Replay:
    """Replays a stored table to a single ``stream``, in slices of ascending ``order``.

    Rows with the same ``order`` value share a slice. Entering the context stages the selected columns
    in shared storage, using one shuffle that assigns each file to one task, so the file count scales
    with data size. Slices are deleted once consumed, and any that remain are deleted on exit.
    """

    def __init__(self, table: DataFrame, order: str, columns: Sequence[str]):
        self._table = table
        self._order = order
        self._rows = table.select(order, *columns)
        self._copy = work_root(table.sparkSession).new_child("replay")
        self._staged, self._delivered = self._copy / "staged", self._copy / "delivered"

    def __enter__(self) -> Replay:
        spark = self._table.sparkSession
        stored_bytes = estimate_size_bytes(self._table)
        num_batches = batch_count(spark, stored_bytes)
        is_timestamp = isinstance(
            self._table.schema[self._order].dataType, TimestampType
        )
        sort_key = unix_micros(self._order) if is_timestamp else col(self._order)
        # Underestimating the row count only makes the sample larger than necessary.
        (bounds,) = estimate_range_bounds(
            self._table, [sort_key], num_batches, row_count=stored_bytes // 1024 + 1
        )

        num_files = min(
            get_parallelism(spark), stored_bytes // num_batches // MIN_TASK_BYTES + 1
        )
        partition_id = col("slice") * num_files + pmod(
            F.hash(*self._rows.columns), num_files
        )
        df = self._rows.withColumn("slice", find_range_index(sort_key, bounds))
        df.repartitionById(num_batches * num_files, partition_id).write.partitionBy(
            "slice"
        ).parquet(self._staged.path)
        self._delivered.make_folder()
        return self

    def __exit__(self, *exc_info) -> None:
        self._copy.discard()

    @property
    def stream(self) -> DataFrame:
        reader = self._table.sparkSession.readStream.schema(self._rows.schema)
        return reader.options(recursiveFileLookup=True, cleanSource="delete").parquet(
            self._delivered.path
        )

    def releases(self) -> Iterator[None]:
        """Publish one slice per iteration. Each is one micro-batch if the job catches up between iterations."""
        for slice_id in sorted(
            int(name.removeprefix("slice=")) for name in self._staged.children()
        ):
            (self._staged / f"slice={slice_id}").move_to(
                self._delivered / f"slice-{slice_id}"
            )
            yield
