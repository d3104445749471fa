"""Helpers for managing job output folders and running jobs against stored tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from rillmark.operators.decoding import REJECT_SCHEMA
from rillmark.plans.sizing import estimate_size_bytes, repartition_if_small
from rillmark.sinks.tables import AppendTable, KeyedTable
from rillmark.sources.replay import REPLAY_SETTINGS, Replay, stream_parquet
from rillmark.sources.tables import SCHEMAS, read_table, table_path
from rillmark.storage import new_work_folder
from rillmark.streaming.runs import Run, StreamJob

# Finishing a job flushes all pending output, so no-data micro-batches to advance the watermark aren't needed.
DISABLE_NO_DATA_BATCHES = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}


class JobFolder:
    """Factory for a job's output tables under one shared folder."""

    def __init__(self, spark: SparkSession, folder: str, run: Run):
        self.spark = spark
        self.folder = folder
        self.run = run

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def append_table(self, name: str, schema: str) -> AppendTable:
        return AppendTable(self.spark, self.path(name), schema)

    def keyed_table(self, name: str, schema: str, keys: Sequence[str]) -> KeyedTable:
        return KeyedTable(self.spark, self.path(name), schema, keys)

    def rejects(self) -> AppendTable:
        return self.append_table("rejects", REJECT_SCHEMA)


class ArchiveRun(JobFolder):
    """A single job run against stored tables, with a new folder in shared storage for its output and state."""

    def __init__(self, spark: SparkSession, data_dir: str, label: str):
        folder = new_work_folder(spark, label)
        super().__init__(
            spark,
            folder,
            Run(
                f"{folder}/checkpoint",
                settings=DISABLE_NO_DATA_BATCHES | REPLAY_SETTINGS,
            ),
        )
        self.live_run = replace(self.run, interval="0 seconds")
        self.data_dir = data_dir

    def read(self, table: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, table)

    def stream(self, table: str) -> DataFrame:
        """Stream a table directly from its Parquet files, with no ordering guarantee."""
        df = stream_parquet(
            self.spark, table_path(self.data_dir, table), SCHEMAS[table]
        )
        needs_decoding = "payload" in df.columns
        return (
            repartition_if_small(df, "seq", estimate_size_bytes(self.read(table)))
            if needs_decoding
            else df
        )

    def replay(
        self,
        table: str,
        columns: Sequence[str],
        start_job: Callable[..., StreamJob],
        *job_args: object,
        order: str = "seq",
        finish: bool = True,
        stop_once: bool = False,
    ) -> None:
        """Replay the given table columns through ``start_job(stream, *job_args, run)`` in ascending ``order``.

        The job starts once and processes the input in successive chunks. With ``stop_once``, it
        is stopped after the first chunk and resumed from its checkpoint.
        """
        with Replay(self.read(table), order, columns) as replay:
            chunks = replay.releases()
            if stop_once:
                next(chunks, None)
                start_job(replay.stream, *job_args, self.run).wait()
            with start_job(replay.stream, *job_args, self.live_run) as job:
                for _ in chunks:
                    job.catch_up()
            if finish:
                job.finish()
