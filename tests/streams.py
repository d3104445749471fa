"""Test helpers for running streaming jobs one micro-batch at a time."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from rillmark.jobs.folders import JobFolder
from rillmark.sources.replay import stream_folder
from rillmark.streaming.runs import Run, StreamJob
from tests.small_tables import arrow_table


def collect_multiset(df: DataFrame) -> Counter:
    return Counter(map(tuple, df.collect()))


def multiset(*rows: tuple) -> Counter:
    return Counter(rows)


class StreamHarness(JobFolder):
    """A job folder with an input directory that tests write micro-batches to."""

    def __init__(self, spark: SparkSession, folder: Path):
        super().__init__(spark, str(folder), Run(str(folder / "checkpoint")))
        self.inbox = folder / "inbox"
        self.inbox.mkdir()

    def stream(self, schema: str) -> DataFrame:
        return stream_folder(self.spark, str(self.inbox), schema)

    def deliver(self, schema: str, rows: Sequence[tuple]) -> None:
        """Write one input file, reversing the rows because results must not depend on row order within a batch."""
        staging_path = self.inbox / "_draft"
        pq.write_table(arrow_table(schema, list(rows)[::-1]), staging_path)
        staging_path.rename(self.inbox / f"{len(list(self.inbox.iterdir()))}.parquet")

    def feed(
        self,
        schema: str,
        batches: Iterable[Sequence[tuple]],
        start_job: Callable[[DataFrame], StreamJob],
    ) -> StreamJob:
        """Write and process each batch, restarting the job from its checkpoint every time."""
        for rows in batches:
            self.deliver(schema, rows)
            job = start_job(self.stream(schema))
            job.wait()
        return job
