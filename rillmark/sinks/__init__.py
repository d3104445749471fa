"""Sinks for job output."""

from typing import Protocol

from pyspark.sql import DataFrame


class Sink(Protocol):
    """Writes a job's output one micro-batch at a time.

    After a failure, the last batch is retried with the same batch ID and the same rows.
    """

    def write(self, df: DataFrame, batch_id: int) -> None: ...
