"""Configuration and lifecycle management for streaming jobs."""

from __future__ import annotations

import threading
from collections.abc import Callable, Mapping
from contextlib import ExitStack
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rillmark.storage import SharedPath
from rillmark.streaming.queries import BatchWriter, committed_batches


@dataclass(frozen=True)
class Run:
    """Run configuration for a streaming job.

    ``checkpoint`` is a shared directory for source offsets and state; restarting with the same one
    resumes the job. With a trigger ``interval``, such as ``"10 seconds"``, the job runs until stopped.
    Without one, it processes the available input and then stops.

    The event clock of an ordered job normally advances only when rows arrive. ``clock_lag_ms`` caps
    how far it can lag behind the wall clock, so deadlines expire and windows close while the source
    is idle. ``settings`` are Spark settings for this job only.
    """

    checkpoint: str
    interval: str | None = None
    clock_lag_ms: int | None = None
    settings: Mapping[str, str] = field(default_factory=dict)

    def part(self, name: str) -> Run:
        """Return a copy with its own checkpoint subdirectory, for another query in the same job."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")

    def state_path(self, name: str) -> str:
        return f"{self.checkpoint}/carried/{name}"

    @property
    def query_checkpoint(self) -> str:
        return f"{self.checkpoint}/query"

    def next_batch_id(self, spark: SparkSession) -> int:
        return committed_batches(SharedPath(spark, self.query_checkpoint))


@dataclass
class StreamJob:
    """One or more running streaming queries. When used as a context manager, stops them on exit."""

    writers: list[BatchWriter] = field(default_factory=list)
    closers: list[Callable[[], None]] = field(default_factory=list)

    def __add__(self, other: StreamJob) -> StreamJob:
        return StreamJob(self.writers + other.writers, self.closers + other.closers)

    def __enter__(self) -> StreamJob:
        return self

    def __exit__(self, *exc_info) -> None:
        self.stop()

    @property
    def queries(self) -> list[StreamingQuery]:
        """The underlying ``StreamingQuery`` handles, for monitoring."""
        return [writer.query for writer in self.writers]

    def catch_up(self) -> None:
        """Block until all available input has been processed."""
        for writer in self.writers:
            writer.catch_up()

    def wait(self, stop_event: threading.Event | None = None) -> None:
        """Block until the job terminates or ``stop_event`` is set. If one query fails, stop the others and raise."""
        stop_event = stop_event or threading.Event()
        with self:
            while not stop_event.is_set() and not all(
                [query.awaitTermination(0.1) for query in self.queries]
            ):
                continue

    def stop(self) -> None:
        """Stop gracefully, letting in-flight batches complete and preserving the saved state."""
        with ExitStack() as stack:
            for writer in self.writers:
                stack.callback(writer.stop)

    def finish(self) -> None:
        """Signal end of input: process the remaining rows, stop, and flush pending results."""
        with self:
            self.catch_up()
        for close in self.closers:
            close()


def start_stream(
    rows: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    run: Run,
    *,
    mode: str = "append",
    close: Callable[[int], None] | None = None,
) -> StreamJob:
    """Start a query that calls ``process_batch`` with each micro-batch and its id.

    ``StreamJob.finish`` calls ``close`` with the next batch id. This consumes the id, so the job
    rejects any further input. It can still be restarted and finished again to complete an
    interrupted finish.
    """
    end_marker = SharedPath(rows.sparkSession, f"{run.checkpoint}/input-ended")

    def reject_batch(batch_df: DataFrame, batch_id: int) -> None:
        raise RuntimeError(
            f"the job at {run.checkpoint} has been finished; give it a new checkpoint"
        )

    def finalize() -> None:
        end_marker.write_text("")
        if batch_id := run.next_batch_id(rows.sparkSession):
            close(batch_id)

    writer = BatchWriter(
        rows,
        reject_batch if end_marker.exists() else process_batch,
        mode=mode,
        checkpoint=run.query_checkpoint,
        interval=run.interval,
        settings=run.settings,
    )
    return StreamJob([writer], [finalize] if close else [])
