"""Configuration, progress polling and graceful shutdown for a single streaming query."""

from __future__ import annotations

import threading
import time
import traceback
from collections.abc import Callable, Mapping
from datetime import UTC, datetime

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from rillmark.plans.sizing import get_parallelism
from rillmark.session import using_settings
from rillmark.sinks.tables import MAX_LOOKUP_KEYS
from rillmark.sources.heartbeats import has_heartbeats, is_idle
from rillmark.storage import SharedPath

ADAPTIVE_SETTING = "spark.sql.adaptive.enabled"
_STREAMING = "org.apache.spark.sql.execution.streaming"
# Applied to each query unless already set on the session.
STREAM_DEFAULTS = {
    # Keep state off-heap and upload only each batch's changes.
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Merge a hot key's rows into sessions before the shuffle.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # Push individual state lookup keys down to Parquet, not just their min/max range.
    "spark.sql.parquet.pushdown.inFilterThreshold": str(MAX_LOOKUP_KEYS),
    # Allow partition coalescing for small cached batches so they produce fewer output files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}
# On a local disk, Hadoop already writes checksums, and its default rename spawns a process per file.
LOCAL_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}
_STARTING = threading.Lock()


def committed_batches(checkpoint: SharedPath) -> int:
    """Return the number of batches committed to this checkpoint, which is also the next batch id."""
    return (
        max(
            (
                int(name)
                for name in (checkpoint / "commits").children()
                if name.isdigit()
            ),
            default=-1,
        )
        + 1
    )


def _missing_defaults(checkpoint: SharedPath) -> dict[str, str]:
    defaults = {
        "spark.sql.shuffle.partitions": str(get_parallelism(checkpoint.spark)),
        **STREAM_DEFAULTS,
    }
    if checkpoint.is_local:
        defaults.update(LOCAL_DISK_DEFAULTS)
    return {
        key: value
        for key, value in defaults.items()
        if checkpoint.spark.conf.get(key, None) is None
    }


class BatchWriter:
    """Runs a streaming query that passes each micro-batch to a ``foreachBatch`` callback."""

    def __init__(
        self,
        rows: DataFrame,
        write_fn: Callable[[DataFrame, int], None],
        *,
        mode: str,
        checkpoint: str,
        interval: str | None,
        settings: Mapping[str, str],
    ):
        spark = self._spark = rows.sparkSession
        self._write = write_fn
        self._interval = interval
        self._has_heartbeats = has_heartbeats(rows)
        self._checkpoint = SharedPath(spark, checkpoint)
        self._batch_settings = {ADAPTIVE_SETTING: spark.conf.get(ADAPTIVE_SETTING)}
        self._admitting = threading.Lock()
        self._stopping = False
        self._admitted = -1
        writer = rows.writeStream.outputMode(mode).foreachBatch(self._write_batch)
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        # A query copies the session config at startup, so the overrides are only needed while it starts.
        with _STARTING, using_settings(
            spark, {**_missing_defaults(self._checkpoint), **settings}
        ):
            self.query: StreamingQuery = writer.start(checkpointLocation=checkpoint)

    def catch_up(self) -> None:
        if not self._interval:
            self.query.awaitTermination()
        elif self._has_heartbeats:
            # A query with heartbeats is never idle. It has caught up when a later batch contains only a heartbeat.
            requested_at = datetime.now(UTC)
            self.wait_until(
                lambda progress: datetime.fromisoformat(progress.timestamp)
                > requested_at
                and is_idle(progress)
            )
        else:
            # Call twice, because the first call can return based on a source poll made just before it.
            self.query.processAllAvailable()
            self.query.processAllAvailable()

    def wait_until(self, predicate: Callable[[StreamingQueryProgress], bool]) -> None:
        """Block until the latest completed batch satisfies ``predicate`` or the query ends; raise if it failed."""
        while not (
            (progress := self.query.lastProgress) and predicate(progress)
        ) and not self.query.awaitTermination(0.05):
            continue

    def stop(self) -> None:
        """Stop the query between batches so that no write is interrupted."""
        with self._admitting:
            self._stopping = True
        while (
            self.query.isActive
            and committed_batches(self._checkpoint) <= self._admitted
        ):
            self.query.awaitTermination(0.02)
        if self.query.isActive:
            self.query.stop()

    def _write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with self._admitting:
            if not self._stopping:
                self._admitted = batch_id
        if self._admitted != batch_id:
            self._decline_batch()
        # Spark disables adaptive query execution for stateful queries, but the callback only runs batch operations.
        with using_settings(batch_df.sparkSession, self._batch_settings):
            self._write(batch_df, batch_id)

    def _decline_batch(self) -> None:
        """Block a batch that started during shutdown until the query stops. It is replayed when the job resumes."""
        while self.query.isActive:
            time.sleep(0.01)
        try:
            # Interrupt the thread again, since Spark's own interrupt may already have been swallowed.
            query_thread = self._spark._jvm.Thread.currentThread()
            query_thread.interrupt()
            query_thread.join()
        except Py4JJavaError as exc:
            # Spark uses this message to distinguish a stop from a failure, and a full Java trace overflows its stack.
            summary = "".join(traceback.format_exception_only(exc)).splitlines()[:2]
            raise InterruptedError(" ".join(summary)) from None
