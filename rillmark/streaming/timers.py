"""Event-time timers that buffer each row until its deadline.

The first row for each id sets a timer. Pending rows are stored in a table rather than in per-user
or per-key state, so a hot key can't overload a task and one timer never triggers another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import col

from rillmark.operators.timers import DUE, FIRED_AT, fire_timers
from rillmark.operators.unions import union_all
from rillmark.session import cached
from rillmark.sinks import Sink
from rillmark.sinks.tables import COMPACT_EVERY, AppendTable, SnapshotTable
from rillmark.streaming.first_rows import (
    deduplicate_keeping_null_ids,
    deduplicate_by_id,
)
from rillmark.streaming.ordered import OrderedBatch, ProgressLog, start_ordered
from rillmark.streaming.runs import Run, StreamJob


class _DeadlineTable(AppendTable):
    """A table whose files are sorted by deadline. Compaction drops rows that were due before ``clock``."""

    clock: int | None = None

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.sortWithinPartitions(DUE).write

    def _merged(self, df: DataFrame) -> DataFrame:
        return df.where(col(DUE) >= self.clock).repartitionByRange(DUE)


def start_deadlines(
    rows: DataFrame,
    key: str,
    time: str,
    timeout_ms: int,
    sink: Sink,
    run: Run,
    *,
    rejects: Sink | None = None,
) -> StreamJob:
    """Append each id's first row to ``sink`` once the event clock has passed its ``due_ms``.

    The deadline is the row's ``time`` plus the timeout. All deadlines expire when the job is finished.

    The clock is monotonic, so it determines which stored rows are still pending. Each batch therefore
    writes only its own rows and reads only the deadlines that expire during it, regardless of the timeout.
    """
    state_table = _DeadlineTable(
        rows.sparkSession, run.state_path("deadlines"), compact_every=COMPACT_EVERY
    )

    def read_pending(batch_id: int, clock: int | None) -> DataFrame | None:
        state_df = state_table.before(batch_id)
        return None if state_df is None else state_df.where(col(DUE) >= clock)

    def process_batch(batch: OrderedBatch) -> None:
        df = union_all(batch.rows, read_pending(batch.id, batch.before.clock))
        is_due = col(DUE) < batch.after.clock
        state_table.clock = batch.after.clock
        batch.write((sink, df.where(is_due)), (state_table, batch.rows.where(~is_due)))

    def flush(batch_id: int) -> None:
        sink.write(
            read_pending(
                batch_id, ProgressLog(rows.sparkSession, run).before(batch_id).clock
            ),
            batch_id,
        )

    timers_df = deduplicate_keeping_null_ids(rows, key).withColumn(
        DUE, col(time) + timeout_ms
    )
    return start_ordered(
        timers_df,
        process_batch,
        run,
        time=time,
        rejects=rejects,
        mode="update",
        close=flush,
    )


def start_timers(
    rows: DataFrame,
    key: str,
    time: str,
    timeout_ms: int,
    sink: Sink,
    pending_table: SnapshotTable,
    run: Run,
) -> StreamJob:
    """Append each id's first row to ``sink``, with the ``fired_seq`` of the row that fired its timer.

    Every row drives the event clock, so ids and times must be non-null. ``pending_table`` always holds
    the rows that aren't due yet; they are not flushed at end of input.
    """

    def process_batch(batch: OrderedBatch) -> None:
        is_timer = col(DUE).isNotNull()
        pending_df = union_all(
            batch.rows.where(is_timer), pending_table.before(batch.id)
        )
        with cached(
            fire_timers(
                pending_df, batch.rows.where(~is_timer), time, batch.before.clock
            )
        ) as result_df:
            has_fired = col(FIRED_AT).isNotNull()
            batch.write(
                (sink, result_df.where(has_fired)),
                (pending_table, result_df.where(~has_fired).drop(FIRED_AT)),
            )

    timers_df = deduplicate_by_id(rows, key).withColumn(DUE, col(time) + timeout_ms)
    return start_ordered(
        union_all(timers_df, rows.select("seq", time)),
        process_batch,
        run,
        time=time,
        mode="update",
    )
