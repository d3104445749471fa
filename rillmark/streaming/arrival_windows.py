"""Window aggregations over timestamps that may arrive slightly out of order.

Lateness is evaluated against earlier micro-batches only, never within a batch. Late rows are
excluded from the aggregates and routed to a separate sink rather than dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
)

from rillmark.functions.times import bucket_end
from rillmark.operators.lateness import EventWindows, SessionWindows
from rillmark.operators.measures import Measures, to_partials, merge_partials
from rillmark.operators.unions import union_all
from rillmark.operators.windows import FIRST, LAST, merge_spans, session_spans
from rillmark.session import cached
from rillmark.sinks import Sink
from rillmark.sinks.tables import SnapshotTable
from rillmark.streaming.ordered import OrderedBatch, Progress, start_ordered
from rillmark.streaming.runs import Run, StreamJob

# All time arithmetic in this module uses microseconds to match timestamp precision.
_AT, _PER_MS = "_at_us", 1000


def start_timestamp_windows(
    df: DataFrame,
    keys: Sequence[str],
    measures: Measures,
    windows: EventWindows | SessionWindows,
    sink: Sink,
    late_sink: Sink,
    run: Run,
    *,
    rejects: Sink | None = None,
) -> StreamJob:
    """Aggregate windows over the timestamp ``windows.time`` and append each to ``sink`` once, when it closes.

    Rows that belong to a closed window, or could merge into a closed session, go to ``late_sink``.
    """
    time_us = col(_AT)
    state_table = SnapshotTable(df.sparkSession, run.state_path("open_windows"))
    if isinstance(windows, SessionWindows):
        gap = windows.gap_ms * _PER_MS
        row_close_us, window_close_us = time_us + 1, col(LAST) + 1

        def merge_state(new_df: DataFrame, state_df: DataFrame | None) -> DataFrame:
            return merge_spans(
                union_all(
                    session_spans(new_df, keys, time_us, gap, measures), state_df
                ),
                keys,
                measures,
                gap,
            )

    else:
        windows.require_final()
        size = windows.size_ms * _PER_MS
        slide = windows.step_ms * _PER_MS
        row_close_us, window_close_us = bucket_end(time_us, slide), col(LAST)

        def merge_state(new_df: DataFrame, state_df: DataFrame | None) -> DataFrame:
            windowed_df = new_df.withColumn(
                LAST, explode(sequence(row_close_us, time_us + size, lit(slide)))
            )
            partials_df = to_partials(
                windowed_df, [*keys, (col(LAST) - size).alias(FIRST), LAST], measures
            )
            return merge_partials(
                union_all(partials_df, state_df), [*keys, FIRST, LAST], measures
            )

    def watermark_reached(close_us: Column, progress: Progress) -> Column:
        return (close_us + windows.delay_ms * _PER_MS <= progress.clock).eqNullSafe(
            True
        )

    def with_window_bounds(results_df: DataFrame) -> DataFrame:
        bounds = timestamp_micros(FIRST).alias("window_start"), timestamp_micros(
            LAST
        ).alias("window_end")
        return results_df.select(*keys, *bounds, *measures)

    def process_batch(batch: OrderedBatch) -> None:
        is_late = watermark_reached(row_close_us, batch.before)
        is_closed = watermark_reached(window_close_us, batch.after)
        with cached(
            merge_state(batch.rows.where(~is_late), state_table.before(batch.id))
        ) as results_df:
            batch.write(
                (sink, with_window_bounds(results_df.where(is_closed))),
                (state_table, results_df.where(~is_closed)),
                (late_sink, batch.rows.where(is_late).drop(_AT)),
            )

    def flush_windows(batch_id: int) -> None:
        sink.write(with_window_bounds(state_table.before(batch_id)), batch_id)

    timestamped_df = df.withColumn(_AT, unix_micros(windows.time))
    return start_ordered(
        timestamped_df,
        process_batch,
        run,
        time=_AT,
        rejects=rejects,
        check_order=False,
        close=flush_windows,
    )
