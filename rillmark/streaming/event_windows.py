"""Streaming event-time windows with per-row lateness classification; see ``operators.lateness``.

State holds only windows that can still change, so its size is bounded by how out of order the input is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from rillmark.operators.event_clock import CLOCK
from rillmark.operators.lateness import (
    LATE,
    ON_TIME,
    STATUS,
    TOO_LATE,
    WINDOW_END,
    EventWindows,
    classify_lateness,
    open_window_partials,
)
from rillmark.operators.measures import (
    Measures,
    to_partials,
    count,
    max_measure,
    merge_partials,
)
from rillmark.operators.running import running
from rillmark.operators.unions import union_all
from rillmark.session import cached
from rillmark.sinks import Sink
from rillmark.sinks.tables import SnapshotTable
from rillmark.streaming.ordered import OrderedBatch, start_ordered
from rillmark.streaming.runs import Run, StreamJob

# Flags a window whose current result hasn't been emitted yet.
UNPUBLISHED = "unpublished"


def start_append_windows(
    df: DataFrame,
    keys: Sequence[str],
    measures: Measures,
    windows: EventWindows,
    sink: Sink,
    run: Run,
    *,
    rejects: Sink | None = None,
) -> StreamJob:
    """Append each window to ``sink`` once, when it closes. Rows that arrive after that are dropped."""
    windows.require_final()
    state_table = SnapshotTable(df.sparkSession, run.state_path("open_windows"))

    def process_batch(batch: OrderedBatch) -> None:
        increments_df = open_window_partials(
            batch.with_clock(windows), keys, measures, windows
        )
        partials_df = union_all(increments_df, state_table.before(batch.id))
        is_closed = windows.closed_at(batch.after.clock)
        with cached(
            merge_partials(partials_df, [*keys, WINDOW_END], measures)
        ) as state_df:
            batch.write(
                (sink, windows.with_bounds(state_df.where(is_closed))),
                (state_table, state_df.where(~is_closed)),
            )

    def flush_windows(batch_id: int) -> None:
        sink.write(windows.with_bounds(state_table.before(batch_id)), batch_id)

    return start_ordered(
        df, process_batch, run, time=windows.time, rejects=rejects, close=flush_windows
    )


def _with_row_counts(measures: Measures) -> Measures:
    return {
        "on_time_rows": count(col(STATUS) == ON_TIME),
        "late_rows": count(col(STATUS) == LATE),
        **measures,
    }


def start_upsert_windows(
    df: DataFrame,
    keys: Sequence[str],
    measures: Measures,
    windows: EventWindows,
    sink: Sink,
    too_late_sink: Sink,
    run: Run,
) -> StreamJob:
    """Upsert each window into ``sink`` when it closes, and again whenever late rows update it.

    Results include ``on_time_rows`` and ``late_rows``. Rows that exceed the allowed lateness are
    appended to ``too_late_sink``, so every row with an event time is accounted for in one of the two sinks.
    """
    group_keys = [*keys, WINDOW_END]
    state_measures = {**_with_row_counts(measures), UNPUBLISHED: max_measure(lit(True))}
    state_table = SnapshotTable(df.sparkSession, run.state_path("correctable_windows"))

    def get_unpublished_results(state_df: DataFrame) -> DataFrame:
        return windows.with_bounds(state_df.where(UNPUBLISHED).drop(UNPUBLISHED))

    def process_batch(batch: OrderedBatch) -> None:
        is_closed = windows.closed_at(batch.after.clock)
        is_expired = windows.expired_at(batch.after.clock)
        with cached(
            classify_lateness(batch.with_clock(windows), windows), eager=False
        ) as classified_df:
            partials_df = to_partials(
                classified_df.where(col(STATUS) != TOO_LATE), group_keys, state_measures
            )
            with cached(
                merge_partials(
                    union_all(partials_df, state_table.before(batch.id)),
                    group_keys,
                    state_measures,
                )
            ) as state_df:
                batch.write(
                    (sink, get_unpublished_results(state_df.where(is_closed))),
                    (too_late_sink, _filter_too_late(classified_df)),
                    (
                        state_table,
                        state_df.where(~is_expired).withColumn(UNPUBLISHED, ~is_closed),
                    ),
                )

    def flush_windows(batch_id: int) -> None:
        sink.write(get_unpublished_results(state_table.before(batch_id)), batch_id)

    return start_ordered(df, process_batch, run, time=windows.time, close=flush_windows)


def start_late_row_routing(
    df: DataFrame, windows: EventWindows, too_late_sink: Sink, run: Run
) -> StreamJob:
    """Append rows that exceed their window's allowed lateness to ``too_late_sink``."""

    def process_batch(batch: OrderedBatch) -> None:
        too_late_sink.write(
            _filter_too_late(classify_lateness(batch.with_clock(windows), windows)),
            batch.id,
        )

    return start_ordered(df, process_batch, run, time=windows.time)


def _filter_too_late(classified_df: DataFrame) -> DataFrame:
    return classified_df.where(col(STATUS) == TOO_LATE).drop(STATUS, CLOCK, WINDOW_END)


def start_window_firings(
    df: DataFrame,
    keys: Sequence[str],
    measures: Measures,
    windows: EventWindows,
    sink: Sink,
    run: Run,
) -> StreamJob:
    """Append every version of each window's result to ``sink``.

    ``firing`` 0 covers the on-time rows and is emitted when the window closes. Each late row then
    triggers the next firing, with its sequence number in ``late_seq``.
    """
    group_keys = [*keys, WINDOW_END]
    firing_measures = {"firing": count(col(STATUS) == LATE), **measures}
    state_measures = {
        **firing_measures,
        UNPUBLISHED: max_measure(col(STATUS) == ON_TIME),
    }
    state_table = SnapshotTable(df.sparkSession, run.state_path("correctable_windows"))

    def to_firings(results_df: DataFrame, seq_col: str | None) -> DataFrame:
        late_seq = col(seq_col) if seq_col else lit(None).cast("bigint")
        return windows.with_bounds(
            results_df.select(*group_keys, late_seq.alias("late_seq"), *firing_measures)
        )

    def process_batch(batch: OrderedBatch) -> None:
        is_closed = windows.closed_at(batch.after.clock)
        is_expired = windows.expired_at(batch.after.clock)
        with cached(
            classify_lateness(batch.with_clock(windows), windows)
        ) as classified_df:
            on_time_df, late_df = (
                classified_df.where(col(STATUS) == status) for status in (ON_TIME, LATE)
            )
            # The event clock is monotonic, so all of a window's on-time rows precede its late rows.
            partials_df = union_all(
                to_partials(on_time_df, group_keys, state_measures),
                state_table.before(batch.id),
            )
            with cached(
                merge_partials(partials_df, group_keys, state_measures)
            ) as base_df:
                updates_df = running(
                    late_df,
                    group_keys,
                    ["seq"],
                    firing_measures,
                    carried=base_df.drop(UNPUBLISHED),
                )
                unexpired_df = union_all(
                    base_df, to_partials(late_df, group_keys, state_measures)
                ).where(~is_expired)
                batch.write(
                    (
                        sink,
                        union_all(
                            to_firings(
                                base_df.where(col(UNPUBLISHED) & is_closed), None
                            ),
                            to_firings(updates_df, "seq"),
                        ),
                    ),
                    (
                        state_table,
                        merge_partials(
                            unexpired_df, group_keys, state_measures
                        ).withColumn(UNPUBLISHED, ~is_closed),
                    ),
                )

    def flush_windows(batch_id: int) -> None:
        sink.write(
            to_firings(state_table.before(batch_id).where(UNPUBLISHED), None), batch_id
        )

    return start_ordered(df, process_batch, run, time=windows.time, close=flush_windows)
