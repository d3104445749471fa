"""Run arbitrary SQL or functions over the rows of closed event-time windows.

Measures cover mergeable aggregates. For anything else, such as medians, lists or SQL queries, the
rows of open windows are buffered and each window is evaluated in full when it closes.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, greatest, least, lit

from rillmark.functions.conditions import all_not_null
from rillmark.operators.event_clock import with_event_clock
from rillmark.operators.late_sessions import (
    with_nearest_sessions,
    assign_session_windows,
)
from rillmark.operators.lateness import (
    FIRST_END,
    WINDOW_END,
    EventWindows,
    SessionWindows,
    assign_open_windows,
    explode_windows,
)
from rillmark.operators.sliding_user_code import aggregate_windows, apply_to_windows
from rillmark.operators.unions import union_all
from rillmark.operators.user_code import UserAggregate, WindowFunction, accumulate
from rillmark.session import cached, run_in_parallel
from rillmark.sinks import Sink
from rillmark.sinks.routing import TransformSink
from rillmark.sinks.tables import SnapshotTable
from rillmark.streaming.ordered import OrderedBatch, start_ordered
from rillmark.streaming.runs import Run, StreamJob

WINDOW_BOUND_COLUMNS = ("window_start", "window_end")


@dataclass(frozen=True)
class WindowTask:
    """A computation that buffers open windows and writes their results and bounds to ``sink`` when they close.

    ``condense`` may pre-aggregate rows with equal ``first_end_ms`` and ``window_end_ms``, and must keep both columns.
    ``evaluate`` takes those rows, restricted to their closed windows, and returns rows with one ``window_end_ms`` each.
    """

    sink: Sink
    condense: Callable[[DataFrame], DataFrame] = lambda df: df
    evaluate: Callable[[DataFrame, EventWindows], DataFrame] = explode_windows


def aggregate_task(
    keys: Sequence[str], value: str, aggregate: UserAggregate, sink: Sink
) -> WindowTask:
    """Apply a user-defined aggregate per key and window. Each row is added once, and only accumulators are stored."""
    pre_aggregate = partial(
        accumulate,
        keys=[*keys, FIRST_END, WINDOW_END],
        value=value,
        aggregate=aggregate,
    )
    return WindowTask(
        sink, pre_aggregate, partial(aggregate_windows, keys=keys, aggregate=aggregate)
    )


def function_task(
    keys: Sequence[str], function: WindowFunction, sink: Sink
) -> WindowTask:
    """Apply a user-defined function to all rows of each key and window. Duplicates are stored once, with a count."""

    def count_duplicates(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys, FIRST_END, WINDOW_END, *function.columns).agg(
            count("*").alias("copies")
        )

    return WindowTask(
        sink, count_duplicates, partial(apply_to_windows, keys=keys, function=function)
    )


def start_window_tasks(
    rows: DataFrame, windows: EventWindows, tasks: Sequence[WindowTask], run: Run
) -> StreamJob:
    """Run several tasks from one read. A row is buffered once and counts in each of its windows open on arrival."""
    windows.require_final()
    step_ms = windows.step_ms
    tables = [
        SnapshotTable(rows.sparkSession, run.state_path(f"held_{index}"))
        for index in range(len(tasks))
    ]

    def evaluate_task(task: WindowTask, closed_df: DataFrame) -> DataFrame:
        return windows.with_bounds(task.evaluate(closed_df, windows))

    def process_task(
        batch: OrderedBatch,
        windowed_df: DataFrame,
        task: WindowTask,
        table: SnapshotTable,
    ) -> None:
        # Defaulting to 0 is safe: there are no rows while the event clock is unset.
        last_closed_end = (
            ((batch.after.clock or 0) - windows.delay_ms) // step_ms * step_ms
        )
        with cached(
            union_all(task.condense(windowed_df), table.before(batch.id))
        ) as buffered_df:
            ready_df = buffered_df.where(col(FIRST_END) <= last_closed_end)
            closed_df = ready_df.withColumn(
                WINDOW_END, least(WINDOW_END, lit(last_closed_end))
            )
            open_df = buffered_df.where(col(WINDOW_END) > last_closed_end)
            batch.write(
                (TransformSink(partial(evaluate_task, task), task.sink), closed_df),
                (
                    table,
                    open_df.withColumn(
                        FIRST_END, greatest(FIRST_END, lit(last_closed_end + step_ms))
                    ),
                ),
            )

    def process_batch(batch: OrderedBatch) -> None:
        df = assign_open_windows(batch.with_clock(windows), windows)
        run_in_parallel(
            df.sparkSession,
            *[partial(process_task, batch, df, *pair) for pair in zip(tasks, tables)],
        )

    def flush(batch_id: int) -> None:
        for task, table in zip(tasks, tables):
            task.sink.write(evaluate_task(task, table.before(batch_id)), batch_id)

    return start_ordered(rows, process_batch, run, time=windows.time, close=flush)


def start_session_rows(
    rows: DataFrame, windows: SessionWindows, sink: Sink, run: Run
) -> StreamJob:
    """Append all rows of a session to ``sink`` in one batch, with its bounds; see ``operators.late_sessions``."""
    table = SnapshotTable(rows.sparkSession, run.state_path("open_session_rows"))

    def process_batch(batch: OrderedBatch) -> None:
        new_df = with_event_clock(
            batch.rows.where(all_not_null(windows.time)),
            windows.time,
            start=batch.before.clock,
        )
        is_closed = col(WINDOW_END) + windows.delay_ms <= batch.after.clock
        with cached(
            union_all(new_df, table.before(batch.id)).drop(WINDOW_END), eager=False
        ) as buffered_df:
            with cached(with_nearest_sessions(buffered_df, windows)) as df:
                batch.write(
                    (sink, assign_session_windows(df.where(is_closed), windows)),
                    (table, df.where(~is_closed)),
                )

    def flush(batch_id: int) -> None:
        sink.write(assign_session_windows(table.before(batch_id), windows), batch_id)

    return start_ordered(rows, process_batch, run, time=windows.time, close=flush)


def start_window_rows(
    rows: DataFrame, windows: EventWindows | SessionWindows, sink: Sink, run: Run
) -> StreamJob:
    """Append all rows assigned to a tumbling, sliding or session window to ``sink`` when it closes."""
    if isinstance(windows, SessionWindows):
        return start_session_rows(rows, windows, sink, run)
    return start_window_tasks(rows, windows, [WindowTask(sink)], run)


def start_window_query(
    spark: SparkSession,
    table: str,
    query: str,
    windows: EventWindows | SessionWindows,
    sink: Sink,
    run: Run,
) -> StreamJob:
    """Run SQL over a stream registered as ``table``, appending each window's result once it has closed.

    The query sees each row once per window, and must group by the columns ``window_start`` and
    ``window_end``. For tumbling windows, grouping by Spark's ``window`` function also works.
    """
    escaped_query = query.replace("{", "{{").replace("}", "}}")
    window_sql = (
        f"WITH `{table}` AS (SELECT * FROM {{closed}}) SELECT * FROM ({escaped_query})"
    )
    query_sink = TransformSink(
        lambda closed_df: closed_df.sparkSession.sql(window_sql, closed=closed_df), sink
    )
    return start_window_rows(spark.table(table), windows, query_sink, run)
