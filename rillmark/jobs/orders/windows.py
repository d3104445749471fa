"""Per-user order aggregations over event-time windows."""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import replace
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    sort_array,
    struct,
    timestamp_millis,
)

from rillmark.functions.conditions import all_not_null
from rillmark.functions.times import MINUTE_MS, SECOND_MS, format_time
from rillmark.jobs.folders import ArchiveRun
from rillmark.operators.lateness import EventWindows, SessionWindows
from rillmark.operators.measures import count, total
from rillmark.operators.unions import union_with_labels
from rillmark.operators.user_code import WindowFunction, process_windows
from rillmark.operators.windows import sessions
from rillmark.sinks import Sink
from rillmark.sinks.routing import TransformSink
from rillmark.sources.tables import read_table
from rillmark.streaming.event_windows import start_append_windows
from rillmark.streaming.runs import Run, StreamJob
from rillmark.streaming.window_queries import start_window_query, start_window_rows

ORDERS = "shop_orders"
ORDER_WINDOWS = EventWindows(
    "event_time", size_ms=5 * SECOND_MS, delay_ms=3 * SECOND_MS
)
STATS_WINDOWS = replace(ORDER_WINDOWS, delay_ms=2 * SECOND_MS)
WINDOW_STATS = """
SELECT user_id, window.start AS window_start, count(*) AS order_count, max(money) AS max_money, min(money) AS min_money
FROM timed_orders
GROUP BY user_id, window(event_ts, '{size_ms} milliseconds')
"""

STATS_PER_WINDOW = """
SELECT user_id, window_start, window_end, count(*) AS order_count, max(money) AS max_money, min(money) AS min_money
FROM timed_orders
GROUP BY user_id, window_start, window_end
"""
OVERLAPPING_WINDOWS = {
    "sliding": replace(STATS_WINDOWS, size_ms=MINUTE_MS, slide_ms=10 * SECOND_MS),
    "session": SessionWindows(
        ("user_id",),
        "event_time",
        gap_ms=10 * SECOND_MS,
        delay_ms=STATS_WINDOWS.delay_ms,
    ),
}


def filter_timed_orders(orders: DataFrame) -> DataFrame:
    return orders.where(all_not_null("event_time"))


def register_timed_orders(orders: DataFrame) -> None:
    """Register orders that have an event time as the temp view ``timed_orders``, adding an ``event_ts`` timestamp."""
    filter_timed_orders(orders).withColumn(
        "event_ts", timestamp_millis("event_time")
    ).createOrReplaceTempView("timed_orders")


def start_window_sums(
    orders: DataFrame, sink: Sink, run: Run, *, windows: EventWindows = ORDER_WINDOWS
) -> StreamJob:
    """Append each user's ``money_sum`` for a window when it closes."""
    return start_append_windows(
        filter_timed_orders(orders),
        ["user_id"],
        {"money_sum": total(col("money"))},
        windows,
        sink,
        run,
    )


def start_window_members(
    orders: DataFrame, sink: Sink, run: Run, *, windows: EventWindows = ORDER_WINDOWS
) -> StreamJob:
    """Append the ``event_times`` included in each user's window, in arrival order."""
    sorted_events = sort_array(
        collect_list(struct("seq", format_time(col("event_time")).alias("label")))
    )

    def collect_event_times(closed_window_rows: DataFrame) -> DataFrame:
        return closed_window_rows.groupBy("user_id", "window_start", "window_end").agg(
            sorted_events["label"].alias("event_times")
        )

    return start_window_rows(
        filter_timed_orders(orders).select("seq", "user_id", "event_time"),
        windows,
        TransformSink(collect_event_times, sink),
        run,
    )


def start_window_stats(
    orders: DataFrame, sink: Sink, run: Run, *, windows: EventWindows = STATS_WINDOWS
) -> StreamJob:
    """Register the temp view ``timed_orders``, and append the ``WINDOW_STATS`` results for each closed window."""
    register_timed_orders(orders)
    query = WINDOW_STATS.format(size_ms=windows.size_ms)
    return start_window_query(
        orders.sparkSession, "timed_orders", query, windows, sink, run
    )


def start_order_queries(
    orders: DataFrame,
    sinks: Mapping[str, Sink],
    run: Run,
    *,
    query: str = STATS_PER_WINDOW,
    kinds: Mapping[str, EventWindows | SessionWindows] = OVERLAPPING_WINDOWS,
) -> StreamJob:
    """Run ``query`` over ``timed_orders`` for each window type in ``sinks``, emitting results as windows close."""
    register_timed_orders(orders)
    jobs = [
        start_window_query(
            orders.sparkSession,
            "timed_orders",
            query,
            kinds[kind],
            sink,
            run.part(kind),
        )
        for kind, sink in sinks.items()
    ]
    return sum(jobs, StreamJob())


def median_money(
    user: tuple, window: tuple[int, int], rows: Iterator[tuple]
) -> Iterator[tuple[int, float]]:
    """Yield a window's order count and exact median value, storing only a count per distinct value."""
    values, counts = zip(*Counter(row.money for row in rows).items())
    cumulative_counts = list(accumulate(counts))
    order_count = cumulative_counts[-1]
    lower, upper = (
        values[bisect_right(cumulative_counts, position)]
        for position in ((order_count - 1) // 2, order_count // 2)
    )
    yield order_count, (lower + upper) / 2


def order_window_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's total order value per 5-second event-time window, with a 3-second watermark delay."""
    archive_run = ArchiveRun(spark, data_dir, "order-sums")
    sums = archive_run.append_table(
        "sums",
        "user_id bigint, window_start timestamp, window_end timestamp, money_sum bigint",
    )
    archive_run.replay(
        ORDERS, ["user_id", "money", "event_time"], start_window_sums, sums
    )
    return sums.read()


def order_window_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event times included in each user's 5-second windows, for auditing."""
    archive_run = ArchiveRun(spark, data_dir, "order-members")
    audit_table = archive_run.append_table(
        "members",
        "user_id bigint, window_start timestamp, window_end timestamp, event_times array<string>",
    )
    archive_run.replay(
        ORDERS, ["user_id", "event_time"], start_window_members, audit_table
    )
    return audit_table.read()


def order_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's order count and max and min value per 5-second window, with a 2-second watermark delay."""
    archive_run = ArchiveRun(spark, data_dir, "order-stats")
    stats = archive_run.append_table(
        "stats",
        "user_id bigint, window_start timestamp, order_count bigint, max_money int, min_money int",
    )
    archive_run.replay(
        ORDERS, ["user_id", "money", "event_time"], start_window_stats, stats
    )
    return stats.read()


def order_sql_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's order count and max and min value in SQL, over 1-minute sliding windows and sessions."""
    archive_run = ArchiveRun(spark, data_dir, "order-queries")
    measures_schema = "order_count bigint, max_money int, min_money int"
    schema = f"user_id bigint, window_start timestamp, window_end timestamp, {measures_schema}"
    results = {
        kind: archive_run.append_table(kind, schema) for kind in OVERLAPPING_WINDOWS
    }
    archive_run.replay(
        ORDERS, ["user_id", "money", "event_time"], start_order_queries, results
    )
    return union_with_labels(
        "window_kind", {kind: table.read() for kind, table in results.items()}
    )


def order_sessions(
    spark: SparkSession, data_dir: str, gap_ms: int = 10 * SECOND_MS
) -> DataFrame:
    """Sessionize each user's orders by event time, regardless of arrival order."""
    measures = {"order_count": count(), "money_sum": total(col("money"))}
    return sessions(
        filter_timed_orders(read_table(spark, data_dir, ORDERS)),
        ["user_id"],
        "event_time",
        gap_ms,
        measures,
    )


def order_window_user_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's median order value per minute with a user-defined Python function."""
    orders = read_table(spark, data_dir, ORDERS).where(
        all_not_null("event_time", "money")
    )
    median_fn = WindowFunction(
        median_money, ["money"], "order_count bigint, median_money double"
    )
    return process_windows(orders, ["user_id"], "event_time", MINUTE_MS, median_fn)
