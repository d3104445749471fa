"""Late order handling: allowed lateness, side outputs, backfills and watermark delay tuning."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
    try_divide,
    unix_millis,
    when,
    zeroifnull,
)

from rillmark.functions.conditions import all_not_null
from rillmark.functions.times import SECOND_MS, bucket_end, format_date
from rillmark.jobs.folders import ArchiveRun
from rillmark.jobs.orders.windows import ORDER_WINDOWS, ORDERS, filter_timed_orders
from rillmark.operators.event_clock import CLOCK, with_deadline_clock, with_event_clock
from rillmark.operators.lateness import EventWindows
from rillmark.operators.measures import Measures, count, total
from rillmark.operators.unions import union_all, union_with_labels
from rillmark.operators.windows import time_windows
from rillmark.sinks import Sink
from rillmark.sinks.console import ConsoleSink
from rillmark.sinks.routing import FanOutSink, TransformSink
from rillmark.sinks.tables import KeyedTable
from rillmark.sources.tables import read_table
from rillmark.streaming.event_windows import (
    start_upsert_windows,
    start_late_row_routing,
    start_window_firings,
)
from rillmark.streaming.runs import Run, StreamJob

ALLOWED_LATENESS_WINDOWS = replace(ORDER_WINDOWS, lateness_ms=5 * SECOND_MS)
ORDER_COLUMNS = ["order_id", "user_id", "money", "event_time"]
ORDER_SCHEMA = (
    "seq bigint, order_id string, user_id bigint, money int, event_time bigint"
)
WINDOW_KEY = ["user_id", "window_start"]
SUMS_SCHEMA = "user_id bigint, window_start timestamp, on_time_rows bigint, late_rows bigint, money_sum bigint"
BACKFILL_SUMS_SCHEMA = f"{SUMS_SCHEMA}, backfilled_rows bigint, backfilled_money bigint"
CANDIDATE_DELAYS_S = (0, 2, 3, 5, 8, 10, 60, 300)


def _money_sum() -> Measures:
    return {"money_sum": total(col("money"))}


def start_sums_with_lateness(
    orders: DataFrame,
    sums: Sink,
    too_late: Sink,
    run: Run,
    *,
    windows: EventWindows = ALLOWED_LATENESS_WINDOWS,
) -> StreamJob:
    """Upsert per-user sums when a window closes or a late order updates it.

    Orders beyond the allowed lateness are routed to ``too_late``.
    """
    projected_sink = TransformSink(
        lambda df: df.select(*WINDOW_KEY, "on_time_rows", "late_rows", "money_sum"),
        sums,
    )
    return start_upsert_windows(
        filter_timed_orders(orders),
        ["user_id"],
        _money_sum(),
        windows,
        projected_sink,
        too_late,
        run,
    )


def start_too_late_orders(
    orders: DataFrame,
    too_late: Sink,
    run: Run,
    *,
    windows: EventWindows = ALLOWED_LATENESS_WINDOWS,
) -> StreamJob:
    """Append orders beyond the allowed lateness to ``too_late``, without aggregating the rest."""
    return start_late_row_routing(filter_timed_orders(orders), windows, too_late, run)


def start_sum_history(
    orders: DataFrame,
    sink: Sink,
    run: Run,
    *,
    windows: EventWindows = ALLOWED_LATENESS_WINDOWS,
) -> StreamJob:
    """Append each user's window sum when the window closes, and again after every late order."""
    return start_window_firings(
        filter_timed_orders(orders), ["user_id"], _money_sum(), windows, sink, run
    )


def backfill(
    table: KeyedTable,
    too_late_orders: DataFrame,
    windows: EventWindows = ALLOWED_LATENESS_WINDOWS,
) -> None:
    """Aggregate all too-late orders by window and upsert the results into ``table``.

    The merge is idempotent: backfilled values are stored separately from the streaming aggregates
    and are overwritten rather than incremented.
    """
    backfill_measures = {
        "backfilled_rows": count(),
        "backfilled_money": total(col("money")),
    }
    updates = time_windows(
        too_late_orders, ["user_id"], backfill_measures, windows
    ).drop("window_end")
    agg_exprs = [
        F.max(name).alias(name) for name in table.schema.names if name not in WINDOW_KEY
    ]
    merged = (
        union_all(table.read().drop(*backfill_measures), updates)
        .groupBy(*WINDOW_KEY)
        .agg(*agg_exprs)
    )
    table.amend(merged.where(all_not_null("backfilled_rows")))


def get_backfilled_windows(table: KeyedTable) -> DataFrame:
    """Return each window's combined count and sum of streamed and backfilled orders."""
    on_time, late, backfilled = map(
        zeroifnull, ["on_time_rows", "late_rows", "backfilled_rows"]
    )
    return table.read().select(
        *WINDOW_KEY,
        (on_time + late + backfilled).alias("order_count"),
        coalesce(
            col("money_sum") + col("backfilled_money"), "money_sum", "backfilled_money"
        ).alias("money_sum"),
        backfilled.alias("backfilled_rows"),
    )


def compute_delay_tradeoff(
    orders: DataFrame,
    delays_s: Sequence[int] = CANDIDATE_DELAYS_S,
    size_ms: int = ORDER_WINDOWS.size_ms,
) -> DataFrame:
    """Compute the count, total amount and fraction of orders that each candidate watermark delay would drop."""
    orders_with_clock = with_deadline_clock(
        filter_timed_orders(orders),
        "event_time",
        size_ms,
        [delay_s * SECOND_MS for delay_s in delays_s],
    )
    overdue_ms = col(CLOCK) - bucket_end(col("event_time"), size_ms)

    def build_drop_metrics(delay_s: int) -> Column:
        is_dropped = overdue_ms >= delay_s * SECOND_MS
        return struct(
            lit(delay_s).alias("delay_s"),
            count_if(is_dropped).alias("dropped_rows"),
            zeroifnull(F.sum(when(is_dropped, col("money")))).alias("dropped_money"),
            try_divide(count_if(is_dropped), F.count("*")).alias("dropped_share"),
        )

    return orders_with_clock.agg(
        array(*map(build_drop_metrics, delays_s)).alias("outcomes")
    ).select(inline("outcomes"))


def compute_delay_quantiles(
    orders: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute approximate arrival delay percentiles per feed and UTC day, with at most 0.05% rank error."""
    arrival_ms = unix_millis("arrival_ts")
    delays = percentile_approx(
        arrival_ms - col("event_time"), [pct / 100 for pct in percentiles], 2_000
    )
    return (
        filter_timed_orders(orders)
        .groupBy("feed", format_date(arrival_ms).alias("arrival_day"))
        .agg(
            F.count("*").alias("order_count"),
            map_from_arrays(lit(list(percentiles)), delays).alias("delays"),
        )
        .select("*", explode("delays").alias("pct", "delay_ms"))
        .select("feed", "arrival_day", "pct", "order_count", "delay_ms")
    )


def order_watermark_trace(
    spark: SparkSession, data_dir: str, delay_ms: int = ORDER_WINDOWS.delay_ms
) -> DataFrame:
    """Return the watermark after each order: the event time up to which the input is considered complete."""
    orders = filter_timed_orders(read_table(spark, data_dir, ORDERS)).select(
        "seq", "user_id", "event_time"
    )
    watermark = (col(CLOCK) - delay_ms - 1).alias("watermark_ms")
    return with_event_clock(orders, "event_time").select(*orders.columns, watermark)


def order_sums_allowed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-user sums over 5-second windows, with 5 seconds of allowed lateness."""
    archive_run = ArchiveRun(spark, data_dir, "patient-sums")
    sums = archive_run.keyed_table("sums", SUMS_SCHEMA, WINDOW_KEY)
    too_late = archive_run.append_table("too_late", ORDER_SCHEMA)
    archive_run.replay(ORDERS, ORDER_COLUMNS, start_sums_with_lateness, sums, too_late)
    return sums.read()


def order_too_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders that exceeded their window's allowed lateness."""
    archive_run = ArchiveRun(spark, data_dir, "too-late")
    too_late = archive_run.append_table("too_late", ORDER_SCHEMA)
    archive_run.replay(ORDERS, ORDER_COLUMNS, start_too_late_orders, too_late)
    return too_late.read()


def order_window_firings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sum at each window firing: once when the window closes and once per late order."""
    archive_run = ArchiveRun(spark, data_dir, "window-firings")
    firings = archive_run.append_table(
        "firings",
        "user_id bigint, window_start timestamp, firing bigint, late_seq bigint, money_sum bigint",
    )
    archive_run.replay(
        ORDERS, ["user_id", "money", "event_time"], start_sum_history, firings
    )
    return firings.read()


def order_late_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published window sums after backfilling the too-late orders."""
    archive_run = ArchiveRun(spark, data_dir, "backfill")
    table = archive_run.keyed_table("sums", BACKFILL_SUMS_SCHEMA, WINDOW_KEY)
    too_late = archive_run.append_table("diverted", ORDER_SCHEMA)
    sums = TransformSink(lambda df: df.to(table.schema), table)
    archive_run.replay(ORDERS, ORDER_COLUMNS, start_sums_with_lateness, sums, too_late)
    backfill(table, too_late.read())
    return get_backfilled_windows(table)


def stream_console_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print window sums to stdout and too-late orders to stderr as the job runs.

    Return all printed output as ``channel`` and ``line`` columns.
    """
    archive_run = ArchiveRun(spark, data_dir, "monitor")
    consoles = {
        "stdout": ConsoleSink("result"),
        "stderr": ConsoleSink("too late", to_stderr=True),
    }
    logs = {
        channel: archive_run.append_table(channel, "line string")
        for channel in consoles
    }
    sums, too_late = (
        FanOutSink(console, TransformSink(console.lines, logs[channel]))
        for channel, console in consoles.items()
    )
    archive_run.replay(ORDERS, ORDER_COLUMNS, start_sums_with_lateness, sums, too_late)
    return union_with_labels(
        "channel", {channel: log.read() for channel, log in logs.items()}
    )


def order_delay_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and total amount of orders that each candidate watermark delay would drop."""
    return compute_delay_tradeoff(read_table(spark, data_dir, ORDERS))


def order_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the p50, p90 and p99 order arrival delays per feed and day."""
    return compute_delay_quantiles(read_table(spark, data_dir, ORDERS))
