"""The live sales dashboard: totals since local midnight, every second."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    row_number,
    timestamp_millis,
    unix_millis,
)

from rillmark.functions.conditions import all_not_null
from rillmark.functions.money import CENTS_TYPE, to_decimal_amount
from rillmark.jobs.folders import ArchiveRun
from rillmark.operators.day_to_date import (
    DAY,
    TICK,
    LocalDays,
    forward_fill_ticks,
    top_keys_per_tick,
)
from rillmark.operators.measures import Measure
from rillmark.operators.ranking import RANK
from rillmark.sinks import Sink
from rillmark.sinks.routing import TransformSink
from rillmark.streaming.day_to_date import DayToDateSink
from rillmark.streaming.runs import Run, StreamJob, start_stream

SALES = "category_sales"
SHOP_DAYS = LocalDays()
TOTALS_SCHEMA = f"tick timestamp, category string, category_total {CENTS_TYPE}"
DASHBOARD_SCHEMA = f"tick timestamp, place int, category string, category_total {CENTS_TYPE}, day_total {CENTS_TYPE}"


def get_valid_sales(df: DataFrame, days: LocalDays) -> DataFrame:
    """Return rows with a valid price, adding a decimal ``amount`` and the day and tick of their arrival time."""
    valid_sales = df.withColumn("amount", to_decimal_amount(col("price"))).where(
        all_not_null("amount")
    )
    return days.place(valid_sales, unix_millis("arrival_ts")).drop(
        "price", "arrival_ts"
    )


def get_top_categories(
    totals: DataFrame, period_cols: Sequence[str], places: int
) -> DataFrame:
    """Return each period's top categories by ``category_total``, with the ``day_total`` across all categories."""
    rank_window = Window.partitionBy(*period_cols).orderBy(
        desc("category_total"), asc_nulls_last("category")
    )
    period_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_cols = {
        RANK: row_number().over(rank_window),
        "day_total": F.sum("category_total").over(period_window).cast(CENTS_TYPE),
    }
    return totals.withColumns(window_cols).where(col(RANK) <= places)


def _start_totals(
    sales: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    sink: Sink,
    run: Run,
    days: LocalDays,
) -> StreamJob:
    output_sink = TransformSink(
        lambda df: transform(df.withColumn("category_total", F.round("amount", 2))),
        sink,
    )
    measures = {"amount": Measure(col("amount"), F.sum)}
    totals_sink = DayToDateSink(
        sales.sparkSession,
        run.state_path("increments"),
        ["category"],
        measures,
        output_sink,
    )
    return start_stream(
        get_valid_sales(sales, days).select(DAY, TICK, "category", "amount"),
        totals_sink.write,
        run,
    )


def _tick() -> Column:
    return timestamp_millis(TICK).alias("tick")


def _try_cast_cents(col_name: str) -> Column:
    """Cast a total to ``CENTS_TYPE``, returning null while it overflows instead of failing the job."""
    return col(col_name).try_cast(CENTS_TYPE).alias(col_name)


def start_category_totals(
    sales: DataFrame, sink: Sink, run: Run, *, days: LocalDays = SHOP_DAYS
) -> StreamJob:
    """At each tick with a sale, upsert the day-to-date total of every category with sales so far that day."""

    def build_snapshots(totals: DataFrame) -> DataFrame:
        return forward_fill_ticks(totals, days).select(
            _tick(), "category", _try_cast_cents("category_total")
        )

    return _start_totals(sales, build_snapshots, sink, run, days)


def start_dashboard(
    sales: DataFrame,
    sink: Sink,
    run: Run,
    *,
    days: LocalDays = SHOP_DAYS,
    places: int = 3,
) -> StreamJob:
    """At each tick with a sale, upsert the day-to-date total and top categories, keyed by ``tick`` and ``place``.

    Sales may arrive out of order: ticks affected by a late record are upserted again.
    """

    def build_snapshots(totals: DataFrame) -> DataFrame:
        ranked = top_keys_per_tick(totals, "category", "category_total", days, places)
        return ranked.select(
            _tick(),
            RANK,
            "category",
            _try_cast_cents("category_total"),
            _try_cast_cents("overall").alias("day_total"),
        )

    return _start_totals(sales, build_snapshots, sink, run, days)


def sales_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day-to-date total (UTC+8) and the top three categories for every second with a sale."""
    archive_run = ArchiveRun(spark, data_dir, "sales-dashboard")
    snapshots = archive_run.keyed_table("snapshots", DASHBOARD_SCHEMA, ["tick", RANK])
    start_dashboard(archive_run.stream(SALES), snapshots, archive_run.run).finish()
    return snapshots.read()


def sales_category_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's day-to-date total (UTC+8) for every second with a sale."""
    archive_run = ArchiveRun(spark, data_dir, "category-totals")
    totals = archive_run.keyed_table("totals", TOTALS_SCHEMA, ["tick", "category"])
    start_category_totals(archive_run.stream(SALES), totals, archive_run.run).finish()
    return totals.read()
