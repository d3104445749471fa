"""Updating order aggregates: hourly revenue with order amendments, and a per-user changelog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, timestamp_millis

from rillmark.functions.conditions import all_not_null
from rillmark.functions.times import HOUR_MS, bucket_start
from rillmark.jobs.folders import ArchiveRun
from rillmark.jobs.orders.windows import ORDERS
from rillmark.operators.measures import max_measure, min_measure, total
from rillmark.sinks import Sink
from rillmark.sinks.tables import KeyedTable
from rillmark.streaming.running import start_changelog
from rillmark.streaming.runs import Run, StreamJob
from rillmark.streaming.upserts import start_upsert_sums

REVENUE_KEY = ["hour_start", "product"]
REVENUE_SCHEMA = (
    "hour_start timestamp, product string, order_count bigint, money_sum bigint"
)


def revenue_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the revenue report table, which deletes a row when its order count drops to zero."""
    return KeyedTable(
        spark, path, REVENUE_SCHEMA, REVENUE_KEY, deleted_when="order_count = 0"
    )


def start_product_revenue(
    orders: DataFrame, report: Sink, run: Run, *, period_ms: int = HOUR_MS
) -> StreamJob:
    """Upsert order count and revenue per UTC hour and product, using only the latest version of each order."""
    valid_orders = orders.where(all_not_null("order_id", "event_time"))
    bucketed_orders = valid_orders.withColumn(
        "hour_start", timestamp_millis(bucket_start(col("event_time"), period_ms))
    )
    sums = {"money_sum": col("money")}
    return start_upsert_sums(
        bucketed_orders, "order_id", REVENUE_KEY, "order_count", sums, report, run
    )


def product_revenue_amended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly revenue per product, where a resent order replaces its earlier version."""
    archive_run = ArchiveRun(spark, data_dir, "product-revenue")
    report = revenue_table(spark, archive_run.path("revenue"))
    archive_run.replay(
        ORDERS,
        ["order_id", "product", "money", "event_time"],
        start_product_revenue,
        report,
    )
    return report.read()


def order_measures_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sum, max and min of each user's order values as a changelog of additions and retractions."""
    archive_run = ArchiveRun(spark, data_dir, "order-changes")
    money = col("money")
    changelog = archive_run.append_table(
        "log",
        "seq bigint, is_add boolean, user_id bigint, money_sum bigint, max_money int, min_money int",
    )
    measures = {
        "money_sum": total(money),
        "max_money": max_measure(money),
        "min_money": min_measure(money),
    }
    archive_run.replay(
        ORDERS, ["user_id", "money"], start_changelog, ["user_id"], measures, changelog
    )
    return changelog.read()
