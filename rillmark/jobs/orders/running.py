"""Running aggregates emitted after every order."""

from __future__ import annotations

import operator
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rillmark.functions.conditions import all_not_null
from rillmark.jobs.folders import ArchiveRun
from rillmark.jobs.orders.windows import ORDERS
from rillmark.operators.folds import Fold, FoldCombiner
from rillmark.operators.measures import max_measure, max_by_measure, min_by_measure
from rillmark.sinks import Sink
from rillmark.sinks.routing import select_columns_sink
from rillmark.streaming.running import start_running_folds, start_running
from rillmark.streaming.runs import Run, StreamJob

RUNNING_TOTAL = Fold(
    operator.add,
    "bigint",
    FoldCombiner(empty=0, extend=operator.add, apply=operator.add),
)

# A balance clamped at zero, so refunds cannot make it negative. Any sequence of orders maps the
# balance to max(balance + sum, floor), so the combiner only needs a (sum, floor) accumulator.
FLOORED_TOTAL = Fold(
    lambda balance, money: max(0, balance + money),
    "bigint",
    FoldCombiner(
        empty=(0, float("-inf")),
        extend=lambda acc, money: (acc[0] + money, max(0, acc[1] + money)),
        apply=lambda balance, acc: max(balance + acc[0], acc[1]),
    ),
)


def filter_priced_orders(orders: DataFrame) -> DataFrame:
    return orders.where(all_not_null("money"))


def start_user_maximum(orders: DataFrame, sink: Sink, run: Run) -> StreamJob:
    """Append every order with its user's running maximum value and the first order that reached it."""
    measures = {"best": max_by_measure("money", "seq", "order_id")}
    select_exprs = (
        "best.money AS max_money",
        "best.seq AS max_seq",
        "best.order_id AS max_order_id",
    )
    output_sink = select_columns_sink(["seq", "user_id", "money", *select_exprs], sink)
    return start_running(
        filter_priced_orders(orders), ["user_id"], measures, output_sink, run
    )


def start_product_extremes(orders: DataFrame, sink: Sink, run: Run) -> StreamJob:
    """Append every order with its product's running min and max values and the first order at the minimum."""
    measures = {
        "least": min_by_measure("money", "seq", "order_id"),
        "max_money": max_measure(col("money")),
    }
    select_exprs = (
        "least.money AS min_money",
        "max_money",
        "least.seq AS min_seq",
        "least.order_id AS min_order_id",
    )
    output_sink = select_columns_sink(["seq", "product", *select_exprs], sink)
    return start_running(
        filter_priced_orders(orders), ["product"], measures, output_sink, run
    )


def start_user_folds(
    orders: DataFrame, folds: Mapping[str, Fold], sink: Sink, run: Run
) -> StreamJob:
    """Append every order with the running results of ``folds`` over its user's order values."""
    return start_running_folds(
        filter_priced_orders(orders), ["user_id"], "money", folds, sink, run
    )


def order_running_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each order, return its user's running maximum value and the order that set it."""
    archive_run = ArchiveRun(spark, data_dir, "user-maximum")
    results = archive_run.append_table(
        "results",
        "seq bigint, user_id bigint, money int, max_money int, max_seq bigint, max_order_id string",
    )
    archive_run.replay(
        ORDERS, ["order_id", "user_id", "money"], start_user_maximum, results
    )
    return results.read()


def order_running_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each order, return its product's running min and max values and the order that set the minimum."""
    archive_run = ArchiveRun(spark, data_dir, "product-extremes")
    results = archive_run.append_table(
        "results",
        "seq bigint, product string, min_money int, max_money int, min_seq bigint, min_order_id string",
    )
    archive_run.replay(
        ORDERS, ["order_id", "product", "money"], start_product_extremes, results
    )
    return results.read()


def order_running_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each order, return its user's running total, both unclamped and clamped at zero."""
    archive_run = ArchiveRun(spark, data_dir, "user-folds")
    results = archive_run.append_table(
        "results",
        "seq bigint, user_id bigint, running_total bigint, floored_total bigint",
    )
    folds = {"running_total": RUNNING_TOTAL, "floored_total": FLOORED_TOTAL}
    archive_run.replay(ORDERS, ["user_id", "money"], start_user_folds, folds, results)
    return results.read()
