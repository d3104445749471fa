"""Serve user purchase data from a key-value store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, max_by, when

from rillmark.functions.conditions import all_not_null
from rillmark.jobs.folders import ArchiveRun
from rillmark.jobs.orders.windows import ORDERS
from rillmark.operators.measures import count, total
from rillmark.operators.unions import union_all
from rillmark.sinks import Sink, key_value
from rillmark.streaming.ordered import OrderedBatch, start_ordered
from rillmark.streaming.running import RunningState
from rillmark.streaming.runs import Run, StreamJob


def _user_key(prefix: str) -> Column:
    return concat(lit(f"{prefix}:"), col("user_id").cast("string"))


def start_order_serving(
    orders: DataFrame, store: Sink, run: Run, *, channel: str = "orders"
) -> StreamJob:
    """Update a key-value store from the order stream, and publish each order's product to a channel.

    The string ``last:<user>`` is the user's latest product, the list ``history:<user>`` all their
    products in order, and the set ``products:<user>`` the distinct ones. The sorted set ``units``
    scores every product by the units sold.
    """
    spark = orders.sparkSession
    history_state = RunningState(
        spark, run.state_path("history"), ["user_id"], ["seq"], {"length": count()}
    )
    units_state = RunningState(
        spark,
        run.state_path("units"),
        ["product"],
        ["seq"],
        {"units": total(col("amount"))},
    )

    def process_batch(batch: OrderedBatch) -> None:
        product = col("product")
        latest_products = batch.rows.groupBy("user_id").agg(
            max_by("product", "seq").alias("product")
        )
        entries = union_all(
            key_value.string_entries(latest_products, _user_key("last"), product),
            key_value.list_entries(
                history_state.continued(batch),
                _user_key("history"),
                col("length") - 1,
                product,
            ),
            key_value.set_entries(batch.rows, _user_key("products"), product),
            key_value.sorted_set_entries(
                units_state.changed_totals(batch), lit("units"), product, col("units")
            ),
            key_value.channel_entries(batch.rows, lit(channel), col("seq"), product),
        )
        batch.write(
            (store, entries), history_state.update(batch), units_state.update(batch)
        )

    valid_orders = orders.where(all_not_null("user_id", "product")).select(
        "seq", "user_id", "product", "amount"
    )
    return start_ordered(valid_orders, process_batch, run, keys=["user_id"])


def order_kv_structures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final store contents: one row per stored product, with its list index or score."""
    archive_run = ArchiveRun(spark, data_dir, "order-serving")
    store = key_value.FolderStore(spark, archive_run.path("store"))
    archive_run.replay(
        ORDERS, ["user_id", "product", "amount"], start_order_serving, store
    )
    structure = col("structure")
    member = col("member")
    value = col("value")
    is_string_or_list = structure.isin(key_value.STRING, key_value.LIST)
    return (
        store.read()
        .where(structure != key_value.CHANNEL)
        .select(
            "structure",
            "store_key",
            when(is_string_or_list, value).otherwise(member).alias("item"),
            when(is_string_or_list, member)
            .otherwise(value)
            .cast("bigint")
            .alias("figure"),
        )
    )
