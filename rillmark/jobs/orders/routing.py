"""Order routing: merging, splitting, partitioning and deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, pmod, when

from rillmark.jobs.folders import ArchiveRun
from rillmark.jobs.orders.late import ORDER_COLUMNS, ORDER_SCHEMA
from rillmark.jobs.orders.reviews import REVIEWS
from rillmark.jobs.orders.windows import ORDERS
from rillmark.operators.partitioning import PARTITION_NO, hash_partition
from rillmark.sinks import Sink
from rillmark.sinks.routing import side_output_sink
from rillmark.streaming.first_rows import deduplicate_keeping_null_ids
from rillmark.streaming.runs import Run, StreamJob, start_stream

LARGE_AND_SMALL_ORDERS = """
SELECT user_id, product, amount FROM orders_feed_a WHERE amount > :boundary
UNION ALL
SELECT user_id, product, amount FROM orders_feed_b WHERE amount < :boundary
"""


def start_feed_merge(
    feed_a: DataFrame, feed_b: DataFrame, sink: Sink, run: Run, *, boundary: int = 2
) -> StreamJob:
    """Register both feeds as temp views, and append orders with ``amount`` above ``boundary`` in A or below it in B."""
    feed_a.createOrReplaceTempView("orders_feed_a")
    feed_b.createOrReplaceTempView("orders_feed_b")
    return start_stream(
        feed_a.sparkSession.sql(LARGE_AND_SMALL_ORDERS, {"boundary": boundary}),
        sink.write,
        run,
    )


def activity(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Union orders and reviews under a common schema, where ``figure`` is the order value or the star rating."""
    columns = "kind", "source_id", "order_id", "activity_ms", "figure"
    order_events = orders.select(
        lit("order"), "seq", "order_id", "event_time", "money"
    ).toDF(*columns)
    review_events = reviews.select(
        lit("review"), "review_id", "order_id", "review_time", "stars"
    ).toDF(*columns)
    return order_events.unionByName(review_events)


def start_parity_split(
    orders: DataFrame, even_sink: Sink, odd_sink: Sink, run: Run
) -> StreamJob:
    """Route each order to a sink by the parity of ``money``. Orders with null ``money`` are dropped."""
    remainder = pmod("money", 2)
    tagged_orders = orders.withColumn(
        "output_name", when(remainder == 0, "even").when(remainder == 1, "odd")
    )
    return start_stream(
        tagged_orders,
        side_output_sink("output_name", {"even": even_sink, "odd": odd_sink}).write,
        run,
    )


def start_deduplication(orders: DataFrame, sink: Sink, run: Run) -> StreamJob:
    """Deduplicate by order id, appending the first row per id and every row with a null id."""
    return start_stream(
        deduplicate_keeping_null_ids(orders, "order_id"), sink.write, run, mode="update"
    )


def write_by_user(orders: DataFrame, path: str, num_partitions: int) -> None:
    """Write orders as Parquet, hash-partitioned by user id with one directory per partition.

    Each task writes directly to the partition directories, which avoids a shuffle and keeps a
    high-volume user from skewing a single task.
    """
    orders.withColumn(
        PARTITION_NO, hash_partition(num_partitions, "user_id")
    ).write.partitionBy(PARTITION_NO).parquet(path)


def order_feeds_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of feed A's orders of more than two units and feed B's orders of fewer than two."""
    archive_run = ArchiveRun(spark, data_dir, "feed-merge")
    merged = archive_run.append_table(
        "merged", "user_id bigint, product string, amount int"
    )
    feed_a, feed_b = (
        archive_run.stream(ORDERS).where(col("feed") == feed) for feed in ("a", "b")
    )
    start_feed_merge(feed_a, feed_b, merged, archive_run.run).finish()
    return merged.read()


def order_activity_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order and review streams merged into one activity feed."""
    archive_run = ArchiveRun(spark, data_dir, "activity")
    feed = archive_run.append_table(
        "feed",
        "kind string, source_id bigint, order_id string, activity_ms bigint, figure int",
    )
    start_stream(
        activity(archive_run.stream(ORDERS), archive_run.stream(REVIEWS)),
        feed.write,
        archive_run.run,
    ).finish()
    return feed.read()


def order_parity_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route orders to the ``even`` and ``odd`` outputs and return the union of both."""
    archive_run = ArchiveRun(spark, data_dir, "parity")
    even_table, odd_table = (
        archive_run.append_table(name, "seq bigint, output_name string, money int")
        for name in ("even", "odd")
    )
    start_parity_split(
        archive_run.stream(ORDERS).select("seq", "money"),
        even_table,
        odd_table,
        archive_run.run,
    ).finish()
    return even_table.read().unionByName(odd_table.read())


def order_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order stream deduplicated by order id."""
    archive_run = ArchiveRun(spark, data_dir, "deduplication")
    deduplicated = archive_run.append_table("orders", ORDER_SCHEMA)
    archive_run.replay(ORDERS, ORDER_COLUMNS, start_deduplication, deduplicated)
    return deduplicated.read()


def order_partition_by_user(
    spark: SparkSession, data_dir: str, num_partitions: int = 8
) -> DataFrame:
    """Write orders partitioned by user, and return each user's partition number and row count."""
    archive_run = ArchiveRun(spark, data_dir, "orders-by-user")
    write_by_user(archive_run.read(ORDERS), archive_run.path("orders"), num_partitions)
    partitioned_orders = spark.read.schema(
        f"user_id bigint, {PARTITION_NO} int"
    ).parquet(archive_run.path("orders"))
    return partitioned_orders.groupBy("user_id", PARTITION_NO).agg(
        count("*").alias("row_count")
    )
