"""Review deadlines: automatic five-star reviews, their timers and their effect on ratings."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    expr,
    floor,
    lit,
    log2,
    timestamp_millis,
    when,
)

from rillmark.functions.conditions import all_not_null
from rillmark.functions.text import to_json_object
from rillmark.functions.times import SECOND_MS
from rillmark.jobs.folders import ArchiveRun
from rillmark.jobs.orders.windows import ORDERS
from rillmark.operators import decoding
from rillmark.operators.joins import join_first_event_within
from rillmark.operators.ranking import first_per_key
from rillmark.operators.timers import DUE, FIRED_AT
from rillmark.operators.unions import union_all
from rillmark.plans.sizing import can_broadcast
from rillmark.sinks import Sink
from rillmark.sinks.routing import TransformSink
from rillmark.sinks.tables import SnapshotTable
from rillmark.sources.tables import read_table
from rillmark.streaming.runs import Run, StreamJob
from rillmark.streaming.timers import start_deadlines, start_timers

REVIEWS = "order_reviews"
REVIEW_TIMEOUT_MS = 5 * SECOND_MS
AUTO_STARS = 5
TIMER_COLUMNS = ["order_id", "user_id", "event_time"]
DECISION_SCHEMA = "order_id string, user_id bigint, deadline timestamp, outcome string, auto_stars int"


def with_timely_review(
    orders: DataFrame, reviews: DataFrame, timeout_ms: int
) -> DataFrame:
    """Add a ``review`` column with the earliest review between order completion and the deadline, or null."""
    joined = join_first_event_within(
        orders,
        reviews,
        "order_id",
        start="event_time",
        event_time="review_time",
        tie_break="review_id",
        within_ms=timeout_ms,
    )
    return joined.withColumnRenamed("first_event", "review")


def build_review_time_filter(due_orders: DataFrame) -> Column:
    """Build a ``review_time`` predicate that covers the orders' review windows with at most 64 ranges.

    Orders are bucketed by log2 of their age, so a much older order adds its own narrow range.
    """
    (max_event_time,) = due_orders.agg(F.max("event_time")).first()
    age_bucket = floor(
        log2(lit(max_event_time).cast("double") - col("event_time") + 1024)
    )
    time_ranges = (
        due_orders.groupBy(age_bucket).agg(F.min("event_time"), F.max(DUE)).collect()
    )
    return expr(
        " OR ".join(
            f"review_time BETWEEN {start_ms} AND {end_ms}"
            for _, start_ms, end_ms in time_ranges
        )
        or "false"
    )


def validate_orders(orders: DataFrame) -> DataFrame:
    """Add a validation verdict to each row. Setting a deadline requires an order id and an event time."""
    verdict = (
        when(col("order_id").isNull(), "no_order_id")
        .when(col("event_time").isNull(), "no_event_time")
        .otherwise(decoding.OK)
    )
    fields = {name: col(name) for name in TIMER_COLUMNS}
    return decoding.select_with_verdict(
        decoding.with_verdict(orders, verdict, to_json_object(**fields), fields),
        *fields,
    )


def start_auto_review(
    orders: DataFrame,
    read_reviews: Callable[[], DataFrame],
    decisions: Sink,
    rejects: Sink,
    run: Run,
    *,
    timeout_ms: int = REVIEW_TIMEOUT_MS,
) -> StreamJob:
    """Emit each order's outcome after its deadline: ``reviewed`` if reviewed in time, else ``auto`` with five stars.

    Reviews are reloaded for every decision batch, filtered to the time ranges that the batch needs.
    """

    def build_decisions(due_orders: DataFrame) -> DataFrame:
        reviews = read_reviews().where(build_review_time_filter(due_orders))
        if can_broadcast(due_ids := due_orders.select("order_id")):
            reviews = reviews.join(broadcast(due_ids), "order_id", "left_semi")
        orders = with_timely_review(
            due_orders,
            reviews.select("order_id", "review_time", "review_id"),
            timeout_ms,
        )
        is_automatic = col("review").isNull()
        return orders.select(
            "order_id",
            "user_id",
            timestamp_millis(DUE).alias("deadline"),
            when(is_automatic, "auto").otherwise("reviewed").alias("outcome"),
            when(is_automatic, AUTO_STARS).alias("auto_stars"),
        )

    validated_orders = validate_orders(orders)
    sink = TransformSink(build_decisions, decisions)
    return start_deadlines(
        validated_orders,
        "order_id",
        "event_time",
        timeout_ms,
        sink,
        run,
        rejects=rejects,
    )


def start_order_timers(
    orders: DataFrame,
    released: Sink,
    waiting: SnapshotTable,
    run: Run,
    *,
    timeout_ms: int = REVIEW_TIMEOUT_MS,
) -> StreamJob:
    """Buffer each order in ``waiting`` until its timer fires, then append it to ``released``."""
    valid_orders = orders.where(all_not_null("order_id", "event_time"))
    return start_timers(
        valid_orders, "order_id", "event_time", timeout_ms, released, waiting, run
    )


def compute_product_ratings(
    orders: DataFrame, reviews: DataFrame, timeout_ms: int = REVIEW_TIMEOUT_MS
) -> DataFrame:
    """Compute each product's average customer rating and its displayed rating, which includes automatic reviews."""
    valid_orders = orders.where(all_not_null("order_id", "event_time")).select(
        "seq", "order_id", "product", "event_time"
    )
    orders_with_reviews = with_timely_review(
        first_per_key(valid_orders, ["order_id"], "seq").drop("seq"),
        reviews,
        timeout_ms,
    )
    is_automatic = col("review").isNull()
    stars = when(col("review.stars").between(1, 5), col("review.stars"))
    return orders_with_reviews.groupBy("product").agg(
        count("*").alias("order_count"),
        count_if(is_automatic).alias("auto_count"),
        avg(stars).alias("customer_stars"),
        avg(when(is_automatic, AUTO_STARS).otherwise(stars)).alias("shown_stars"),
    )


def order_auto_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's outcome: reviewed by its buyer within 5 seconds, or given five stars automatically."""
    archive_run = ArchiveRun(spark, data_dir, "auto-review")
    decisions = archive_run.append_table("decisions", DECISION_SCHEMA)
    archive_run.replay(
        ORDERS,
        TIMER_COLUMNS,
        start_auto_review,
        lambda: archive_run.read(REVIEWS),
        decisions,
        archive_run.rejects(),
    )
    return decisions.read()


def order_release_timers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's due time and the ``seq`` of the row that fired its timer (null if still pending)."""
    archive_run = ArchiveRun(spark, data_dir, "order-timers")
    timer_schema = f"seq bigint, order_id string, user_id bigint, {DUE} bigint"
    released = archive_run.append_table(
        "released", f"{timer_schema}, {FIRED_AT} bigint"
    )
    waiting = SnapshotTable(spark, archive_run.path("waiting"), timer_schema)
    archive_run.replay(ORDERS, TIMER_COLUMNS, start_order_timers, released, waiting)
    return (
        union_all(released.read(), waiting.read())
        .drop("seq")
        .withColumnRenamed(FIRED_AT, "release_seq")
    )


def product_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's average rating with and without the automatic five-star reviews."""
    return compute_product_ratings(
        read_table(spark, data_dir, ORDERS), read_table(spark, data_dir, REVIEWS)
    )
