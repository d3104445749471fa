"""Tests for scalable query plans and balanced tasks when one key holds half of all rows."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import spark_partition_id

from rillmark.jobs.ads import clicks, trend
from rillmark.jobs.orders import reviews, windows
from rillmark.jobs.orders.running import FLOORED_TOTAL
from rillmark.jobs.sales import daily
from rillmark.jobs.students import lookups
from rillmark.jobs.topics import load
from rillmark.jobs.traffic import readings
from rillmark.operators import event_clock
from rillmark.operators.event_clock import with_event_clock
from rillmark.operators.folds import running_fold
from rillmark.operators.joins import join_lookup
from rillmark.operators.lateness import EventWindows, classify_lateness
from rillmark.operators.measures import count
from rillmark.operators.running import running
from rillmark.operators.windows import sessions, time_windows
from rillmark.plans.inspection import summarize_plan
from rillmark.plans.sizing import repartition_if_small
from rillmark.plans.spans import HotKeys
from rillmark.session import using_settings

NUM_ROWS = 100_000
# Disable adaptive execution so that only the operator itself can mitigate skew.
FIXED_PARTITION_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
}
SKEW_RESISTANT_OPERATORS = {
    "running": lambda df: running(df, ["key"], ["seq"], {"result": count()}),
    "clock": lambda df: with_event_clock(df, "key").withColumnRenamed(
        "clock_ms", "result"
    ),
    "fold": lambda df: running_fold(
        df, ["key"], "seq", "value", {"result": FLOORED_TOTAL}
    ),
    "lookup": lambda df: join_lookup(
        df, df.selectExpr("seq AS key", "value AS result"), "key"
    ),
}


@pytest.fixture
def skewed(spark):
    return spark.range(NUM_ROWS).selectExpr(
        "id AS seq", "if(id % 2 = 0, 0, id % 1000) AS key", "id % 7 AS value"
    )


@pytest.mark.parametrize(
    "operator", SKEW_RESISTANT_OPERATORS.values(), ids=SKEW_RESISTANT_OPERATORS
)
def test_hot_key_is_split_across_tasks(spark, skewed, operator):
    with using_settings(spark, FIXED_PARTITION_SETTINGS):
        partition_ids = (
            operator(skewed)
            .select(spark_partition_id().alias("task"), "result")
            .toPandas()["task"]
        )
    assert (
        len(partition_ids) == NUM_ROWS
        and partition_ids.value_counts().max() < NUM_ROWS / 5
    )


def test_long_single_key_history_is_split_across_tasks(spark):
    history_df = spark.range(NUM_ROWS).selectExpr("0 AS key", "id * 10 AS time")
    measures = {"n": count()}
    sliding_df = time_windows(
        history_df, ["key"], measures, EventWindows("time", size_ms=30, slide_ms=10)
    )
    with using_settings(spark, FIXED_PARTITION_SETTINGS):
        for df, num_rows in (
            (sliding_df, 3 * NUM_ROWS),
            (sessions(history_df, ["key"], "time", 9, measures), NUM_ROWS),
        ):
            partition_counts = (
                df.groupBy(spark_partition_id()).sum("n").toPandas()["sum(n)"]
            )
            assert (
                partition_counts.sum() == num_rows
                and partition_counts.max() < num_rows / 5
            )
    assert [
        row.n for row in sessions(history_df, ["key"], "time", 10, measures).collect()
    ] == [NUM_ROWS]


def test_old_order_does_not_widen_review_time_filter(spark):
    due_df = spark.createDataFrame(
        [(0, 5), (90_000, 90_005), (90_010, 90_015)], "event_time bigint, due_ms bigint"
    )
    filtered_df = (
        spark.range(100_000)
        .toDF("review_time")
        .where(reviews.build_review_time_filter(due_df))
    )
    assert sorted(row.review_time for row in filtered_df.collect()) == [
        *range(6),
        *range(90_000, 90_016),
    ]


def test_detects_only_the_hot_key(skewed):
    hot_keys = HotKeys.measure(skewed, ["key"])
    assert [
        row.key
        for row in skewed.where(hot_keys.match).select("key").distinct().collect()
    ] == [0]


@pytest.mark.parametrize(
    ("job", "shuffles", "columns"),
    [
        (clicks.ad_click_time_labels, 0, [["seq", "payload"]]),
        (trend.ad_clicks_sliding_per_ad, 2, [["payload"]]),
        (readings.traffic_parse, 0, [["seq", "raw_line"]]),
        (windows.order_sessions, 3, [["user_id", "money", "event_time"]]),
        (daily.sales_day_report, 2, [["arrival_ts", "category", "price"]]),
        (daily.sales_vs_previous_day, 2, [["arrival_ts", "category", "price"]]),
        (load.ad_topic_skew_profile, 3, [["topic", "partition_no", "msg_key"]]),
    ],
)
def test_report_scans_table_once_without_python_steps(
    spark, odd_tables, job, shuffles, columns
):
    plan = summarize_plan(job(spark, odd_tables))
    assert (plan.shuffles, plan.scanned_columns) == (shuffles, columns)
    assert plan.json_parses == ("payload" in columns[0])
    assert (
        plan.python_steps == plan.pairwise_joins == plan.single_partition_shuffles == 0
    )


def test_reviews_use_equi_join_and_predicate_pushdown(spark, odd_tables):
    plan = summarize_plan(reviews.product_ratings(spark, odd_tables))
    assert plan.pairwise_joins == plan.single_partition_shuffles == 0
    assert len(plan.pushed_filters) == 2 and all(
        "IsNotNull(order_id)" in filters for filters in plan.pushed_filters
    )


def test_lookup_is_broadcast_only_below_threshold(spark, odd_tables):
    broadcast_plan = summarize_plan(lookups.score_name_lookup(spark, odd_tables))
    with using_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100"}):
        shuffle_plan = summarize_plan(lookups.score_name_lookup(spark, odd_tables))
    assert (
        broadcast_plan.broadcasts,
        broadcast_plan.shuffles,
        shuffle_plan.broadcasts,
        shuffle_plan.shuffles,
    ) == (1, 0, 0, 2)


def test_plan_summary_counts_python_steps(spark, odd_tables):
    assert (
        summarize_plan(daily.sales_daily_user_aggregate(spark, odd_tables)).python_steps
        == 2
    )


@pytest.mark.parametrize("stored_bytes", [1_000, 2**40])
def test_tiny_and_large_inputs_are_not_repartitioned_for_decoding(skewed, stored_bytes):
    assert repartition_if_small(skewed, "seq", stored_bytes) is skewed


def test_deadline_clock_is_exact_across_blocks_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(event_clock, "INSTANTS_PER_BLOCK", 16)
    events_df = spark.range(3000).selectExpr(
        "id AS seq", "id - pmod(hash(id), 90) + if(id = 900, 400, 0) AS time"
    )
    window_spec = EventWindows("time", size_ms=10, delay_ms=20, lateness_ms=25)
    with using_settings(spark, FIXED_PARTITION_SETTINGS):
        deadline_clock_df = event_clock.with_deadline_clock(
            events_df, "time", window_spec.step_ms, window_spec.deadlines_ms
        )
        assert summarize_plan(deadline_clock_df).broadcasts == 0
        clock_dfs = deadline_clock_df, with_event_clock(events_df, "time")
        actual, expected = (
            dict(classify_lateness(df, window_spec).select("seq", "status").collect())
            for df in clock_dfs
        )
    assert actual == expected
