"""Tests for user-defined Python functions over sliding windows, checked against a row-by-row reference model."""

from __future__ import annotations

import math
import operator
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import spark_partition_id, unix_millis

from rillmark.jobs.ads.user_windows import BUSIEST_USER, CLICK_COUNT
from rillmark.operators import sliding_user_code
from rillmark.operators.lateness import FIRST_END, WINDOW_END, EventWindows
from rillmark.operators.user_code import UserAggregate, WindowFunction
from rillmark.session import using_settings
from rillmark.streaming.window_queries import (
    aggregate_task,
    function_task,
    start_window_tasks,
)
from tests.streams import collect_multiset

SCHEMA = "seq bigint, key string, time bigint, uid int"
WINDOWS = EventWindows("time", size_ms=60, slide_ms=10, delay_ms=5)


@pytest.mark.parametrize(
    ("most_dealt_rows", "merged"), [(10_000, False), (150, False), (10_000, True)]
)
def test_each_window_receives_its_rows_in_order(
    rig, monkeypatch, most_dealt_rows, merged
):
    monkeypatch.setattr(sliding_user_code, "MOST_DEALT_ROWS", most_dealt_rows)
    rng = random.Random(5)
    keys = ["hot"] * 12 + [None, None, "rare"]
    event_times = [seq * 5 - rng.choice([0, 0, 10, 35, 90]) for seq in range(-150, 150)]
    rows = [
        (seq, rng.choice(keys), time, rng.choice([None, 1, 2, 3]))
        for seq, time in enumerate(event_times)
    ]
    max_event_time = -math.inf
    uids_by_window = defaultdict(list)
    for _, key, time, uid in rows:
        for end in range(time // 10 * 10 + 10, time + 61, 10):
            if max_event_time < end + 5:
                uids_by_window[key, end - 60, end].append(uid or 0)
        max_event_time = max(max_event_time, time)

    def describe_window(key, bounds, window_rows):
        return [
            (repr((*key, *bounds, [(row.uid or 0, *row[1:]) for row in window_rows])),)
        ]

    def build_expected_rows(uids):
        return sorted(Counter(uids).items()) if merged else list(zip(sorted(uids)))

    list_aggregate = UserAggregate(
        list,
        lambda uids, uid: [*uids, uid or 0],
        operator.iadd,
        lambda uids: (repr(sorted(uids)),),
        "s string",
    )
    schema = "key string, window_start timestamp, window_end timestamp, s string"
    aggregate_sink = rig.append_table("listed", schema)
    function_sink = rig.append_table("described", schema)
    window_fn = WindowFunction(describe_window, ["uid"], "s string", merged)
    tasks = [
        aggregate_task(["key"], "uid", list_aggregate, aggregate_sink),
        function_task(["key"], window_fn, function_sink),
    ]
    rig.feed(
        SCHEMA,
        [rows[:170], rows[170:]],
        lambda stream: start_window_tasks(stream, WINDOWS, tasks, rig.run),
    ).finish()

    bounds_ms = {bound: unix_millis(bound) for bound in ("window_start", "window_end")}
    assert collect_multiset(aggregate_sink.read().withColumns(bounds_ms)) == Counter(
        (*window, repr(sorted(uids))) for window, uids in uids_by_window.items()
    )
    assert collect_multiset(function_sink.read().withColumns(bounds_ms)) == Counter(
        (*window, repr((*window, build_expected_rows(uids))))
        for window, uids in uids_by_window.items()
    )


def test_windows_in_dense_time_range_are_split_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(sliding_user_code, "MOST_DEALT_ROWS", 500)
    counts_df = spark.range(100).selectExpr(
        "id AS uid", f"10L AS {FIRST_END}", f"60L AS {WINDOW_END}", "2L AS copies"
    )
    with using_settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "8"},
    ):
        results = sliding_user_code.apply_to_windows(
            counts_df, WINDOWS, [], BUSIEST_USER
        )
        results = results.withColumn("task", spark_partition_id()).collect()
    assert sorted(row[:3] for row in results) == [
        (end, 200, 2) for end in range(10, 61, 10)
    ]
    assert len({row.task for row in results}) > 1


class ShuffleCounter:
    """A sink that tracks its total row count and the maximum number of records written by any upstream shuffle."""

    rows = shuffled = 0

    def write(self, df, batch_id):
        self.rows += len(df.collect())
        nodes = [df._jdf.queryExecution().executedPlan()]
        while nodes:
            node = nodes.pop()
            if node.nodeName() == "AdaptiveSparkPlan":
                nodes.append(node.executedPlan())
            elif node.nodeName().endswith("QueryStage"):
                nodes.append(node.plan())
            elif node.nodeName() == "Exchange":
                self.shuffled = max(
                    self.shuffled, node.metrics().apply("shuffleRecordsWritten").value()
                )
            nodes.extend(
                node.children().apply(i) for i in range(node.children().size())
            )


def test_rows_are_not_shuffled_once_per_window(rig):
    rows = [(seq, str(seq), seq * 10, 1) for seq in range(480)]
    sinks = [ShuffleCounter(), ShuffleCounter()]
    tasks = [
        aggregate_task(["key"], "uid", CLICK_COUNT, sinks[0]),
        function_task(["key"], BUSIEST_USER, sinks[1]),
    ]
    rig.feed(
        SCHEMA,
        [rows],
        lambda stream: start_window_tasks(stream, WINDOWS, tasks, rig.run),
    ).finish()
    for sink in sinks:
        assert sink.rows == 6 * len(rows)
        assert 0.9 * len(rows) < sink.shuffled < 1.2 * len(rows)
