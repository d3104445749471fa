"""Test SQL sliding and session windows over an out-of-order stream against a row-by-row reference model."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import unix_millis

from rillmark.jobs.orders.windows import ORDERS, order_sql_windows, filter_timed_orders
from rillmark.sources.tables import SCHEMAS, read_table
from tests.small_tables import arrow_table
from tests.streams import collect_multiset

pytestmark = pytest.mark.side_by_side

GAP, DELAY = 10_000, 2_000


def reference_window_results(orders) -> Counter:
    max_event_time, sliding, sessions = -math.inf, defaultdict(list), defaultdict(dict)
    for order in sorted(orders):
        ts, user_sessions = order.event_time, sessions[order.user_id]
        for end in range(ts // 10_000 * 10_000 + 10_000, ts + 60_001, 10_000):
            if max_event_time < end + DELAY:
                sliding["sliding", order.user_id, end - 60_000, end].append(order.money)
        overlapping = [
            (start, end)
            for start, end in user_sessions
            if max_event_time < end + DELAY and start <= ts + GAP and ts <= end
        ]
        starts, ends = zip((ts, ts + GAP), *overlapping)
        if max_event_time < max(ends) + DELAY:
            user_sessions[min(starts), max(ends)] = [
                order.money,
                *[amount for span in overlapping for amount in user_sessions.pop(span)],
            ]
        max_event_time = max(max_event_time, ts)
    amounts_by_window = sliding | {
        ("session", user, *span): user_sessions[span]
        for user, user_sessions in sessions.items()
        for span in user_sessions
    }
    non_null_amounts = {
        window: [amount for amount in values if amount is not None]
        for window, values in amounts_by_window.items()
    }
    return Counter(
        (
            *window,
            len(amounts_by_window[window]),
            max(values, default=None),
            min(values, default=None),
        )
        for window, values in non_null_amounts.items()
    )


def assert_matches_model(spark, tables_dir):
    bounds_ms = {bound: unix_millis(bound) for bound in ("window_start", "window_end")}
    expected = reference_window_results(
        filter_timed_orders(read_table(spark, tables_dir, ORDERS)).collect()
    )
    assert (
        collect_multiset(order_sql_windows(spark, tables_dir).withColumns(bounds_ms))
        == expected
    )


def test_stored_orders_match_model(spark, tables):
    assert_matches_model(spark, tables)


def test_out_of_order_events_near_session_gap_with_duplicate_timestamps(
    spark, tmp_path
):
    rng = random.Random(3)
    event_times = [
        (seq // 2 - rng.choice([0, 0, 2, 9, 11, 12, 13, 20, 22, 30, 40])) * 1000
        for seq in range(-1500, 1500)
    ]
    orders = [
        (seq, 0, "a", "o", rng.randrange(14), "p", 1, seq, ts)
        for seq, ts in enumerate(event_times)
    ]
    pq.write_table(arrow_table(SCHEMAS[ORDERS], orders), tmp_path / f"{ORDERS}.parquet")
    assert_matches_model(spark, str(tmp_path))
