"""Tests for jobs with approximate, model-based or nondeterministic results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter
from functools import partial

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, session_window, window

from rillmark.jobs.ads import billing, counts, fraud
from rillmark.jobs.ads import sql as ads_sql
from rillmark.jobs.ads.clicks import read_clicks
from rillmark.jobs.orders import late, routing
from rillmark.jobs.orders import sql as orders_sql
from rillmark.jobs.pages import visitors
from rillmark.jobs.pages import sql as pages_sql
from rillmark.jobs.topics import load
from rillmark.jobs.traffic import forecast, windows
from rillmark.jobs.traffic import sql as traffic_sql
from rillmark.session import using_settings
from rillmark.sources.replay import MIN_BATCHES_SETTING
from rillmark.sources.tables import SCHEMAS, read_table
from rillmark.streaming.runs import Run
from rillmark.streaming.wall_clock import wait_for_windows
from tests.comparing import to_multiset, assert_matches_sql, run_sql

pytestmark = pytest.mark.side_by_side


def index_by_key(table, num_key_columns):
    return {row[:num_key_columns]: row[num_key_columns:] for row in to_multiset(table)}


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (billing.ad_reach_approx, ads_sql.EXACT_REACH),
        (visitors.page_uv_approx, pages_sql.EXACT_VISITORS_PER_PAGE),
    ],
    ids=["reach", "visitors"],
)
def test_distinct_counts_are_within_tolerance_and_event_counts_are_exact(
    spark, tables, job, sql
):
    estimated = index_by_key(job(spark, tables).toArrow(), 2)
    exact = index_by_key(run_sql(tables, sql), 2)
    assert estimated.keys() == exact.keys()
    for key, (event_count, distinct_count) in exact.items():
        assert estimated[key][0] == event_count
        assert abs(estimated[key][1] - distinct_count) <= 0.05 * distinct_count + 2


def test_reach_sketches_have_bounded_size_and_merge_across_days(spark):
    columns = (
        "'A' AS ad_id",
        "string(id % 400000) AS uid",
        "string(id % 3) AS click_day",
    )
    sketches_df = billing.build_daily_reach_sketches(
        spark.range(600_000).selectExpr(*columns)
    )
    assert sketches_df.agg(F.max(length("users"))).first()[0] < 9_000
    assert billing.estimate_reach(sketches_df).where(
        "period = 'all'"
    ).first().reach == pytest.approx(400_000, 0.05)


@pytest.mark.parametrize("batches", ["2", "9"])
def test_bounded_state_daily_counts_drop_only_late_events(spark, tables, batches):
    with using_settings(spark, {MIN_BATCHES_SETTING: batches}):
        daily_counts = index_by_key(
            counts.ad_daily_clicks_bounded_state(spark, tables).toArrow(), 2
        )
    bounds = index_by_key(run_sql(tables, ads_sql.DAILY_COUNT_BOUNDS), 2)
    assert daily_counts == {
        key: (lower_bound,) for key, (lower_bound, _) in bounds.items() if lower_bound
    }


def test_delay_percentiles_are_observed_values_within_rank_tolerance(spark, tables):
    delays = index_by_key(run_sql(tables, orders_sql.SORTED_DELAYS), 2)
    result = late.order_delay_quantiles(spark, tables).collect()
    assert len(result) == 3 * len(delays)
    for row in result:
        (sorted_delays,) = delays[row.feed, row.arrival_day]
        min_rank = bisect_left(sorted_delays, row.delay_ms) + 1
        max_rank = bisect_right(sorted_delays, row.delay_ms)
        tolerance = 0.002 * len(sorted_delays) + 1
        assert row.order_count == len(sorted_delays) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= len(sorted_delays) * row.pct / 100
            <= max_rank + tolerance
        )


def test_fraud_scores_meet_holdout_auc_threshold(spark, sample_tables):
    scores_df = fraud.ad_fraud_user_score(spark, sample_tables)
    users = scores_df.collect()
    assert all(
        0 <= user.score <= 1 and user.held_out == (user.uid[-1] in "012")
        for user in users
    )
    positives, negatives = (
        [user.score for user in users if user.held_out and user.is_banned == label]
        for label in (1, 0)
    )
    auc = (
        sum((pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives)
        / len(positives)
        / len(negatives)
    )
    assert len(positives) >= 20 and auc >= 0.8
    assert fraud.evaluate_holdout(scores_df)["area_under_roc"] == pytest.approx(
        auc, abs=0.005
    )


def test_holdout_labels_do_not_leak_into_fraud_scores(spark, sample_tables):
    clicks_df = read_clicks(spark, sample_tables)
    banned_df = read_table(spark, sample_tables, "banned_users")
    is_holdout = col("uid").endswith("3")
    with_labels, without_labels = (
        dict(
            fraud.score_users(clicks_df, labels_df, is_holdout)
            .select("uid", "score")
            .collect()
        )
        for labels_df in (banned_df, banned_df.where(~is_holdout))
    )
    assert with_labels == pytest.approx(without_labels, abs=1e-7)


def test_fraud_scoring_handles_few_or_no_training_examples(
    spark, odd_tables, empty_tables
):
    assert all(
        0 <= user.score <= 1
        for user in fraud.ad_fraud_user_score(spark, odd_tables).collect()
    )
    assert fraud.ad_fraud_user_score(spark, empty_tables).isEmpty()
    empty_banned_df = read_table(spark, empty_tables, "banned_users")
    scores_df = fraud.score_users(
        read_clicks(spark, odd_tables), empty_banned_df, lit(False)
    )
    assert {user.score for user in scores_df.collect()} == {0}


def test_forecasts_outperform_naive_baseline(spark, tables):
    readings = index_by_key(run_sql(tables, traffic_sql.PLAUSIBLE_READINGS), 3)
    forecasts = index_by_key(
        forecast.traffic_online_forecast(spark, tables).toArrow(), 3
    )
    assert forecasts.keys() == readings.keys()
    assert all(
        (forecasts[key] == (None,)) == (previous is None)
        for key, (previous,) in readings.items()
    )
    samples = [
        (key[2], forecasts[key][0], previous)
        for key, (previous,) in readings.items()
        if previous is not None
    ]
    assert all(predicted >= 0 for _, predicted, _ in samples)
    if len(samples) >= 1000:
        total_abs_error = sum(
            abs(actual - predicted) for actual, predicted, _ in samples
        )
        assert total_abs_error <= 0.85 * sum(
            abs(actual - previous) for actual, _, previous in samples
        )


def test_forecast_uses_only_earlier_readings(rig):
    forecast_table = rig.append_table("forecasts", "seq bigint, forecast double")
    batches = [
        [(1, 0, "s,4"), (2, 0, "s,8")],
        [(3, 0, "s,1000"), (4, 0, "s,1001"), (5, 0, "t,3")],
    ]
    rig.feed(
        SCHEMAS["traffic_lines"],
        batches,
        lambda lines_df: forecast.start_forecast(lines_df, forecast_table, rig.run),
    )
    assert dict(forecast_table.read().collect()) == {1: None, 2: 4.0, 3: 6.0, 5: None}


def test_each_user_is_assigned_to_one_partition(spark, tables):
    assignments_df = routing.order_partition_by_user(spark, tables)
    assert_matches_sql(
        assignments_df.drop("partition_no"), tables, orders_sql.ROWS_PER_USER
    )
    partition_ids = {row.partition_no for row in assignments_df.collect()}
    assert partition_ids <= set(range(8)) and (
        assignments_df.count() < 200 or len(partition_ids) == 8
    )


def test_rebalancing_distributes_rows_evenly_across_partitions(spark, tables):
    total = read_table(spark, tables, load.MESSAGES).count()
    partition_sizes = load.ad_message_rebalance(spark, tables).collect()
    for scheme in ("round_robin", "random"):
        row_counts = {
            row.partition_no: row.row_count
            for row in partition_sizes
            if row.scheme == scheme and row.total_rows == total
        }
        assert row_counts.keys() == {0, 1, 2} and sum(row_counts.values()) == total
        assert all(
            abs(count - total / 3) <= total / 60 + 100 for count in row_counts.values()
        )


def test_monitor_writes_results_to_stdout_and_too_late_rows_to_stderr(
    spark, odd_tables, capsys
):
    line_counts = Counter(
        row.channel for row in late.stream_console_monitor(spark, odd_tables).collect()
    )
    captured = capsys.readouterr()
    assert "result> (" in captured.out and "too late>" not in captured.out
    assert "too late> (" in captured.err and "result>" not in captured.err
    assert (captured.out.count("result> ("), captured.err.count("too late> (")) == (
        line_counts["stdout"],
        line_counts["stderr"],
    )
    assert line_counts["stdout"] >= len(run_sql(odd_tables, orders_sql.CORRECTED_SUMS))
    assert line_counts["stderr"] == len(run_sql(odd_tables, orders_sql.TOO_LATE_ROWS))


def test_processing_time_windows_close_while_source_is_idle(rig):
    window_functions = {
        "sliding": partial(
            window, windowDuration="2 seconds", slideDuration="1 second"
        ),
        "session": partial(session_window, gapDuration="1 second"),
    }
    output_tables = {
        kind: rig.append_table(kind, windows.WINDOW_SCHEMA) for kind in window_functions
    }
    run = Run(rig.run.checkpoint, "200 milliseconds")
    with windows.start_processing_time_windows(
        rig.stream("raw_line string"), output_tables, run, kinds=window_functions
    ) as job:
        for lines in (["s,1", "s,2", "junk"], ["s,40"]):
            rig.deliver("raw_line string", [(line,) for line in lines])
            wait_for_windows(job, 2_000)
    assert sorted(
        row.vehicles for row in output_tables["session"].read().collect()
    ) == [3, 40]
    assert sorted(
        row.vehicles for row in output_tables["sliding"].read().collect()
    ) == [3, 3, 40, 40]


def test_processing_time_windows_include_every_reading(spark, odd_tables):
    total_vehicles = sum(
        run_sql(odd_tables, traffic_sql.TUMBLING_SUMS)["vehicles"].to_pylist()
    )
    totals_df = (
        windows.traffic_wall_clock_windows(spark, odd_tables)
        .groupBy("kind")
        .sum("vehicles")
    )
    assert dict(totals_df.collect()) == {
        "tumbling": total_vehicles,
        "sliding": 2 * total_vehicles,
        "session": total_vehicles,
    }
