"""Test order-dependent operators against row-by-row reference implementations on skewed keys."""

from __future__ import annotations

import random
from collections import defaultdict
from dataclasses import replace
from itertools import accumulate

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, nullif, unix_millis

from rillmark.jobs.orders.running import FLOORED_TOTAL, RUNNING_TOTAL
from rillmark.operators.changelog import apply_retractions, encode_changes
from rillmark.operators.event_clock import with_deadline_clock, with_event_clock
from rillmark.operators.folds import Fold, running_fold
from rillmark.operators.lateness import EventWindows, classify_lateness
from rillmark.operators.measures import count, max_by_measure, total
from rillmark.operators.running import running
from rillmark.operators.timers import fire_timers
from rillmark.operators.windows import count_windows, sessions, time_windows
from rillmark.plans.spans import find_range_index
from tests.small_tables import arrow_table
from tests.streams import multiset, collect_multiset

SCHEMA = "seq bigint, key string, value bigint"


@st.composite
def generate_keyed_rows(draw):
    keys = st.sampled_from(["hot", "hot", "hot", "cold", "", None])
    values = st.integers(-30, 30)
    pairs = draw(st.lists(st.tuples(keys, values), min_size=20, max_size=80))
    return [(index**3 - 999, key, value) for index, (key, value) in enumerate(pairs)]


def shuffled(spark, rows, schema=SCHEMA):
    return spark.createDataFrame(
        arrow_table(schema, random.Random(0).sample(rows, len(rows)))
    ).repartition(3)


def get_key_histories(rows):
    """Yield (seq, key, seqs, values) per row, with the key's history up to and including that row."""
    history_by_key = defaultdict(list)
    for seq, key, value in rows:
        history_by_key[key].append((seq, value))
        yield seq, key, *zip(*history_by_key[key])


@given(rows=generate_keyed_rows())
def test_running_measures(spark, rows):
    measures = {
        "n": count(),
        "sum": total(col("value")),
        "best": max_by_measure("value", "seq"),
    }
    result_df = running(shuffled(spark, rows), ["key"], ["seq"], measures).select(
        "seq", "n", "sum", "best.seq"
    )
    expected = [
        (seq, len(values), sum(values), seqs[values.index(max(values))])
        for seq, _, seqs, values in get_key_histories(rows)
    ]
    assert collect_multiset(result_df) == multiset(*expected)


@given(rows=generate_keyed_rows(), with_shortcut=st.booleans())
def test_folds_with_and_without_shortcuts(spark, rows, with_shortcut):
    floored_fold = (
        FLOORED_TOTAL if with_shortcut else replace(FLOORED_TOTAL, shortcut=None)
    )
    result_df = running_fold(
        shuffled(spark, rows),
        ["key"],
        "seq",
        "value",
        {"plain": RUNNING_TOTAL, "floored": floored_fold},
    )
    expected = [
        (
            key,
            seq,
            sum(values),
            list(accumulate(values, lambda acc, x: max(0, acc + x)))[-1],
        )
        for seq, key, _, values in get_key_histories(rows)
    ]
    assert collect_multiset(result_df) == multiset(*expected)


def test_string_fold_resumes_from_previous_state(spark):
    df = shuffled(
        spark,
        [(1, None, "b"), (2, "k", "x"), (3, None, "c")],
        "seq bigint, key string, value string",
    )
    state_df = spark.createDataFrame(
        [(None, "a"), ("idle", "z")], "key string, path string"
    )
    folds = {"path": Fold(lambda path, segment: f"{path}/{segment}", "string")}
    result_df = running_fold(df, ["key"], "seq", "value", folds, carried=state_df)
    assert collect_multiset(result_df) == multiset(
        (None, 1, "a/b"), ("k", 2, "x"), (None, 3, "a/b/c")
    )


@given(rows=generate_keyed_rows(), size=st.integers(1, 7), slide=st.integers(1, 7))
def test_count_windows_of_any_size_and_slide(spark, rows, size, slide):
    result_df = count_windows(
        shuffled(spark, rows),
        ["key"],
        ["seq"],
        {"sum": total(col("value"))},
        size,
        slide,
    )
    expected = [
        (key, len(values), sum(values[-size:]))
        for _, key, _, values in get_key_histories(rows)
        if len(values) % slide == 0
    ]
    assert collect_multiset(result_df) == multiset(*expected)


@pytest.mark.parametrize(
    ("slide", "expected"), [(None, [("9", 13)]), (3, [("7", 6), ("9", 10), ("9", 13)])]
)
def test_count_windows_of_six_readings(spark, slide, expected):
    lines = "9,2 9,7 4,9 2,6 1,5 2,3 5,7 5,4 6,1 6,2 8,1 8,2 7,1 7,3 7,2 9,1 9,1 9,1 9,1".split()
    df = shuffled(
        spark, [(seq, line[0], int(line[2])) for seq, line in enumerate(lines)]
    )
    result_df = count_windows(
        df, ["key"], ["seq"], {"sum": total(col("value"))}, 6, slide
    )
    assert collect_multiset(result_df.select("key", "sum")) == multiset(*expected)


@given(rows=generate_keyed_rows())
def test_applying_retractions_materializes_final_table(spark, rows):
    counts_df = running(shuffled(spark, rows), ["key"], ["seq"], {"n": count()})
    changelog_df = encode_changes(counts_df, "n", nullif(col("n") - 1, lit(0)))
    final_counts = {key: len(values) for _, key, _, values in get_key_histories(rows)}
    assert collect_multiset(apply_retractions(changelog_df, ["key", "n"])) == multiset(
        *final_counts.items()
    )


@given(rows=generate_keyed_rows(), clock_before=st.none() | st.integers(-30, 30))
def test_timers_fire_on_first_row_where_clock_reaches_deadline(
    spark, rows, clock_before
):
    df = shuffled(spark, rows)
    fired_df = fire_timers(
        df.select("seq", (col("value") + 5).alias("due_ms")), df, "value", clock_before
    )
    initial_clock = float("-inf") if clock_before is None else clock_before
    clocks = [
        (seq, max(initial_clock, *[row[2] for row in rows if row[0] <= seq]))
        for seq, _, _ in rows
    ]
    expected = {
        timer_seq: next(
            (seq for seq, clock in clocks if seq >= timer_seq and clock >= time + 5),
            None,
        )
        for timer_seq, _, time in rows
    }
    assert dict(fired_df.select("seq", "fired_seq").collect()) == expected


@given(
    rows=generate_keyed_rows(),
    step=st.integers(1, 8),
    deadlines=st.lists(st.integers(0, 12), min_size=1, max_size=4),
    leap=st.sampled_from([0, 0, 10**15]),
)
def test_deadline_clock_matches_exact_clock_even_after_event_time_jump(
    spark, rows, step, deadlines, leap
):
    times = [
        2 * index + value // 2 + leap * (index == 15)
        for index, (_, _, value) in enumerate(rows)
    ]
    df = shuffled(spark, [(seq, None, time) for seq, time in enumerate(times)])
    deadline_clocks = dict(
        with_deadline_clock(df, "value", step, deadlines)
        .select("seq", "clock_ms")
        .collect()
    )
    for seq, (time, exact_clock) in enumerate(zip(times, accumulate(times, max))):
        due_times = [(time // step + 1) * step + deadline for deadline in deadlines]
        assert [deadline_clocks[seq] >= due_ms for due_ms in due_times] == [
            exact_clock >= due_ms for due_ms in due_times
        ]


def test_lateness_thresholds_are_inclusive(spark):
    arrivals = [
        (1_000, "on_time"),
        (7_999, "on_time"),
        (4_999, "on_time"),
        (8_000, "on_time"),
        (0, "late"),
    ]
    arrivals += [
        (12_999, "on_time"),
        (2_000, "late"),
        (13_000, "on_time"),
        (3_000, "too_late"),
        (5_000, "late"),
    ]
    df = shuffled(spark, [(seq, None, time) for seq, (time, _) in enumerate(arrivals)])
    classified_df = classify_lateness(
        with_event_clock(df, "value"), EventWindows("value", 5_000, 3_000, 5_000)
    )
    assert collect_multiset(classified_df.select("value", "status")) == multiset(
        *arrivals
    )


@given(rows=generate_keyed_rows(), gap=st.integers(1, 6))
def test_session_gap_is_inclusive(spark, rows, gap):
    expected = []
    for _, key, time in sorted(rows, key=lambda row: (repr(row[1]), row[2])):
        extends_session = (
            expected and expected[-1][0] == key and time <= expected[-1][2]
        )
        _, start, _, row_count = (
            expected.pop() if extends_session else (key, time, None, 0)
        )
        expected.append((key, start, time + gap, row_count + 1))
    result_df = sessions(shuffled(spark, rows), ["key"], "value", gap, {"n": count()})
    bounds = unix_millis("session_start"), unix_millis("session_end")
    assert collect_multiset(result_df.select("key", *bounds, "n")) == multiset(
        *expected
    )


def test_sliding_window_end_is_exclusive(spark):
    df = shuffled(spark, [(1, "k", -1), (2, "k", 0), (3, "k", 5)])
    result_df = time_windows(
        df, ["key"], {"n": count()}, EventWindows("value", 10, slide_ms=5)
    )
    assert dict(result_df.select(unix_millis("window_start"), "n").collect()) == {
        -10: 1,
        -5: 2,
        0: 2,
        5: 1,
    }


@pytest.mark.parametrize(
    "changes", [{"size_ms": 0}, {"slide_ms": 3}, {"slide_ms": 0}, {"delay_ms": -1}]
)
def test_invalid_window_parameters_are_rejected(changes):
    with pytest.raises(ValueError):
        replace(EventWindows("time", 10), **changes)


@given(bounds=st.lists(st.integers(-20, 20), max_size=20).map(sorted))
def test_range_index_counts_bounds_below_value(spark, bounds):
    range_indices = dict(
        spark.range(-21, 22).select("id", find_range_index(col("id"), bounds)).collect()
    )
    assert range_indices == {
        value: sum(bound < value for bound in bounds) for value in range(-21, 22)
    }
