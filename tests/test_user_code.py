from __future__ import annotations

from datetime import date
from decimal import Decimal

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from rillmark.operators import user_code
from rillmark.operators.user_code import (
    UserAggregate,
    WindowFunction,
    apply_user_aggregate,
    flat_map_rows,
    map_batches,
    map_rows,
    process_windows,
)
from rillmark.sinks.text import write_and_count_lines
from rillmark.sources.text import read_lines
from tests.streams import multiset, collect_multiset


def test_values_round_trip_through_python(spark):
    schema = "big bigint, text string, money decimal(9,2), ratio double, day date, flag boolean"
    values = [
        (2**63 - 1, "🪁", Decimal("-0.10"), 0.5, date(2025, 11, 11), True),
        (None,) * 6,
    ]
    df = spark.createDataFrame(values, schema).coalesce(1)
    assert collect_multiset(map_rows(df, lambda row: row, schema)) == multiset(*values)


def test_flat_map_handles_empty_and_multi_batch_output(spark):
    sizes_df = spark.createDataFrame([(0,), (25_000,)], "n int")
    expanded_df = flat_map_rows(
        sizes_df, lambda row: ((number,) for number in range(row.n)), "number int"
    )
    assert expanded_df.distinct().count() == 25_000


def test_setup_runs_once_per_task(spark):
    setup_calls = spark.sparkContext.accumulator(0)
    doubled_df = map_rows(
        spark.range(60_000, numPartitions=2),
        lambda row, factor: (row.id * factor,),
        "n bigint",
        keep=lambda row: row.id % 2 == 1,
        setup=lambda: setup_calls.add(1) or 2,
    )
    assert doubled_df.agg(F.sum("n")).first()[0] == 2 * 30_000**2
    assert setup_calls.value == 2


def test_partial_aggregates_merge_across_partitions_and_flushes(spark, monkeypatch):
    monkeypatch.setattr(user_code, "MOST_OPEN_ACCUMULATORS", 2)
    distinct_count = UserAggregate(
        set,
        lambda acc, value: acc | {value},
        set.union,
        lambda acc: (len(acc),),
        "kinds int",
    )
    df = spark.range(300, numPartitions=5).selectExpr(
        "nullif(id % 3, 0) AS key", "id % 7 AS value"
    )
    assert collect_multiset(
        apply_user_aggregate(df, ["key"], "value", distinct_count)
    ) == multiset((None, 7), (1, 7), (2, 7))


@pytest.mark.parametrize(
    ("merged", "first", "second"),
    [(False, [(2,), (9,), (9,)], [(1,)]), (True, [(2, 1), (9, 2)], [(1, 1)])],
)
def test_window_function_receives_key_bounds_and_all_rows(spark, merged, first, second):
    def describe_window(key, bounds, window_rows):
        return (
            []
            if key == ("skipped",)
            else [(repr((key, bounds, list(map(tuple, window_rows)))),)]
        )

    values = [
        (None, 0, 9),
        (None, 9, 2),
        (None, 5, 9),
        (None, 10, 1),
        ("skipped", 0, 1),
    ]
    df = spark.createDataFrame(values, "key string, time bigint, value int")
    actual_df = process_windows(
        df,
        ["key"],
        "time",
        10,
        WindowFunction(describe_window, ["value"], "seen string", merged),
    )
    assert collect_multiset(actual_df.select("seen")) == multiset(
        (f"((None,), (0, 10), {first})",), (f"((None,), (10, 20), {second})",)
    )


def test_map_batches_applies_function_to_record_batches(spark):
    def scale(batch, factor):
        return pa.record_batch({"n": pc.multiply(batch["id"], factor)})

    assert collect_multiset(
        map_batches(spark.range(3), scale, "n bigint", setup=lambda: 2)
    ) == multiset((0,), (2,), (4,))


def test_task_retry_does_not_duplicate_counts_or_output(spark, tmp_path):
    def fail_once(row):
        if row.id == 29_000 and TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("planned task failure")
        return (str(row.id),)

    lines_df = map_rows(
        spark.range(60_000, numPartitions=2), fail_once, "raw_line string"
    )
    assert write_and_count_lines(lines_df, str(tmp_path / "copy")) == 60_000
    assert read_lines(spark, str(tmp_path / "copy")).count() == 60_000
