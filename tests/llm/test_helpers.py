"""Tests for helpers shared by several operators."""

from __future__ import annotations

from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.functions import col, expr

from rillmark.llm import batches
from rillmark.llm.columns import prefix_sums
from rillmark.llm.positions import with_row_index
from tests.llm.corpora import create_df


def test_memoized_function_caches_results_and_is_correct_after_eviction():
    cache_misses = []

    def compute_lengths(strings):
        cache_misses.extend(strings.to_pylist())
        return pc.utf8_length(strings)

    memoized = batches.MemoizedFunction(compute_lengths)
    assert memoized(pa.array(["a", "bb", "a"])).to_pylist() == [1, 2, 1]
    assert memoized(pa.array(["ccc", "bb"])).to_pylist() == [3, 2] and cache_misses == [
        "a",
        "bb",
        "ccc",
    ]
    memoized_with_limit = batches.MemoizedFunction(compute_lengths, limit_bytes=40)
    for start in range(20):
        sizes = [size % 11 for size in range(start, start + 7)]
        assert (
            memoized_with_limit(pa.array(["x" * size for size in sizes])).to_pylist()
            == sizes
        )


def test_block_slices_do_not_split_texts():
    texts = pa.array(["aaaa", "", "b" * 50, "c", "dd"])
    assert [
        texts[block].to_pylist() for block in batches.get_block_slices(texts, 10)
    ] == [
        ["aaaa", "", "b" * 50],
        ["c", "dd"],
    ]
    assert batches.get_block_slices(texts[:0]) == []


def test_prefix_sums_handle_any_array_length(spark):
    df = create_df(
        spark, [(list(range(3, 3 + size)),) for size in range(20)], "numbers array<int>"
    )
    for numbers, sums in df.select("numbers", prefix_sums(col("numbers"))).collect():
        assert sums == list(accumulate(numbers))


def test_row_index_is_contiguous_across_blocks(spark):
    df = create_df(
        spark,
        [(group, value) for group in ("a", None) for value in range(0, 90, 3)],
        "g string, v int",
    )
    for row in with_row_index(df, "g", expr("v div 10"), ["v"], "at").collect():
        assert tuple(row.at) == (row.v // 3, 30)
