"""Run user-defined Python code over sliding windows without shuffling each row once per window.

Input rows carry the ends of their first and last window, as set by ``lateness.assign_open_windows``.
A key's consecutive windows are grouped into segments. Each row is shuffled, sorted and sent to Python
once per segment, and only then fanned out to its windows. Segments of the same key run in parallel.
"""

from __future__ import annotations

import pickle
from collections import defaultdict, namedtuple
from collections.abc import Iterator, Sequence
from itertools import chain, groupby, repeat, starmap
from operator import itemgetter
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
    xxhash64,
)

from rillmark.functions.times import bucket_start
from rillmark.operators.lateness import (
    FIRST_END,
    WINDOW_END,
    EventWindows,
    explode_windows,
)
from rillmark.operators.user_code import (
    UserAggregate,
    WindowFunction,
    extend_schema,
    transform_partitions,
)

SEGMENT = "_stretch"
# Segment length as a multiple of the window size. Fewer than one in this many rows cross into a second segment.
SEGMENT_SIZE_FACTOR = 8
# Maximum number of rows a task buffers for a user function, counting each row once per window.
MOST_DEALT_ROWS = 500_000


def aggregate_windows(
    partials: DataFrame,
    windows: EventWindows,
    keys: Sequence[str],
    aggregate: UserAggregate,
) -> DataFrame:
    """Merge ``accumulate`` output into one result per key and window. A task buffers only overlapping windows."""
    step = windows.step_ms
    merge = aggregate.merge
    finish = aggregate.finish

    def transform(records: Iterator[tuple]) -> Iterator[tuple]:
        for key, segment_records in _iter_segments(records, keys):
            accumulators: dict[int, Any] = {}
            next_end = None
            for first_end, last_end, partial in map(
                itemgetter(-3, -2, -1), segment_records
            ):
                while accumulators and next_end < first_end:
                    yield *key, next_end, *finish(accumulators.pop(next_end))
                    next_end += step
                next_end = first_end
                for end in range(first_end, last_end + 1, step):
                    # Deserialize a separate copy per window, since merging may mutate an accumulator in place.
                    partial_acc = pickle.loads(partial)
                    accumulators[end] = (
                        merge(accumulators[end], partial_acc)
                        if end in accumulators
                        else partial_acc
                    )
            for end, accumulator in accumulators.items():
                yield *key, end, *finish(accumulator)

    sorted_df = _repartition_and_sort_segments(
        _explode_segments(partials, windows), keys, [FIRST_END], ["_partial"]
    )
    return transform_partitions(
        sorted_df,
        transform,
        extend_schema(sorted_df, [*keys, WINDOW_END], aggregate.schema),
    )


def apply_to_windows(
    counted: DataFrame,
    windows: EventWindows,
    keys: Sequence[str],
    function: WindowFunction,
) -> DataFrame:
    """Apply a function per key and window. The input needs a ``copies`` column and should be stored or cached.

    Segments too large to buffer fall back to shuffling and streaming each window separately. A
    ``merged`` function always takes that path, because Spark must deduplicate rows within each window.
    """
    if function.merged or windows.step_ms == windows.size_ms:
        return _apply_streamed(counted, windows, keys, function)
    segmented_df = _explode_segments(counted, windows)
    segment_keys = [SEGMENT, *keys]
    buffered_row_count = F.sum((col(WINDOW_END) - col(FIRST_END)) / windows.step_ms + 1)
    sizes_df = segmented_df.groupBy(*segment_keys).agg(
        buffered_row_count.alias("_dealt_rows")
    )
    oversized_df = sizes_df.where(col("_dealt_rows") > MOST_DEALT_ROWS).select(
        struct(*segment_keys).alias("_crowded")
    )
    if oversized_df.isEmpty():
        return _apply_in_memory(segmented_df, windows, keys, function)
    in_memory_df, streamed_df = (
        segmented_df.join(
            broadcast(oversized_df), struct(*segment_keys) == col("_crowded"), how
        )
        for how in ("left_anti", "left_semi")
    )
    return _apply_in_memory(in_memory_df, windows, keys, function).union(
        _apply_streamed(streamed_df, windows, keys, function)
    )


def _apply_in_memory(
    df: DataFrame, windows: EventWindows, keys: Sequence[str], function: WindowFunction
) -> DataFrame:
    size = windows.size_ms
    step = windows.step_ms
    user_function = function.function
    key_count = len(keys) + 1

    def transform(records: Iterator[tuple]) -> Iterator[tuple]:
        make_row = namedtuple("Row", function.columns, rename=True)._make
        for key, segment_records in _iter_segments(records, keys):
            rows_by_window = defaultdict(list)
            for record in segment_records:
                row_with_count = make_row(record[key_count + 2 : -1]), record[-1]
                for end in range(record[key_count], record[key_count + 1] + 1, step):
                    rows_by_window[end].append(row_with_count)
            for end in sorted(rows_by_window):
                for result in user_function(
                    key,
                    (end - size, end),
                    chain.from_iterable(starmap(repeat, rows_by_window[end])),
                ):
                    yield *key, end, *result

    sorted_df = _repartition_and_sort_segments(
        df, keys, function.columns, [*function.columns, "copies"]
    )
    return transform_partitions(
        sorted_df, transform, extend_schema(df, [*keys, WINDOW_END], function.schema)
    )


def _apply_streamed(
    df: DataFrame, windows: EventWindows, keys: Sequence[str], function: WindowFunction
) -> DataFrame:
    bounds = {
        "window_start": col(WINDOW_END) - windows.size_ms,
        "window_end": col(WINDOW_END),
    }
    result_df = function.apply(explode_windows(df, windows).withColumns(bounds), keys)
    return result_df.drop("window_start").withColumnRenamed("window_end", WINDOW_END)


def _explode_segments(df: DataFrame, windows: EventWindows) -> DataFrame:
    """Explode each row into one row per segment it overlaps, clipping its window range to that segment."""
    segment_ms = SEGMENT_SIZE_FACTOR * windows.size_ms
    segment_starts = sequence(
        bucket_start(col(FIRST_END), segment_ms), WINDOW_END, lit(segment_ms)
    )
    last_end = col(SEGMENT) + (segment_ms - windows.step_ms)
    clipped_bounds = {
        FIRST_END: greatest(FIRST_END, SEGMENT),
        WINDOW_END: least(WINDOW_END, last_end),
    }
    return df.withColumn(SEGMENT, explode(segment_starts)).withColumns(clipped_bounds)


def _repartition_and_sort_segments(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Co-locate each segment's rows, sort them by ``order``, and select keys, segment, window range and ``columns``."""
    segment_keys = [*keys, SEGMENT]
    # Sorting by a hash first resolves most comparisons without comparing the keys.
    sorted_df = df.repartition(*segment_keys).sortWithinPartitions(
        xxhash64(*segment_keys), *segment_keys, *order
    )
    return sorted_df.select(*segment_keys, FIRST_END, WINDOW_END, *columns)


def _iter_segments(
    records: Iterator[tuple], keys: Sequence[str]
) -> Iterator[tuple[tuple, Iterator[tuple]]]:
    """Yield the key and records of each segment in a partition of ``_repartition_and_sort_segments`` output."""
    return (
        (segment_key[:-1], group)
        for segment_key, group in groupby(records, key=itemgetter(slice(len(keys) + 1)))
    )
