"""Time, session and count windows over bounded tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    timestamp_millis,
    when,
)

from rillmark.functions.conditions import all_not_null
from rillmark.functions.times import bucket_end, bucket_number, bucket_start
from rillmark.operators.lateness import WINDOW_END, EventWindows
from rillmark.operators.measures import (
    Measures,
    aggregate,
    to_partials,
    count,
    max_measure,
    merge_partials,
    min_measure,
)
from rillmark.operators.running import running

ROW_NO = "row_no"
LAST_ROW_NO = "last_row_no"
FIRST, LAST = "_first", "_last"
# Maximum number of slides or gaps of one key sent to a task, regardless of the length of its history.
STEPS_PER_BLOCK = 1024


def time_windows(
    df: DataFrame, keys: Sequence[str], measures: Measures, windows: EventWindows
) -> DataFrame:
    """Aggregate measures per key and tumbling or sliding window, treating all rows as on time.

    Rows are pre-aggregated into one pane per key and slide, which leaves few rows even for a hot key.
    Panes are repartitioned by key and time block before being exploded into their windows, so the
    exploded rows aren't shuffled.
    """
    step = windows.step_ms
    group_cols = [*keys, WINDOW_END]
    bucketed_df = df.where(all_not_null(windows.time)).withColumn(
        WINDOW_END, bucket_end(col(windows.time), step)
    )
    result_df = aggregate(bucketed_df, group_cols, measures)
    if step < windows.size_ms:
        last_end = col(WINDOW_END) + (windows.size_ms - step)
        block_ms = STEPS_PER_BLOCK * step
        blocks = sequence(
            bucket_number(col(WINDOW_END), block_ms), bucket_number(last_end, block_ms)
        )
        panes_df = result_df.withColumn("_block", explode(blocks)).repartition(
            *keys, "_block"
        )
        exploded_df = panes_df.withColumn(
            WINDOW_END, explode(sequence(WINDOW_END, last_end, lit(step)))
        )
        in_block_df = exploded_df.where(
            bucket_number(col(WINDOW_END), block_ms) == col("_block")
        )
        result_df = merge_partials(in_block_df, [*group_cols, "_block"], measures)
    return windows.with_bounds(result_df).select(
        *keys, "window_start", "window_end", *measures
    )


def sessions(
    df: DataFrame, keys: Sequence[str], time_col: str, gap_ms: int, measures: Measures
) -> DataFrame:
    """Aggregate measures per key and session: rows at most ``gap_ms`` apart on the millisecond column ``time_col``."""
    spans_df = session_spans(
        df.where(all_not_null(time_col)), keys, col(time_col), gap_ms, measures
    )
    bounds = timestamp_millis(FIRST).alias("session_start"), timestamp_millis(
        LAST
    ).alias("session_end")
    return merge_spans(spans_df, keys, measures, gap_ms).select(
        *keys, *bounds, *measures
    )


def session_spans(
    df: DataFrame, keys: Sequence[str], event_time: Column, gap: int, measures: Measures
) -> DataFrame:
    """Pre-aggregate rows into one session span per key and ``gap``-sized bucket, whose rows always share a session."""
    bound_measures = {
        FIRST: min_measure(event_time),
        LAST: max_measure(event_time + gap),
    }
    bucketed_df = df.withColumn("_slot", bucket_start(event_time, gap))
    return aggregate(bucketed_df, [*keys, "_slot"], bound_measures | measures).drop(
        "_slot"
    )


def merge_spans(
    spans_df: DataFrame, keys: Sequence[str], measures: Measures, typical_length: int
) -> DataFrame:
    """Merge each key's overlapping or touching ``[_first, _last]`` intervals and their partial aggregates.

    Spans are first merged within each time block. Only those touching a block boundary, at most two
    per block, are then merged across blocks.
    """
    block_length = STEPS_PER_BLOCK * typical_length
    block_start = col("_block")
    block_end = col("_block") + block_length
    blocks = sequence(
        *(bucket_start(col(bound), block_length) for bound in (FIRST, LAST)),
        lit(block_length),
    )
    # Split spans at block boundaries. Only the first part keeps the measures, to avoid double counting.
    split_df = spans_df.withColumn("_block", explode(blocks)).withColumns(
        {name: when(col(FIRST) >= block_start, col(name)) for name in measures}
    )
    split_df = split_df.withColumns(
        {FIRST: greatest(FIRST, block_start), LAST: least(LAST, block_end)}
    )
    merged_df = _merge_overlapping_spans(split_df, [*keys, "_block"], measures)
    interior_block = when(
        (col(FIRST) > block_start) & (col(LAST) < block_end), block_start
    )
    return _merge_overlapping_spans(
        merged_df.withColumn("_block", interior_block), [*keys, "_block"], measures
    ).drop("_block")


def _merge_overlapping_spans(
    spans_df: DataFrame, group_cols: Sequence[str], measures: Measures
) -> DataFrame:
    window_spec = Window.partitionBy(*group_cols).orderBy(FIRST)
    max_prev_end = F.max(LAST).over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    marked_df = spans_df.withColumn(
        "_opens", when(max_prev_end.isNull() | (max_prev_end < col(FIRST)), col(FIRST))
    )
    labeled_df = marked_df.withColumn(FIRST, F.max("_opens").over(window_spec))
    return merge_partials(
        labeled_df, [*group_cols, FIRST], {LAST: max_measure(col(LAST)), **measures}
    )


def count_windows(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    measures: Measures,
    size: int,
    slide: int | None = None,
) -> DataFrame:
    """Aggregate measures over each key's last ``size`` rows, emitting a result every ``slide`` rows.

    ``row_no`` is the number of the window's last row within its key. Without a slide the windows
    are tumbling, and an incomplete window emits no result.
    """
    numbered_df = running(df, keys, order_cols, {ROW_NO: count()})
    partials = count_window_partials(numbered_df, keys, measures, size, slide or size)
    return (
        merge_count_windows(partials, keys, measures)
        .where(count_window_is_full())
        .drop(LAST_ROW_NO)
    )


def count_window_partials(
    numbered_df: DataFrame,
    keys: Sequence[str],
    measures: Measures,
    size: int,
    slide: int,
) -> DataFrame:
    """Convert numbered rows to partial aggregates for each count window, identified by ``last_row_no``."""
    if size < 1 or slide < 1:
        raise ValueError("size and slide must be at least one row")
    first_end = bucket_end(col(ROW_NO) - 1, slide)
    max_end = col(ROW_NO) + (size - 1)
    windowed_df = numbered_df.where(first_end <= max_end).withColumn(
        LAST_ROW_NO, explode(sequence(first_end, max_end, lit(slide)))
    )
    return to_partials(windowed_df, [*keys, LAST_ROW_NO, ROW_NO], measures)


def merge_count_windows(
    partials: DataFrame, keys: Sequence[str], measures: Measures
) -> DataFrame:
    """Merge partial aggregates into one row per count window; ``row_no`` is the highest row number received."""
    return merge_partials(
        partials, [*keys, LAST_ROW_NO], {ROW_NO: max_measure(col(ROW_NO)), **measures}
    )


def count_window_is_full() -> Column:
    return col(ROW_NO) == col(LAST_ROW_NO)
