"""The event clock: the running maximum event time across all keys, as of each row."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    greatest,
    least,
    lit,
    min_by,
    posexplode,
    when,
)

from rillmark.functions.conditions import all_not_null
from rillmark.functions.times import bucket_end, bucket_number, bucket_start
from rillmark.operators.joins import join_lookup
from rillmark.operators.measures import max_measure
from rillmark.operators.running import running

CLOCK = "clock_ms"
# Maximum number of time buckets sorted by one task. Longer ranges are combined using one summary row per block.
INSTANTS_PER_BLOCK = 2**18


def with_event_clock(
    rows: DataFrame, time: str, *, order: str = "seq", start: int | None = None
) -> DataFrame:
    """Add ``clock_ms``: the running maximum of ``time`` up to and including each row, initialized to ``start``."""
    clock_df = running(rows, [], [order], {CLOCK: max_measure(col(time))})
    return clock_df.withColumn(CLOCK, greatest(CLOCK, lit(start)))


def with_deadline_clock(
    rows: DataFrame,
    time: str,
    step_ms: int,
    deadlines_ms: Sequence[int],
    *,
    order: str = "seq",
    clock_range: tuple[int | None, int | None] | None = None,
) -> DataFrame:
    """Add an approximate ``clock_ms``, just precise enough to tell which of a row's deadlines had passed.

    ``deadlines_ms`` are offsets from the end of the step that contains the row's ``time``. Rows with a
    null ``time`` are dropped. ``clock_range`` optionally supplies the clock values after the first and
    last rows.

    Instead of shuffling the rows, this joins them to a lookup table of when each deadline passed. The
    table's size depends on the clock range, not the row count. If it might be too large to broadcast,
    the join salts the hot steps.
    """
    rows = rows.where(all_not_null(time))
    start, end = clock_range or rows.agg(min_by(time, order), F.max(time)).first()
    if start is None:
        return rows.withColumn(CLOCK, col(time))
    grain_ms = math.gcd(step_ms, *deadlines_ms)
    # Rows before the cutoff are already past every deadline at the start, and can't advance the clock.
    cutoff = start - max(deadlines_ms) - step_ms
    first_positions = (
        rows.where(col(time) >= cutoff)
        .groupBy(bucket_start(col(time), grain_ms).alias("instant"))
        .agg(F.min(order).alias("position"))
    )
    crossings = _find_deadline_crossings(
        first_positions, step_ms, deadlines_ms, cutoff, end, grain_ms
    )
    max_bytes = ((end - cutoff) // step_ms + 2) * 8 * (len(deadlines_ms) + 5)
    passed_deadlines = [
        when(col(order) >= col("_passed_at")[i], col("_step_end") + deadline)
        for i, deadline in enumerate(deadlines_ms)
    ]
    bucketed_df = rows.withColumn("_step_end", bucket_end(col(time), step_ms))
    joined_df = join_lookup(
        bucketed_df, crossings, "_step_end", "left", most_bytes=max_bytes
    )
    return joined_df.select(
        *rows.columns, greatest(time, lit(start), *passed_deadlines).alias(CLOCK)
    )


def _find_deadline_crossings(
    first_positions: DataFrame,
    step_ms: int,
    deadlines_ms: Sequence[int],
    cutoff: int,
    end: int,
    grain_ms: int,
) -> DataFrame:
    """Return, per step, the position of the row that advanced the clock to each deadline, or null if none did.

    This is the minimum position over all time buckets at or after the deadline, in its block or a later one.
    """
    step_end = bucket_end(col("instant"), step_ms)
    block_ms = INSTANTS_PER_BLOCK * grain_ms
    timestamps = array(*[step_end + deadline for deadline in deadlines_ms], "instant")
    timeline = first_positions.select(
        step_end.alias("_step_end"),
        "position",
        posexplode(timestamps).alias("number", "moment"),
    )
    timeline = timeline.withColumns(
        {
            "position": when(col("number") == len(deadlines_ms), col("position")),
            "blocks_back": bucket_number(
                greatest(end - col("moment"), lit(0)), block_ms
            ),
        }
    )
    crossing_position = F.min("position").over(
        Window.partitionBy("blocks_back").orderBy(desc("moment"))
    )
    if end - cutoff + grain_ms >= block_ms:
        later_blocks = Window.orderBy("blocks_back").rowsBetween(
            Window.unboundedPreceding, -1
        )
        blocks = timeline.groupBy("blocks_back").agg(
            F.min(F.min("position")).over(later_blocks).alias("in_later_block")
        )
        timeline = timeline.join(blocks, "blocks_back")
        crossing_position = least(crossing_position, "in_later_block")
    deadline_aggs = [
        F.min(when(col("number") == i, col("position")))
        for i in range(len(deadlines_ms))
    ]
    return (
        timeline.withColumn("position", crossing_position)
        .groupBy("_step_end")
        .agg(array(*deadline_aggs).alias("_passed_at"))
    )
