"""Running totals since local midnight, as of each tick (fixed time interval) of the day."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    expr,
    lag,
    lead,
    sequence,
)

from rillmark.functions.times import (
    DAY_MS,
    HOUR_MS,
    SECOND_MS,
    bucket_number,
    bucket_start,
    format_date,
)
from rillmark.operators.measures import Measures
from rillmark.operators.ranking import RANK, top_n_per_group
from rillmark.plans.sizing import get_parallelism

DAY = "day_ms"
TICK = "tick_ms"
BLOCK = "tick_block"
UNTIL = "until_ms"
TICKS_PER_BLOCK = 30


@dataclass(frozen=True)
class LocalDays:
    """Calendar days at a fixed UTC offset, divided into ticks."""

    offset_ms: int = 8 * HOUR_MS
    tick_ms: int = SECOND_MS

    def __post_init__(self):
        if self.tick_ms <= 0 or DAY_MS % self.tick_ms:
            raise ValueError("a day must be a whole number of ticks")

    def start(self, time_ms: Column) -> Column:
        return bucket_start(time_ms, DAY_MS, self.offset_ms)

    def label(self, time_ms: Column) -> Column:
        return format_date(time_ms, self.offset_ms)

    def place(self, df: DataFrame, time_ms: Column) -> DataFrame:
        """Add the start timestamps of each row's day and tick."""
        return df.withColumns(
            {
                DAY: self.start(time_ms),
                TICK: bucket_start(time_ms, self.tick_ms, self.offset_ms),
            }
        )


def compute_day_to_date_totals(
    increments: DataFrame, keys: Sequence[str], measures: Measures
) -> DataFrame:
    """Compute each key's running totals for the day after every increment.

    A total is valid from its tick to ``until_ms``, which is the key's next increment or midnight.
    ``increments`` has one row per day, tick and key, so window size is bounded by the ticks in a day.
    A row with a null tick provides the key's initial totals, carried over from earlier ticks that day.
    """
    tick_window = Window.partitionBy(DAY, *keys).orderBy(TICK)
    running_window = tick_window.rowsBetween(Window.unboundedPreceding, 0)
    totals = {
        name: measure.merge(name).over(running_window)
        for name, measure in measures.items()
    }
    return increments.withColumns(
        {**totals, UNTIL: coalesce(lead(TICK).over(tick_window), col(DAY) + DAY_MS)}
    )


def forward_fill_ticks(totals: DataFrame, days: LocalDays) -> DataFrame:
    """Forward-fill the totals of every key seen so far that day to each tick at which any key changes.

    ``totals`` is the output of ``compute_day_to_date_totals``. Joining totals to ticks by block keeps
    the cost proportional to the output size.
    """
    block_ms = TICKS_PER_BLOCK * days.tick_ms
    ticks = totals.groupBy(bucket_number(col(TICK), block_ms).alias(BLOCK)).agg(
        collect_set(TICK).alias("_ticks")
    )
    intervals = totals.withColumns(
        {"_from": coalesce(TICK, DAY), "_to": col(UNTIL) - 1}
    )
    blocks = sequence(
        bucket_number(col("_from"), block_ms), bucket_number(col("_to"), block_ms)
    )
    return (
        intervals.withColumn(BLOCK, explode(blocks))
        .repartition(get_parallelism(totals.sparkSession), BLOCK)
        .join(ticks, BLOCK)
        .withColumn(TICK, explode("_ticks"))
        .where(col(TICK).between(col("_from"), col("_to")))
        .select(*totals.columns)
    )


def top_keys_per_tick(
    totals: DataFrame, key: str, value: str, days: LocalDays, top_n: int
) -> DataFrame:
    """Return the top keys by ``value``, and its ``overall`` sum, at each tick at which any key changes.

    To avoid generating a row per tick and key, each total's validity interval is split into aligned
    segments of 1, 2, 4, ... ticks, as in a segment tree, and only each segment's top keys are kept.
    A tick falls in one segment of each length, and those segments contain its top keys. The overall
    sum is a running sum of deltas. Ties are broken by the smaller key.
    """
    levels = range((DAY_MS // days.tick_ms).bit_length())
    rank_order = [desc(value), asc_nulls_last(key)]

    def to_tick_index(time_ms: Column) -> Column:
        return bucket_number(time_ms - col(DAY), days.tick_ms)

    def explode_segments(*index_templates: str) -> Column:
        """Emit one row per segment, given SQL templates for its index among segments of the same ``{length}``."""
        ids = [
            f"({template.format(length=1 << level)}) * 32 + {level}"
            for level in levels
            for template in index_templates
        ]
        return explode(expr(f"array({', '.join(ids)})")).alias("_run")

    # At each level, only the first and last segments in the interval can lack a sibling to merge with.
    first = "(_from + {length} - 1) div {length}"
    end = "_to div {length}"
    boundaries = {first: first, end: f"{end} - 1"}
    unpaired = [
        f"if({first} < {end} AND {boundary} % 2 = 1, {index}, NULL)"
        for boundary, index in boundaries.items()
    ]
    intervals = totals.withColumns(
        {"_from": to_tick_index(coalesce(TICK, DAY)), "_to": to_tick_index(col(UNTIL))}
    )
    segments = intervals.select(DAY, explode_segments(*unpaired), key, value).where(
        "_run IS NOT NULL"
    )
    top_per_segment = top_n_per_group(segments, [DAY, "_run"], rank_order, top_n).drop(
        RANK
    )

    delta = col(value) - lag(value, 1, 0).over(
        Window.partitionBy(DAY, key).orderBy(TICK)
    )
    overall = F.sum(F.sum("_change")).over(Window.partitionBy(DAY).orderBy(TICK))
    ticks = (
        totals.withColumn("_change", delta)
        .groupBy(DAY, TICK)
        .agg(overall.alias("overall"))
    )
    ticks = ticks.where(col(TICK).isNotNull()).withColumn(
        "_at", to_tick_index(col(TICK))
    )
    candidates = ticks.select(
        DAY, TICK, "overall", explode_segments("_at div {length}")
    ).join(top_per_segment, [DAY, "_run"])
    return top_n_per_group(candidates.drop("_run"), [TICK], rank_order, top_n)
