"""Detect hot keys and split them into spans to parallelize ordered processing of skewed data.

Salting distributes a key's rows randomly, so it cannot be used when row order matters. A span is a
range of the ordering column instead: spans are processed in parallel, and each needs only a small
summary of the preceding spans.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, get, lit, percentile_approx, when

from rillmark.plans.sizing import get_parallelism

SPAN = "_span"
SPANS_PER_TASK = 4
SAMPLED_ROWS_PER_PART = 200


def estimate_range_bounds(
    df: DataFrame,
    exprs: Sequence[Column],
    num_ranges: int,
    row_count: int | None = None,
) -> list[list[int]]:
    """Return, for each integer expression, the bounds that split the rows into roughly equal ranges.

    The bounds are estimated from a sample whose size depends only on ``num_ranges``.
    """
    row_count = df.count() if row_count is None else row_count
    if num_ranges < 2 or not row_count:
        return [[] for _ in exprs]
    sample_df = df.sample(
        min(1.0, SAMPLED_ROWS_PER_PART * num_ranges / row_count), seed=0
    )
    percentiles = F.expr(
        f"array({','.join(f'{i / num_ranges}D' for i in range(1, num_ranges))})"
    )
    bounds_row = sample_df.agg(
        *[percentile_approx(expr, percentiles, 10 * num_ranges) for expr in exprs]
    ).first()
    return [bounds or [] for bounds in bounds_row]


def find_range_index(value: Column, bounds: Sequence[int]) -> Column:
    """Return the number of ascending ``bounds`` less than ``value``, using binary search."""
    if not bounds:
        return lit(0)
    bounds_array = F.expr(f"array({','.join(f'{bound}L' for bound in bounds)})")
    strides = lit([1 << power for power in reversed(range(len(bounds).bit_length()))])
    return aggregate(
        strides,
        lit(0),
        lambda index, stride: when(
            get(bounds_array, index + stride - 1) < value, index + stride
        ).otherwise(index),
    )


@dataclass(frozen=True)
class HotKeys:
    """Skewed keys that each account for a large share of a task's rows. There are at most four per task.

    Keys are identified by their ascending ``hashes``, each repeated in proportion to its row count.
    Marking a key as hot only changes how its work is distributed, so hash collisions and sampling
    error cannot affect results. If ``keys`` is empty, the whole table is treated as one hot key.
    """

    keys: tuple[str, ...] = ()
    hashes: tuple[int, ...] = ()

    @classmethod
    def measure(cls, df: DataFrame, keys: Sequence[str]) -> HotKeys:
        (hash_bounds,) = estimate_range_bounds(
            df, [F.hash(*keys)], SPANS_PER_TASK * get_parallelism(df.sparkSession)
        )
        return cls.among(keys, hash_bounds)

    @classmethod
    def among(cls, keys: Sequence[str], hash_bounds: Sequence[int]) -> HotKeys:
        # A key whose hash equals two adjacent bounds accounts for the entire range between them.
        return cls(
            tuple(keys),
            tuple(low for low, high in pairwise(hash_bounds) if low == high),
        )

    @property
    def exist(self) -> bool:
        return not self.keys or bool(self.hashes)

    @property
    def match(self) -> Column:
        return (
            F.hash(*self.keys).isin(sorted(set(self.hashes)))
            if self.keys
            else lit(True)
        )

    @property
    def weight(self) -> Column:
        """The number of splits a row's key needs for each split to be as small as a non-skewed key."""
        key_hash = F.hash(*self.keys).cast("bigint")
        occurrences = find_range_index(key_hash + 1, self.hashes) - find_range_index(
            key_hash, self.hashes
        )
        return when(self.match, occurrences + 1).otherwise(1)


@dataclass(frozen=True)
class Spans:
    """Hot keys and the range bounds that split their rows on the integer ``order`` column."""

    hot: HotKeys
    order: str
    bounds: tuple[int, ...] = ()

    @classmethod
    def measure(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: str,
        row_count: int | None = None,
    ) -> Spans:
        exprs = [col(order), F.hash(*keys) if keys else lit(0)]
        bounds, hashes = estimate_range_bounds(
            df, exprs, SPANS_PER_TASK * get_parallelism(df.sparkSession), row_count
        )
        return cls(HotKeys.among(keys, hashes), order, tuple(sorted(set(bounds))))

    @classmethod
    def uncut(cls, keys: Sequence[str], order: str) -> Spans:
        """Create an instance with a single span per key."""
        return cls(HotKeys(tuple(keys)), order)

    @property
    def any_cut(self) -> bool:
        return self.hot.exist and bool(self.bounds)

    @property
    def is_cut(self) -> Column:
        """Whether a row's key has more than one span."""
        return self.hot.match if self.any_cut else lit(False)

    @property
    def number(self) -> Column:
        """A row's span index, which increases with ``order``. Keys that are not split use span 0."""
        if not self.any_cut:
            return lit(0)
        return when(
            self.hot.match, find_range_index(col(self.order), self.bounds)
        ).otherwise(0)
