"""Mergeable aggregates that use the same function to compute and to combine partial results.

This allows an aggregation to be split across spans, panes and micro-batches and merged afterwards.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, lit, struct, when


@dataclass(frozen=True)
class Measure:
    """A per-row ``value`` expression and the Spark aggregate function ``merge`` that combines the values."""

    value: Column
    merge: Callable[[str], Column]


Measures = Mapping[str, Measure]


def count(condition: Column | None = None) -> Measure:
    """Count all rows, or only those matching ``condition``."""
    increment = lit(1) if condition is None else when(condition, 1).otherwise(0)
    return Measure(increment.cast("bigint"), F.sum)


def total(value: Column) -> Measure:
    """Sum an integer column as a bigint. The result is null if all values are null."""
    return Measure(value.cast("bigint"), F.sum)


def max_measure(value: Column) -> Measure:
    return Measure(value, F.max)


def min_measure(value: Column) -> Measure:
    return Measure(value, F.min)


def max_by_measure(value: str, order_col: str, *fields: str) -> Measure:
    """Select a struct of the named columns from the row with the maximum value; ties go to the earliest row."""
    return Measure(
        struct(value, bitwise_not(order_col).alias("earliness"), order_col, *fields),
        F.max,
    )


def min_by_measure(value: str, order_col: str, *fields: str) -> Measure:
    """Select a struct of the named columns from the row with the minimum value; ties go to the earliest row."""
    return Measure(struct(value, order_col, *fields), F.min)


def to_partials(
    df: DataFrame, keys: Sequence[str | Column], measures: Measures
) -> DataFrame:
    """Convert each row to a single-row partial aggregate."""
    return df.select(
        *keys, *[measure.value.alias(name) for name, measure in measures.items()]
    )


def merge_partials(
    partials: DataFrame, keys: Sequence[str], measures: Measures
) -> DataFrame:
    """Merge partial aggregates into one result per key."""
    return partials.groupBy(*keys).agg(
        *[measure.merge(name).alias(name) for name, measure in measures.items()]
    )


def aggregate(df: DataFrame, keys: Sequence[str], measures: Measures) -> DataFrame:
    """Aggregate raw rows into one result per key."""
    return merge_partials(to_partials(df, keys, measures), keys, measures)
