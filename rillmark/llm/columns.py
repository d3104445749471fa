"""Column helpers for expensive row-level expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    explode_outer,
    get,
    greatest,
    lit,
    log2,
    sequence,
    size,
    transform,
)


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass the result to ``body``.

    An alias is not enough: the optimizer may inline it into a lambda, where it is evaluated once per element.
    """
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def with_computed_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once per row, however many downstream filters and projections use it."""
    return df.withColumn(name, explode_outer(array(value)))


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Append underscores to ``candidate`` until it no longer collides with a column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def prefix_sums(array_col: Column) -> Column:
    """Compute the inclusive prefix sums of an integer array with an O(n log n) Hillis-Steele scan."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            acc, lambda value, index: value + coalesce(get(acc, index - stride), lit(0))
        )

    def scan(values: Column) -> Column:
        exponents = sequence(lit(0), log2(greatest(size(values), lit(1))).cast("int"))
        return aggregate(exponents, values, scan_step)

    return let(array_col.cast("array<bigint>"), scan)
