"""Gap-free series over generated integer ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit


def fill_missing_counts(
    counts_df: DataFrame, index_col: str, count_col: str, first: int, last: int
) -> DataFrame:
    """Add a zero count for each missing index from ``first`` to ``last``, inclusive."""
    zeros_df = counts_df.sparkSession.range(first, last + 1).select(
        col("id").alias(index_col), lit(0).alias(count_col)
    )
    return (
        counts_df.select(index_col, count_col)
        .unionByName(zeros_df)
        .groupBy(index_col)
        .agg(F.sum(count_col).alias(count_col))
    )


def dense_counts(df: DataFrame, index_col: str, count_col: str) -> DataFrame:
    """Count rows for every integer from the minimum to the maximum of ``index_col``, filling gaps with zero."""
    counts_df = df.groupBy(index_col).agg(count("*").alias(count_col))
    first, last = df.agg(F.min(index_col), F.max(index_col)).first()
    return (
        counts_df
        if first is None
        else fill_missing_counts(counts_df, index_col, count_col, first, last)
    )
