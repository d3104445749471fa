"""First-row, top-N and ranking operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, desc, lit, struct

RANK = "place"


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str | Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group by ``order_cols``, numbered from 1 in ``place``.

    Spark applies the group limit both before and after the shuffle, so a skewed group costs at
    most ``n`` rows per task.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    )
    return df.withColumn(RANK, row_number).where(col(RANK) <= n)


def first_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Return the row with the smallest ``order_col`` per key. Uses an aggregation, so it also works on streams."""
    other_cols = [name for name in df.columns if name not in (*keys, order_col)]
    first_df = df.groupBy(*keys).agg(
        F.min(struct(order_col, *other_cols)).alias("first_row")
    )
    return first_df.select(*keys, "first_row.*").select(*df.columns)


def rank_by_count(df: DataFrame, count_col: str) -> DataFrame:
    """Add the rank column ``place``: 1 plus the number of rows with a greater ``count_col``.

    Only distinct counts are sorted. Positive counts that sum to n have fewer than sqrt(2n) distinct
    values (a few million for 10^13), which bounds the size of both the sort and the broadcast.
    """
    higher_counts_window = Window.orderBy(desc(count_col)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks_df = (
        df.groupBy(count_col)
        .agg(count("*").alias("ties"))
        .select(
            count_col,
            (coalesce(F.sum("ties").over(higher_counts_window), lit(0)) + 1).alias(
                RANK
            ),
        )
    )
    return df.join(broadcast(ranks_df), count_col).select(*df.columns, RANK)
