"""Partitioning strategies and partition skew diagnostics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from rillmark.operators.series import fill_missing_counts

PARTITION_NO = "partition_no"


def hash_partition(num_partitions: int, *keys: str | Column) -> Column:
    """Return a partition ID that depends only on the keys and the number of partitions."""
    return pmod(xxhash64(*keys), num_partitions).cast("int")


def repartition_by_rule(
    df: DataFrame, num_partitions: int, partition_expr: Column
) -> DataFrame:
    """Send each row to the partition whose ID is given by ``partition_expr``."""
    return df.repartitionById(num_partitions, partition_expr.cast("int"))


def repartition_round_robin(df: DataFrame, num_partitions: int) -> DataFrame:
    """Distribute rows across partitions in round-robin order."""
    return df.repartition(num_partitions)


def repartition_randomly(
    df: DataFrame, num_partitions: int, id_col: str, seed: int = 0
) -> DataFrame:
    """Distribute rows pseudo-randomly. Hashing a unique column keeps task retries deterministic."""
    return repartition_by_rule(
        df, num_partitions, hash_partition(num_partitions, id_col, lit(seed))
    )


def with_partition_no(df: DataFrame) -> DataFrame:
    """Add each row's physical partition ID."""
    return df.withColumn(PARTITION_NO, spark_partition_id())


def partition_sizes(df: DataFrame, num_partitions: int) -> DataFrame:
    """Return the ``row_count`` of every partition, including empty ones."""
    counts_df = (
        with_partition_no(df).groupBy(PARTITION_NO).agg(count("*").alias("row_count"))
    )
    filled_df = fill_missing_counts(
        counts_df, PARTITION_NO, "row_count", 0, num_partitions - 1
    )
    return filled_df.withColumn(PARTITION_NO, col(PARTITION_NO).cast("int"))


def profile_skew(
    df: DataFrame, group_col: str, partition_col: str, key_col: str
) -> DataFrame:
    """Return the row count, its ratio to the group mean, and the most frequent key per group and partition.

    Null keys are included in row counts but are never the top key. Ties go to the smallest key.
    """
    key_counts_df = df.groupBy(group_col, partition_col, key_col).agg(
        count("*").alias("row_count")
    )
    sort_key = when(
        col(key_col).isNotNull(), struct((-col("row_count")).alias("fewer"), key_col)
    )
    partition_stats_df = key_counts_df.groupBy(group_col, partition_col).agg(
        F.sum("row_count").alias("row_count"), F.min(sort_key).alias("top")
    )
    return partition_stats_df.select(
        group_col,
        partition_col,
        "row_count",
        (col("row_count") / avg("row_count").over(Window.partitionBy(group_col))).alias(
            "load_ratio"
        ),
        col("top")[key_col].alias("top_key"),
        coalesce(-col("top.fewer"), lit(0)).alias("top_key_rows"),
    )
