"""Size estimates used to choose parallelism and decide whether a table can be broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Minimum stored input size that justifies a separate task.
MIN_TASK_BYTES = 256 * 1024


def get_parallelism(spark: SparkSession) -> int:
    """Return ``spark.sql.shuffle.partitions`` if set, otherwise the cluster's default parallelism."""
    return int(
        spark.conf.get("spark.sql.shuffle.partitions", None)
        or spark.sparkContext.defaultParallelism
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is very large when no statistics are available."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def can_broadcast(df: DataFrame, upper_bound_bytes: int | None = None) -> bool:
    """Whether rows lie within ``spark.sql.autoBroadcastJoinThreshold``, by a known bound or else by estimate."""
    size_bytes = (
        estimate_size_bytes(df) if upper_bound_bytes is None else upper_bound_bytes
    )
    return size_bytes <= _get_sql_conf(df.sparkSession).autoBroadcastJoinThreshold()


def repartition_if_small(
    df: DataFrame, partition_col: str, stored_bytes: int
) -> DataFrame:
    """Repartition to parallelize expensive per-row work when the input is too small for Spark to split.

    Larger inputs are returned unchanged, without a shuffle.
    """
    spark = df.sparkSession
    num_tasks = min(
        spark.sparkContext.defaultParallelism, stored_bytes // MIN_TASK_BYTES
    )
    num_splits = stored_bytes // _get_sql_conf(spark).filesOpenCostInBytes() + 1
    return (
        df.repartition(num_tasks, partition_col) if num_tasks >= 2 * num_splits else df
    )


def _get_sql_conf(spark: SparkSession):
    return spark._jsparkSession.sessionState().conf()
