"""Heartbeat stream that triggers micro-batches even when there is no new data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming.listener import StreamingQueryProgress

# Spark's name for this source in query plans and progress reports.
SOURCE_NAME = "RatePerMicroBatch"


def stream_heartbeats(spark: SparkSession) -> DataFrame:
    """Return a stream that emits one row with no columns per micro-batch."""
    return (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
        .select()
    )


def has_heartbeats(stream_df: DataFrame) -> bool:
    return SOURCE_NAME in stream_df._jdf.queryExecution().analyzed().toString()


def is_idle(batch: StreamingQueryProgress) -> bool:
    """Return whether a completed batch had no input other than its heartbeat."""
    return all(
        source.startOffset == source.endOffset or SOURCE_NAME in source.description
        for source in batch.sources
    )
