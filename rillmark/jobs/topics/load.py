"""Message distribution across partitions and over time, and global ordering by arrival."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_millis, unix_millis

from rillmark.functions.times import SECOND_MS, bucket_number
from rillmark.jobs.folders import ArchiveRun
from rillmark.operators.partitioning import (
    repartition_round_robin,
    partition_sizes,
    repartition_randomly,
    profile_skew,
)
from rillmark.operators.series import dense_counts
from rillmark.operators.unions import union_with_labels
from rillmark.sources.tables import read_table
from rillmark.streaming.runs import Run, StreamJob
from rillmark.streaming.sequencing import start_sequencing

MESSAGES = "ad_click_messages"


def ad_topic_skew_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each topic's partition skew and report the most frequent key in each partition."""
    profile = profile_skew(
        read_table(spark, data_dir, MESSAGES), "topic", "partition_no", "msg_key"
    )
    return profile.withColumnsRenamed(
        {"row_count": "messages", "top_key_rows": "top_key_messages"}
    )


def ad_message_rebalance(
    spark: SparkSession, data_dir: str, partitions: int = 3
) -> DataFrame:
    """Return the row count per partition after round-robin and after random repartitioning."""
    messages = read_table(spark, data_dir, MESSAGES)
    schemes = {
        "round_robin": repartition_round_robin(messages, partitions),
        "random": repartition_randomly(messages, partitions, "seq"),
    }
    sizes = union_with_labels(
        "scheme",
        {name: partition_sizes(df, partitions) for name, df in schemes.items()},
    )
    return sizes.withColumn("total_rows", lit(messages.count()).cast("bigint"))


def ad_message_dense_series(
    spark: SparkSession, data_dir: str, bucket_ms: int = 10 * SECOND_MS
) -> DataFrame:
    """Count messages per arrival-time bucket (10 seconds by default), filling empty buckets with zero."""
    bucket_no = bucket_number(unix_millis("arrival_ts"), bucket_ms).alias("bucket_no")
    series = dense_counts(
        read_table(spark, data_dir, MESSAGES).select(bucket_no), "bucket_no", "messages"
    )
    bucket_start = timestamp_millis(col("bucket_no") * bucket_ms).alias("bucket_start")
    return series.select("bucket_no", bucket_start, "messages")


def topic_arrival_numbering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign gap-free sequence numbers from 1 to messages in arrival order, across all topics and partitions."""
    archive_run = ArchiveRun(spark, data_dir, "arrival-numbering")
    sequenced = archive_run.append_table(
        "landed", "seq bigint, topic string, partition_no int, source_seq bigint"
    )

    def start_job(messages: DataFrame, run: Run) -> StreamJob:
        return start_sequencing(
            messages.withColumnRenamed("seq", "source_seq"),
            ["source_seq"],
            sequenced,
            run,
        )

    archive_run.replay(
        MESSAGES, ["seq", "topic", "partition_no"], start_job, order="arrival_ts"
    )
    return sequenced.read().withColumnRenamed("seq", "arrival_no")
