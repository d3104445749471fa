"""Consumers for partitioned topics backed by Kafka or by files in shared storage.

Both backends return the columns of ``MESSAGE_SCHEMA``, discover new topics and partitions at
runtime, and read those from their earliest message. The start position applies only to a consumer's
first run. After that, the consumer resumes from its checkpoint.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, unix_micros

from rillmark.operators.joins import anti_join
from rillmark.storage import SharedPath

MESSAGE_SCHEMA = "seq bigint, arrival_ts timestamp, topic string, partition_no int, msg_key string, payload string"
MESSAGE_COLUMNS = ("seq", "arrival_ts", "topic", "partition_no", "msg_key", "payload")
# The directory layout is segment=<name>/topic=<name>/partition_no=<number>, with one segment per publish.
STORED_SCHEMA = "seq bigint, arrival_ts timestamp, msg_key string, payload string, segment string, topic string, partition_no int"
EARLIEST, LATEST = "earliest", "latest"
ALL_TOPICS = ".*"


def exact_topic_pattern(*topics: str) -> str:
    """Build a regex that matches exactly the given topics."""
    return "|".join(map(re.escape, topics))


def read_topics(spark: SparkSession, root: str, pattern: str = ALL_TOPICS) -> DataFrame:
    """Read all current messages from the file-based topics whose names fully match ``pattern``."""
    paths = [root] if SharedPath(spark, root).exists() else []
    return _filter_topics(spark.read.schema(STORED_SCHEMA).parquet(*paths), pattern)


def subscribe(
    spark: SparkSession,
    root: str,
    checkpoint: str,
    pattern: str = ALL_TOPICS,
    start: str = EARLIEST,
) -> DataFrame:
    """Stream file-based topics that fully match ``pattern``, storing subscription state in the job's checkpoint."""
    _validate_start_position(start)
    marker_path, skipped_path = (
        SharedPath(spark, f"{checkpoint}/{name}")
        for name in ("subscribed", "skipped-segments")
    )
    SharedPath(spark, root).make_folder()
    if not marker_path.exists():
        if start == LATEST:
            existing_segments_df = (
                spark.read.schema(STORED_SCHEMA)
                .parquet(root)
                .select("segment")
                .distinct()
            )
            skipped_path.create_once(existing_segments_df.write.parquet)
        marker_path.write_text(start)
    messages_df = spark.readStream.schema(STORED_SCHEMA).parquet(root)
    if skipped_path.exists():
        messages_df = anti_join(
            messages_df,
            spark.read.schema("segment string").parquet(skipped_path.path),
            "segment",
        )
    return _filter_topics(messages_df, pattern)


def kafka_options(servers: str, pattern: str, start: str = EARLIEST) -> dict[str, str]:
    _validate_start_position(start)
    return {
        "kafka.bootstrap.servers": servers,
        "subscribePattern": pattern,
        "startingOffsets": start,
    }


def kafka_records_to_messages(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. ``seq`` is the offset, which orders rows only within a partition."""
    return records_df.select(
        col("offset").alias("seq"),
        col("timestamp").alias("arrival_ts"),
        "topic",
        col("partition").alias("partition_no"),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("payload"),
    )


def subscribe_kafka(
    spark: SparkSession,
    servers: str,
    pattern: str,
    start: str = EARLIEST,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream the Kafka topics whose names fully match ``pattern``. Requires Spark's Kafka connector."""
    reader_options = {**kafka_options(servers, pattern, start), **(options or {})}
    return kafka_records_to_messages(
        spark.readStream.format("kafka").options(**reader_options).load()
    )


@dataclass(frozen=True)
class Subscription:
    """Connection settings for topics at ``kafka://<servers>/<pattern>`` or ``topics:<folder>#<pattern>``."""

    address: str
    start: str = EARLIEST
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def messages(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        scheme, _, location = self.address.partition(":")
        if scheme == "kafka":
            servers, _, pattern = location.removeprefix("//").partition("/")
            return subscribe_kafka(spark, servers, pattern, self.start, self.options)
        if scheme == "topics":
            root, _, pattern = location.partition("#")
            return subscribe(spark, root, checkpoint, pattern or ALL_TOPICS, self.start)
        raise ValueError(f"{self.address!r} begins with neither 'kafka:' nor 'topics:'")


def with_arrival_order(messages_df: DataFrame) -> DataFrame:
    """Replace ``seq`` with a cross-partition sort key, which order-dependent jobs convert to sequence numbers."""
    arrival_us = unix_micros("arrival_ts").alias("arrival_us")
    offset = col("seq").alias("offset")
    return messages_df.withColumn(
        "seq", struct(arrival_us, "topic", "partition_no", offset)
    )


def as_lines(messages_df: DataFrame) -> DataFrame:
    """Rename ``payload`` to ``raw_line`` so that each message is treated as one line."""
    return messages_df.withColumnRenamed("payload", "raw_line")


def _filter_topics(messages_df: DataFrame, pattern: str) -> DataFrame:
    return messages_df.where(col("topic").rlike(rf"\A(?:{pattern})\z")).select(
        *MESSAGE_COLUMNS
    )


def _validate_start_position(start: str) -> None:
    if start not in (EARLIEST, LATEST):
        raise ValueError(
            f"the start position must be {EARLIEST!r} or {LATEST!r}, not {start!r}"
        )
