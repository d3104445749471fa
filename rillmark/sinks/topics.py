"""Sinks that publish to partitioned topics. Both expect ``seq`` and ``payload`` columns."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, current_timestamp, lit, when

from rillmark.operators.partitioning import hash_partition
from rillmark.sources.topics import MESSAGE_COLUMNS
from rillmark.storage import SharedPath


def publish_segment(messages_df: DataFrame, root: str, segment: str) -> None:
    """Atomically append fully populated messages to folder topics. Each segment name is published only once."""
    if not re.fullmatch(r"[A-Za-z0-9_.-]+", segment):
        raise ValueError(
            f"a segment name may hold only letters, digits, '_', '.' and '-': {segment!r}"
        )
    writer = messages_df.select(*MESSAGE_COLUMNS).write.partitionBy(
        "topic", "partition_no"
    )
    SharedPath(messages_df.sparkSession, f"{root}/segment={segment}").create_once(
        writer.parquet
    )


def _ensure_msg_key(df: DataFrame) -> DataFrame:
    return (
        df
        if "msg_key" in df.columns
        else df.withColumn("msg_key", lit(None).cast("string"))
    )


@dataclass(frozen=True)
class FolderTopic:
    """Publishes each batch exactly once to a topic under ``root``.

    Rows are hash-partitioned by ``msg_key``; rows without a key are distributed evenly. Streams that
    share a topic must use different ``producer`` names.
    """

    root: str
    topic: str
    partitions: int = 3
    producer: str = "main"

    def write(self, df: DataFrame, batch_id: int) -> None:
        null_key_salt = when(col("msg_key").isNull(), col("seq"))
        messages_df = _ensure_msg_key(df).withColumns(
            {
                "arrival_ts": current_timestamp(),
                "topic": lit(self.topic),
                "partition_no": hash_partition(
                    self.partitions, "msg_key", null_key_salt
                ),
            }
        )
        publish_segment(
            messages_df, self.root, f"{self.topic}-{self.producer}-{batch_id}"
        )


@dataclass(frozen=True)
class KafkaTopic:
    """Publishes each batch at least once to a Kafka topic. Requires the Spark Kafka connector."""

    servers: str
    topic: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def records(self, df: DataFrame) -> DataFrame:
        """Convert rows to Kafka records. Rows without a key are keyed by ``seq`` to distribute them evenly."""
        key = coalesce("msg_key", col("seq").cast("string")).alias("key")
        return _ensure_msg_key(df).select(
            lit(self.topic).alias("topic"), key, col("payload").alias("value")
        )

    def write(self, df: DataFrame, batch_id: int) -> None:
        kafka_options = {"kafka.bootstrap.servers": self.servers, **self.options}
        self.records(df).write.format("kafka").options(**kafka_options).save()
