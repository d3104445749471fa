"""Accounting for what a consumer has received, to check subscriptions and start positions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from rillmark.operators.measures import (
    Measures,
    aggregate,
    count,
    max_measure,
    merge_partials,
    min_measure,
)
from rillmark.sinks import Sink
from rillmark.sinks.routing import TransformSink
from rillmark.streaming.runs import Run, StreamJob, start_stream

PARTITION_KEY = ["topic", "partition_no"]
RECEIPT_SCHEMA = (
    "topic string, partition_no int, messages bigint, first_seq bigint, last_seq bigint"
)


def _receipt_measures() -> Measures:
    return {
        "messages": count(),
        "first_seq": min_measure(col("seq")),
        "last_seq": max_measure(col("seq")),
    }


def start_receipts(messages: DataFrame, sink: Sink, run: Run) -> StreamJob:
    """For every micro-batch, append the message count and ``seq`` range of each topic partition."""
    aggregating_sink = TransformSink(
        lambda batch: aggregate(batch, PARTITION_KEY, _receipt_measures()), sink
    )
    return start_stream(
        messages.select("seq", *PARTITION_KEY), aggregating_sink.write, run
    )


def aggregate_receipts_by_partition(receipts: DataFrame) -> DataFrame:
    return merge_partials(receipts, PARTITION_KEY, _receipt_measures())


def aggregate_receipts_by_topic(receipts: DataFrame) -> DataFrame:
    return receipts.groupBy("topic").agg(
        F.sum("messages").alias("messages"),
        count_distinct("partition_no").alias("partition_count"),
        F.min("first_seq").alias("first_seq"),
        F.max("last_seq").alias("last_seq"),
    )
