"""Click message decoding, encoding and time labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rillmark.functions.text import to_json_object
from rillmark.functions.times import (
    HOUR_MS,
    SECOND_MS,
    bucket_end,
    format_time,
    format_date,
    format_timestamp,
)
from rillmark.jobs.folders import ArchiveRun
from rillmark.operators import decoding
from rillmark.operators.json_messages import json_verdict, with_json_fields
from rillmark.sinks import Sink
from rillmark.sinks.topics import FolderTopic
from rillmark.sources.tables import read_repartitioned
from rillmark.sources.topics import read_topics
from rillmark.streaming.runs import Run, StreamJob, start_stream

MESSAGES = "ad_click_messages"
# Maps click columns to their JSON field names, in serialization order.
WIRE_FIELDS = {
    "ad_id": "advertiseId",
    "click_ms": "clickTime",
    "city": "clickUserCity",
    "uid": "clickUserId",
    "province": "clickUserProvince",
}
CLICK_SCHEMA = "seq bigint, ad_id string, click_ms bigint, city string, uid string, province string"
BUCKET_MS = 10 * SECOND_MS
DAILY_CLICK_LIMIT = 60


def decode_clicks(messages: DataFrame, *, strict: bool = False) -> DataFrame:
    """Add a validation verdict to each message and, for valid ones, the click columns and UTC ``click_day``.

    A valid payload is a JSON object whose timestamp is 1 to 13 digits of epoch milliseconds, quoted
    or unquoted. All other fields are optional.
    """
    fields = {column: col("body")[field] for column, field in WIRE_FIELDS.items()}
    verdict = json_verdict((fields["click_ms"].rlike(r"\A[0-9]{1,13}\z"), "bad_time"))
    fields["click_ms"] = fields["click_ms"].try_cast("bigint")
    parsed = with_json_fields(messages, list(WIRE_FIELDS.values()))
    decoded = decoding.with_verdict(parsed, verdict, col("payload"), fields, strict)
    return decoded.drop("body", "payload").withColumn(
        "click_day", format_date(col("click_ms"))
    )


def get_valid_clicks(messages: DataFrame) -> DataFrame:
    return decoding.get_accepted_rows(decode_clicks(messages))


def read_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_valid_clicks(read_repartitioned(spark, data_dir, MESSAGES))


def validate_messages(
    messages: DataFrame, output_path: str, rejects_path: str, *, strict: bool = False
) -> DataFrame:
    """Write every message's verdict and typed columns to ``output_path``, and rejected rows to ``rejects_path``."""
    columns = ["seq", decoding.VERDICT, "click_ms", "ad_id", "uid", "province", "city"]
    decoded = decode_clicks(messages, strict=strict).select(
        *columns, decoding.REJECTED_INPUT
    )
    decoded.write.parquet(output_path)
    stored = messages.sparkSession.read.schema(decoded.schema).parquet(output_path)
    decoding.get_rejected_rows(stored).write.parquet(rejects_path)
    return stored.select(*columns)


def start_click_publisher(clicks: DataFrame, topic: Sink, run: Run) -> StreamJob:
    """Publish each typed click record to a topic as a JSON message."""
    payload = to_json_object(
        **{field: col(column) for column, field in WIRE_FIELDS.items()}
    )
    return start_stream(
        clicks.select("seq", payload.alias("payload")), topic.write, run
    )


def ad_click_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed columns or the rejection reason for every click message."""
    archive_run = ArchiveRun(spark, data_dir, "click-decode")
    return validate_messages(
        read_repartitioned(spark, data_dir, MESSAGES),
        archive_run.path("decoded"),
        archive_run.path("rejects"),
    )


def ad_click_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all valid stored clicks to a topic and return its messages."""
    archive_run = ArchiveRun(spark, data_dir, "click-publish")
    topic = FolderTopic(archive_run.path("topics"), "ad_clicks")
    start_click_publisher(
        get_valid_clicks(archive_run.stream(MESSAGES)), topic, archive_run.run
    ).finish()
    return read_topics(spark, topic.root).select(col("payload").alias("message"))


def ad_click_time_labels(
    spark: SparkSession, data_dir: str, offset_ms: int = 8 * HOUR_MS
) -> DataFrame:
    """Return each click's UTC date and time of day, local timestamp and chart bucket end time."""
    click_ms = col("click_ms")
    return read_clicks(spark, data_dir).select(
        "seq",
        "click_day",
        format_time(click_ms).alias("clock_time"),
        format_timestamp(click_ms, offset_ms).alias("local_stamp"),
        format_time(bucket_end(click_ms, BUCKET_MS)).alias("bucket_label"),
    )
