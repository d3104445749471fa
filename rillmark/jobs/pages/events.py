"""Decode page event messages, expose them as a typed table and publish them to a filtered topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rillmark.jobs.folders import ArchiveRun
from rillmark.operators import decoding
from rillmark.operators.json_messages import decode_json, encode_json
from rillmark.sinks import Sink
from rillmark.sinks.routing import FanOutSink, TransformSink
from rillmark.sinks.topics import FolderTopic
from rillmark.sources.topics import read_topics
from rillmark.streaming.runs import Run, StreamJob, start_stream

PAGE_MESSAGES = "page_event_messages"
EVENT_SCHEMA = "user_id bigint, page_id bigint, status string"
EVENT_FIELDS = ("user_id", "page_id", "status")


def decode_page_events(messages: DataFrame, *, strict: bool = False) -> DataFrame:
    """Decode page events. A message is invalid if an id, quoted or unquoted, is not a 64-bit integer."""
    return decode_json(messages, EVENT_SCHEMA, strict=strict)


def get_valid_events(messages: DataFrame, *, strict: bool = False) -> DataFrame:
    return decoding.get_accepted_rows(decode_page_events(messages, strict=strict))


def register_event_table(
    messages: DataFrame, view_name: str, *, strict: bool = False
) -> None:
    """Register a topic's valid events as a typed temp view."""
    get_valid_events(messages, strict=strict).select(
        "seq", *EVENT_FIELDS
    ).createOrReplaceTempView(view_name)


def start_status_filter(
    messages: DataFrame,
    topic: Sink,
    rejects: Sink,
    run: Run,
    *,
    status: str = "success",
) -> StreamJob:
    """Publish events that match ``status`` exactly to a topic, serializing their ids as JSON numbers."""
    matching_or_invalid = decode_page_events(messages).where(
        (col("status") == status) | (col(decoding.VERDICT) != decoding.OK)
    )
    output_sink = FanOutSink(
        TransformSink(decoding.get_accepted_rows, topic),
        TransformSink(decoding.get_rejected_rows, rejects),
    )
    return start_stream(
        decoding.select_with_verdict(
            encode_json(matching_or_invalid, EVENT_FIELDS), "payload"
        ),
        output_sink.write,
        run,
    )


def page_event_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all valid page events, queried with SQL from the temp view ``page_events``."""
    archive_run = ArchiveRun(spark, data_dir, "page-events")
    events_table = archive_run.append_table(
        "events", "seq bigint, user_id bigint, page_id bigint, status string"
    )
    register_event_table(archive_run.stream(PAGE_MESSAGES), "page_events")
    start_stream(
        spark.sql("SELECT seq, user_id, page_id, status FROM page_events"),
        events_table.write,
        archive_run.run,
    ).finish()
    return events_table.read()


def page_status_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish successful page events to a topic, then read them back and decode them."""
    archive_run = ArchiveRun(spark, data_dir, "page-filter")
    topic = FolderTopic(archive_run.path("topics"), "successful_page_events")
    start_status_filter(
        archive_run.stream(PAGE_MESSAGES), topic, archive_run.rejects(), archive_run.run
    ).finish()
    return get_valid_events(read_topics(spark, topic.root), strict=True).select(
        *EVENT_FIELDS
    )
