"""Click trend chart: click counts in 10-second buckets over a one-minute sliding window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    row_number,
    sort_array,
    struct,
    timestamp_millis,
    to_json,
    transform,
    unix_millis,
)

from rillmark.functions.times import MINUTE_MS, SECOND_MS, bucket_end, format_time
from rillmark.jobs.ads.clicks import BUCKET_MS, MESSAGES, decode_clicks, read_clicks
from rillmark.jobs.folders import ArchiveRun
from rillmark.operators import decoding
from rillmark.operators.lateness import EventWindows
from rillmark.operators.measures import count, total
from rillmark.operators.windows import time_windows
from rillmark.sinks import Sink
from rillmark.sinks.json_file import LatestJsonFileSink
from rillmark.sinks.routing import TransformSink
from rillmark.streaming.event_windows import start_append_windows
from rillmark.streaming.runs import Run, StreamJob

LAST_MINUTE = EventWindows(
    "click_ms", size_ms=MINUTE_MS, slide_ms=BUCKET_MS, delay_ms=5 * SECOND_MS
)
SERIES_SCHEMA = "window_end timestamp, xtime string, yclick bigint"


def start_click_trend(
    messages: DataFrame,
    series: Sink,
    rejects: Sink,
    run: Run,
    *,
    windows: EventWindows = LAST_MINUTE,
) -> StreamJob:
    """Append each non-empty bucket's end time (``xtime``) and click count (``yclick``) when a window closes."""
    bucket = bucket_end(col("click_ms"), windows.step_ms).alias("bucket_end_ms")
    clicks = decoding.select_with_verdict(decode_clicks(messages), "click_ms", bucket)
    labelled_sink = TransformSink(
        lambda df: df.withColumn("xtime", format_time(col("bucket_end_ms"))), series
    )
    measures = {"yclick": count()}
    return start_append_windows(
        clicks,
        ["bucket_end_ms"],
        measures,
        windows,
        labelled_sink,
        run,
        rejects=rejects,
    )


def build_chart_json(series: DataFrame) -> DataFrame:
    """Serialize each window's buckets as a JSON array for the chart, oldest first."""
    points = collect_list(
        struct("bucket_end_ms", "xtime", col("yclick").cast("string").alias("yclick"))
    )
    document = to_json(
        transform(sort_array(points), lambda point: point.dropFields("bucket_end_ms"))
    )
    return series.groupBy(unix_millis("window_end").alias("as_of")).agg(
        document.alias("document")
    )


def start_chart_file(
    messages: DataFrame,
    chart: LatestJsonFileSink,
    rejects: Sink,
    run: Run,
    *,
    windows: EventWindows = LAST_MINUTE,
) -> StreamJob:
    """Keep the chart's JSON file updated with the series from the latest closed window."""
    return start_click_trend(
        messages, TransformSink(build_chart_json, chart), rejects, run, windows=windows
    )


def ad_clicks_last_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks per bucket in one-minute windows sliding every 10 seconds, with a 5-second watermark delay."""
    archive_run = ArchiveRun(spark, data_dir, "click-trend")
    series = archive_run.append_table("series", SERIES_SCHEMA)
    archive_run.replay(
        MESSAGES, ["payload"], start_click_trend, series, archive_run.rejects()
    )
    return series.read()


def ad_click_trend_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the click stream and return the final chart snapshot with its window end time."""
    archive_run = ArchiveRun(spark, data_dir, "click-chart")
    chart = LatestJsonFileSink(spark, archive_run.path("chart.json"))
    # The chart only shows windows closed by the watermark, so stop without flushing open windows.
    archive_run.replay(
        MESSAGES,
        ["payload"],
        start_chart_file,
        chart,
        archive_run.rejects(),
        finish=False,
    )
    return chart.read().select(
        timestamp_millis("as_of").alias("window_end"), col("document").alias("snapshot")
    )


def ad_clicks_sliding_per_ad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks per ad in one-minute windows sliding every 10 seconds over the full history."""
    return time_windows(
        read_clicks(spark, data_dir), ["ad_id"], {"click_count": count()}, LAST_MINUTE
    )


def ad_click_latest_buckets(
    spark: SparkSession, data_dir: str, top_n: int = 24
) -> DataFrame:
    """Return the latest ``top_n`` sliding-window click counts, ranked by bucket end and then window end, descending."""
    bucket = bucket_end(col("click_ms"), BUCKET_MS).alias("bucket_end_ms")
    counts = (
        read_clicks(spark, data_dir).groupBy(bucket).agg(F.count("*").alias("clicks"))
    )
    # Each bucket produces at least one row, so only the latest top_n buckets can appear in the result.
    latest_buckets = (
        counts.orderBy(desc("bucket_end_ms"))
        .limit(top_n)
        .withColumn("click_ms", col("bucket_end_ms") - 1)
    )
    candidates = time_windows(
        latest_buckets,
        ["bucket_end_ms"],
        {"click_count": total(col("clicks"))},
        LAST_MINUTE,
    )
    rank = row_number().over(Window.orderBy(desc("bucket_end_ms"), desc("window_end")))
    return candidates.select(
        rank.alias("place"),
        "window_end",
        format_time(col("bucket_end_ms")).alias("xtime"),
        "click_count",
    ).where(col("place") <= top_n)
