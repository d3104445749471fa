"""Processing-time windows based on the cluster's wall clock.

Spark's watermark advances only when rows arrive, so a processing-time window would stay open for
as long as the source is idle. Heartbeats keep the watermark advancing.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import current_timestamp, lit

from rillmark.operators.measures import Measures
from rillmark.operators.unions import union_all
from rillmark.sinks import Sink
from rillmark.sinks.routing import TransformSink
from rillmark.sources.heartbeats import stream_heartbeats
from rillmark.streaming.aggregates import start_watermarked_windows
from rillmark.streaming.runs import Run, StreamJob

PROCESSED_AT = "processed_ts"


def start_wall_clock_windows(
    rows: DataFrame,
    keys: Sequence[str],
    window: Column,
    measures: Measures,
    sink: Sink,
    run: Run,
) -> StreamJob:
    """Append each ``processed_ts`` window to ``sink`` once the clock passes its end, even if the source is idle."""
    if not run.interval:
        raise ValueError("windows by the wall clock need a run with an interval")
    heartbeats_df = stream_heartbeats(rows.sparkSession).withColumn(
        "is_input", lit(False)
    )
    combined_df = union_all(rows.withColumn("is_input", lit(True)), heartbeats_df)
    timestamped_df = combined_df.withColumn(PROCESSED_AT, current_timestamp())
    filtered_sink = TransformSink(
        lambda df: df.where("is_input").drop("is_input"), sink
    )
    return start_watermarked_windows(
        timestamped_df,
        [*keys, "is_input"],
        PROCESSED_AT,
        window,
        measures,
        filtered_sink,
        run,
        delay="0 seconds",
    )


def wait_for_windows(job: StreamJob, max_window_ms: int) -> None:
    """Block until all available input is processed and its windows of up to ``max_window_ms`` have closed."""
    job.catch_up()
    target_watermark = datetime.now(UTC) + timedelta(milliseconds=max_window_ms)
    for writer in job.writers:
        writer.wait_until(
            lambda progress: datetime.fromisoformat(progress.eventTime["watermark"])
            >= target_watermark
        )
