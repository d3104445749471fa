"""Vehicle totals per traffic light over arrival-time, processing-time and count windows."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, session_window, window

from rillmark.functions.times import SECOND_MS
from rillmark.jobs.folders import ArchiveRun
from rillmark.jobs.traffic.readings import LINES, decode_readings, get_valid_readings
from rillmark.operators import decoding
from rillmark.operators.lateness import EventWindows, SessionWindows
from rillmark.operators.measures import Measures, count, max_measure, total
from rillmark.operators.unions import union_with_labels
from rillmark.operators.windows import ROW_NO
from rillmark.sinks import Sink
from rillmark.streaming.arrival_windows import start_timestamp_windows
from rillmark.streaming.running import start_count_windows
from rillmark.streaming.runs import Run, StreamJob
from rillmark.streaming.wall_clock import (
    PROCESSED_AT,
    start_wall_clock_windows,
    wait_for_windows,
)

ARRIVAL_WINDOWS = {
    "tumbling": EventWindows(
        "arrival_ts", size_ms=5 * SECOND_MS, delay_ms=5 * SECOND_MS
    ),
    "sliding": EventWindows(
        "arrival_ts",
        size_ms=10 * SECOND_MS,
        slide_ms=5 * SECOND_MS,
        delay_ms=5 * SECOND_MS,
    ),
    "session": SessionWindows(
        ("sensor_id",), "arrival_ts", gap_ms=10 * SECOND_MS, delay_ms=5 * SECOND_MS
    ),
}
READING_SCHEMA = "seq bigint, arrival_ts timestamp, sensor_id string, vehicles int"

# Each kind of processing-time window is a function from a timestamp column name to a window expression.
WindowKind = Callable[[str], Column]
WINDOW_KINDS: dict[str, WindowKind] = {
    "tumbling": partial(window, windowDuration="5 seconds"),
    "sliding": partial(window, windowDuration="10 seconds", slideDuration="5 seconds"),
    "session": partial(session_window, gapDuration="10 seconds"),
}
MAX_WINDOW_MS = 10 * SECOND_MS
WINDOW_SCHEMA = "sensor_id string, window_start timestamp, window_end timestamp, readings bigint, vehicles bigint"


def _traffic_measures() -> Measures:
    return {"readings": count(), "vehicles": total(col("vehicles"))}


def start_arrival_windows(
    lines: DataFrame,
    windows: EventWindows | SessionWindows,
    sink: Sink,
    rejects: Sink,
    left_behind: Sink,
    run: Run,
) -> StreamJob:
    """Append each sensor's reading count and vehicle total once per ``arrival_ts`` window, after it closes.

    Every line is aggregated, rejected as invalid, or appended to ``left_behind`` as late data.
    """
    readings = decode_readings(lines)
    return start_timestamp_windows(
        readings,
        ["sensor_id"],
        _traffic_measures(),
        windows,
        sink,
        left_behind,
        run,
        rejects=rejects,
    )


def start_processing_time_windows(
    lines: DataFrame,
    sinks: Mapping[str, Sink],
    run: Run,
    *,
    kinds: Mapping[str, WindowKind] = WINDOW_KINDS,
) -> StreamJob:
    """Start a processing-time aggregation for each window kind in ``sinks``, for a stream without timestamps."""
    readings = get_valid_readings(lines)
    jobs = [
        start_wall_clock_windows(
            readings,
            ["sensor_id"],
            kinds[kind](PROCESSED_AT),
            _traffic_measures(),
            sink,
            run.part(kind),
        )
        for kind, sink in sinks.items()
    ]
    return sum(jobs, StreamJob())


def start_reading_windows(
    lines: DataFrame,
    sink: Sink,
    rejects: Sink,
    run: Run,
    *,
    size: int = 6,
    slide: int | None = None,
) -> StreamJob:
    """At every ``slide``-th reading of a sensor, append the vehicle total of its last ``size`` readings."""
    readings = decoding.select_with_verdict(
        decode_readings(lines), "sensor_id", "vehicles"
    )
    measures = {"last_seq": max_measure(col("seq")), "vehicles": total(col("vehicles"))}
    return start_count_windows(
        readings,
        ["sensor_id"],
        measures,
        sink,
        run,
        size=size,
        slide=slide,
        rejects=rejects,
    )


def _run_arrival_windows(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    archive_run = ArchiveRun(spark, data_dir, f"traffic-{kind}")
    sink = archive_run.append_table("windows", WINDOW_SCHEMA)
    args = (
        ARRIVAL_WINDOWS[kind],
        sink,
        archive_run.rejects(),
        archive_run.append_table("left_behind", READING_SCHEMA),
    )
    archive_run.replay(
        LINES, ["seq", "raw_line"], start_arrival_windows, *args, order="arrival_ts"
    )
    return sink.read()


def _run_count_windows(
    spark: SparkSession, data_dir: str, size: int, slide: int
) -> DataFrame:
    archive_run = ArchiveRun(spark, data_dir, "traffic-counted")
    sink = archive_run.append_table(
        "windows",
        f"sensor_id string, {ROW_NO} bigint, last_seq bigint, vehicles bigint",
    )
    archive_run.replay(
        LINES,
        ["raw_line"],
        partial(start_reading_windows, size=size, slide=slide),
        sink,
        archive_run.rejects(),
    )
    return sink.read()


def traffic_tumbling_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum vehicles per traffic light over 5-second tumbling windows of arrival time."""
    return _run_arrival_windows(spark, data_dir, "tumbling").drop("readings")


def traffic_sliding_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum vehicles per traffic light over 10-second windows that slide every 5 seconds."""
    return _run_arrival_windows(spark, data_dir, "sliding").drop("readings")


def traffic_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings and sum vehicles per traffic light over session windows with a 10-second inactivity gap."""
    column_mapping = {"window_start": "session_start", "window_end": "session_end"}
    return _run_arrival_windows(spark, data_dir, "session").withColumnsRenamed(
        column_mapping
    )


def traffic_count_blocks(
    spark: SparkSession, data_dir: str, size: int = 6
) -> DataFrame:
    """Sum vehicles per traffic light over complete tumbling count windows of ``size`` readings."""
    window_totals = _run_count_windows(spark, data_dir, size, size)
    return window_totals.selectExpr(
        "sensor_id", f"{ROW_NO} DIV {size} AS block_no", "last_seq", "vehicles"
    )


def traffic_count_sliding(
    spark: SparkSession, data_dir: str, size: int = 6, slide: int = 3
) -> DataFrame:
    """Sum vehicles over each traffic light's last ``size`` readings, every ``slide`` readings."""
    return _run_count_windows(spark, data_dir, size, slide).withColumnRenamed(
        ROW_NO, "reading_no"
    )


def traffic_wall_clock_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the lines through every ``kind`` of processing-time window, closing windows even once the input is idle.

    Window bounds depend on when the job runs, and the job takes at least as long as its longest window.
    """
    archive_run = ArchiveRun(spark, data_dir, "traffic-live")
    sinks = {
        kind: archive_run.append_table(kind, WINDOW_SCHEMA) for kind in WINDOW_KINDS
    }
    with start_processing_time_windows(
        archive_run.stream(LINES),
        sinks,
        Run(archive_run.run.checkpoint, interval="1 second"),
    ) as job:
        wait_for_windows(job, MAX_WINDOW_MS)
    return union_with_labels(
        "kind", {kind: table.read() for kind, table in sinks.items()}
    )
