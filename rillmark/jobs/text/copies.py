"""Copying and merging lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from rillmark.jobs.folders import ArchiveRun
from rillmark.sinks.console import ConsoleSink
from rillmark.sinks.routing import FanOutSink
from rillmark.sinks.text import TextFolderSink, write_and_count_lines
from rillmark.sources.text import read_lines
from rillmark.streaming.runs import Run, StreamJob, start_stream


def start_line_copy(
    lines: DataFrame,
    folder: str,
    run: Run,
    *,
    writers: int | None = None,
    overwrite: bool = False,
) -> StreamJob:
    """Write every line to text files in ``folder`` and preview each batch on the console, reading the input once.

    With ``overwrite``, a job that starts from scratch replaces the directory's existing contents. A job
    that resumes from its checkpoint always appends.
    """
    text_sink = TextFolderSink(lines.sparkSession, folder, writers=writers)
    if run.next_batch_id(lines.sparkSession) == 0 and overwrite:
        text_sink.start_over()
    return start_stream(
        lines.select("raw_line"),
        FanOutSink(ConsoleSink("line", max_rows=5), text_sink).write,
        run,
    )


def text_copy_counted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy lines to text files and return the count observed during the write and the count read back."""
    archive_run = ArchiveRun(spark, data_dir, "counted-copy")
    line_count = write_and_count_lines(
        archive_run.read("text_lines").select("raw_line"), archive_run.path("lines")
    )
    return read_lines(spark, archive_run.path("lines")).agg(
        lit(line_count).cast("bigint").alias("lines_counted"),
        count("*").alias("lines_written"),
    )


def line_streams_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the text and sensor line streams, keeping duplicates."""
    archive_run = ArchiveRun(spark, data_dir, "merged-lines")
    merged = archive_run.append_table("lines", "raw_line string")
    text, traffic = (
        archive_run.stream(table).select("raw_line")
        for table in ("text_lines", "traffic_lines")
    )
    start_stream(text.unionByName(traffic), merged.write, archive_run.run).finish()
    return merged.read()
