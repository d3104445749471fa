"""The command line: ``python -m rillmark <job> ...``, or the same through ``spark-submit``.

A source is a folder of Parquet files, ``kafka://<servers>/<pattern>``, ``topics:<folder>#<pattern>``,
``text:<folder>`` or ``socket://<host>:<port>``. Topics hold lines of text or JSON records, as the job
needs. A streaming job writes its tables to folders under ``--output``.
With ``--interval``, Ctrl-C or SIGTERM stops it after the batch under way.
"""

from __future__ import annotations

import argparse
import importlib
import signal
import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp
from pyspark.sql.types import StructType

from rillmark.functions.times import HOUR_MS
from rillmark.jobs.ads import blacklist, clicks, regions, trend
from rillmark.jobs.folders import JobFolder
from rillmark.jobs.orders import late, matching, revenue, reviews
from rillmark.jobs.pages import events, visitors
from rillmark.jobs.sales import dashboard
from rillmark.jobs.traffic import windows as traffic
from rillmark.jobs.words import totals
from rillmark.operators.day_to_date import LocalDays
from rillmark.operators.decoding import (
    REJECT_SCHEMA,
    get_accepted_rows,
    get_rejected_rows,
)
from rillmark.operators.json_messages import decode_json
from rillmark.plans.inspection import summarize_plan
from rillmark.session import build_session
from rillmark.sinks import Sink
from rillmark.sinks.json_file import LatestJsonFileSink
from rillmark.sinks.routing import FanOutSink, TransformSink
from rillmark.sinks.tables import SEED_BATCH, AppendTable
from rillmark.sinks.topics import FolderTopic, KafkaTopic
from rillmark.sources.database import Database
from rillmark.sources.replay import stream_folder
from rillmark.sources.tables import SCHEMAS
from rillmark.sources.text import read_lines, stream_lines, stream_socket_lines
from rillmark.sources.topics import (
    MESSAGE_SCHEMA,
    Subscription,
    as_lines,
    with_arrival_order,
)
from rillmark.streaming.runs import Run, StreamJob, start_stream
from rillmark.streaming.sequencing import start_sequencing


class JobContext(JobFolder):
    """A streaming job's output directory and command-line options."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        super().__init__(
            spark,
            options.output,
            Run(options.checkpoint, options.interval, options.clock_lag_ms),
        )
        self.options = options
        self.reads_topics = options.source.startswith(("kafka:", "topics:"))
        self.undecodable: DataFrame | None = None

    def source(self, schema: str, *, ordered: bool = False) -> DataFrame:
        """Return the input stream. If ``ordered``, topic messages get a global arrival order across partitions."""
        scheme, _, address = self.options.source.partition(":")
        if self.reads_topics:
            df = self._topic_rows(StructType.fromDDL(schema))
            return with_arrival_order(df) if ordered else df
        if scheme == "socket":
            host, _, port = address.removeprefix("//").rpartition(":")
            return stream_socket_lines(self.spark, host, int(port))
        if scheme == "text":
            return stream_lines(self.spark, address).withColumn(
                "arrival_ts", current_timestamp()
            )
        return stream_folder(self.spark, self.options.source, schema)

    def _topic_rows(self, schema: StructType) -> DataFrame:
        """Read topics as raw messages, text lines or parsed JSON records, depending on the schema."""
        messages = Subscription(self.options.source, self.options.start).messages(
            self.spark, self.run.checkpoint
        )
        if "payload" in schema.names:
            return messages
        if "raw_line" in schema.names:
            return as_lines(messages)
        payload_schema = StructType(
            [field for field in schema if field.name not in messages.columns]
        )
        decoded = decode_json(messages, payload_schema.toDDL())
        self.undecodable = get_rejected_rows(decoded)
        return get_accepted_rows(decoded)

    def start(self) -> StreamJob:
        """Start the job and, for JSON records, a dead-letter stream for messages that don't match the schema."""
        job = STREAM_COMMANDS[self.options.command].start(self)
        if self.undecodable is None:
            return job
        dead_letter_table = self.append_table("undecodable", REJECT_SCHEMA)
        return job + start_stream(
            self.undecodable, dead_letter_table.write, self.run.part("undecodable")
        )

    def topic(self) -> Sink:
        if self.options.topic.startswith("kafka://"):
            return KafkaTopic(
                *self.options.topic.removeprefix("kafka://").split("/", 1)
            )
        return FolderTopic(self.path("topics"), self.options.topic)

    def stored(self, table: str, path: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[table]).parquet(path)

    def days(self) -> LocalDays:
        return LocalDays(round(self.options.utc_offset_hours * HOUR_MS))


@dataclass(frozen=True)
class StreamCommand:
    """A job's start function and job-specific options with their defaults; ``...`` marks a required option."""

    start: Callable[[JobContext], StreamJob]
    options: dict[str, object]


STREAM_COMMANDS: dict[str, StreamCommand] = {}


def stream_command(name: str, **options: object) -> Callable:
    def register(
        start_fn: Callable[[JobContext], StreamJob],
    ) -> Callable[[JobContext], StreamJob]:
        STREAM_COMMANDS[name] = StreamCommand(start_fn, options)
        return start_fn

    return register


@stream_command("sequence", table="ad_click_messages")
def _sequence_source(job: JobContext) -> StreamJob:
    """Land a source in a table with one order of arrival, for the jobs that depend on order."""
    df = job.source(SCHEMAS[job.options.table]).withColumnRenamed("seq", "source_seq")
    tie_break_cols = sorted(
        df.drop("arrival_ts").columns, key=lambda name: name != "source_seq"
    )
    return start_sequencing(
        df, tie_break_cols, AppendTable(job.spark, job.path("rows")), job.run
    )


@stream_command("publish-clicks", topic="ad_clicks")
def _publish_clicks(job: JobContext) -> StreamJob:
    """Publish typed click records to a topic as JSON."""
    return clicks.start_click_publisher(
        job.source(clicks.CLICK_SCHEMA), job.topic(), job.run
    )


@stream_command(
    "region-report", stored_counts=None, jdbc_url=None, jdbc_table="region_report"
)
def _region_report(job: JobContext) -> StreamJob:
    """Keep daily clicks per province, city and ad up to date, in a folder or a relational table."""
    if job.options.jdbc_url:
        report = regions.create_report_table(
            job.spark, Database(job.options.jdbc_url), job.options.jdbc_table
        )
    else:
        report = job.keyed_table("report", regions.REPORT_SCHEMA, regions.REGION_KEY)
    if job.options.stored_counts and job.run.next_batch_id(job.spark) == 0:
        report.write(
            job.stored("stored_region_counts", job.options.stored_counts), SEED_BATCH
        )
    return regions.start_region_report(
        job.source(SCHEMAS[clicks.MESSAGES]), report, job.rejects(), job.run
    )


@stream_command("blacklist", banned_users=None, limit=clicks.DAILY_CLICK_LIMIT)
def _blacklist(job: JobContext) -> StreamJob:
    """Ban users who click one ad too often in a day."""
    initial_bans = (
        job.stored("banned_users", job.options.banned_users)
        if job.options.banned_users
        else None
    )
    banned = blacklist.blacklist_table(job.spark, job.path("blacklist"), initial_bans)
    counts = job.keyed_table("counts", blacklist.COUNT_SCHEMA, blacklist.COUNT_KEY)
    messages = job.source(SCHEMAS[clicks.MESSAGES], ordered=True)
    return blacklist.start_blacklist(
        messages, banned, counts, job.rejects(), job.run, limit=job.options.limit
    )


@stream_command("click-trend", delay_ms=trend.LAST_MINUTE.delay_ms)
def _click_trend(job: JobContext) -> StreamJob:
    """Report the last minute's clicks every 10 seconds, and keep the latest series in chart.json."""
    chart_sink = TransformSink(
        trend.build_chart_json, LatestJsonFileSink(job.spark, job.path("chart.json"))
    )
    sink = FanOutSink(job.append_table("series", trend.SERIES_SCHEMA), chart_sink)
    messages = job.source(SCHEMAS[clicks.MESSAGES], ordered=True)
    windows = replace(trend.LAST_MINUTE, delay_ms=job.options.delay_ms)
    return trend.start_click_trend(
        messages, sink, job.rejects(), job.run, windows=windows
    )


@stream_command("sales-dashboard", utc_offset_hours=8.0, places=3)
def _sales_dashboard(job: JobContext) -> StreamJob:
    """Publish the day's sales total and best categories every second."""
    snapshots = job.keyed_table(
        "snapshots", dashboard.DASHBOARD_SCHEMA, ["tick", "place"]
    )
    sales = job.source(SCHEMAS[dashboard.SALES])
    return dashboard.start_dashboard(
        sales, snapshots, job.run, days=job.days(), places=job.options.places
    )


@stream_command("site-dashboard", utc_offset_hours=8.0)
def _site_dashboard(job: JobContext) -> StreamJob:
    """Publish the day's page views and unique visitors every second."""
    snapshots = job.keyed_table("snapshots", visitors.SITE_SCHEMA, ["tick"])
    return visitors.start_site_dashboard(
        job.source(SCHEMAS[events.PAGE_MESSAGES]), snapshots, job.run, days=job.days()
    )


@stream_command("auto-review", reviews=..., timeout_ms=reviews.REVIEW_TIMEOUT_MS)
def _auto_review(job: JobContext) -> StreamJob:
    """Give five stars to orders that aren't reviewed by their deadline."""
    return reviews.start_auto_review(
        job.source(SCHEMAS["shop_orders"], ordered=True),
        lambda: job.stored(reviews.REVIEWS, job.options.reviews),
        job.append_table("decisions", reviews.DECISION_SCHEMA),
        job.rejects(),
        job.run,
        timeout_ms=job.options.timeout_ms,
    )


@stream_command(
    "order-sums",
    size_ms=late.ALLOWED_LATENESS_WINDOWS.size_ms,
    delay_ms=late.ALLOWED_LATENESS_WINDOWS.delay_ms,
    lateness_ms=late.ALLOWED_LATENESS_WINDOWS.lateness_ms,
)
def _order_sums(job: JobContext) -> StreamJob:
    """Sum each user's orders per window, correct the sums for late orders and divert those that are too late."""
    durations = {
        name: getattr(job.options, name)
        for name in ("size_ms", "delay_ms", "lateness_ms")
    }
    return late.start_sums_with_lateness(
        job.source(SCHEMAS["shop_orders"], ordered=True).select(
            "seq", *late.ORDER_COLUMNS
        ),
        job.keyed_table("sums", late.SUMS_SCHEMA, late.WINDOW_KEY),
        job.append_table("too_late", late.ORDER_SCHEMA),
        job.run,
        windows=replace(late.ALLOWED_LATENESS_WINDOWS, **durations),
    )


@stream_command("product-revenue")
def _product_revenue(job: JobContext) -> StreamJob:
    """Keep hourly revenue per product right when orders are sent again with other values."""
    report = revenue.revenue_table(job.spark, job.path("revenue"))
    return revenue.start_product_revenue(
        job.source(SCHEMAS["shop_orders"], ordered=True), report, job.run
    )


@stream_command("review-matching", reviews=..., timeout_ms=reviews.REVIEW_TIMEOUT_MS)
def _review_matching(job: JobContext) -> StreamJob:
    """Match the topics of reviews with those of orders, whichever comes first."""
    return matching.start_review_matching(
        job.source(MESSAGE_SCHEMA),
        Subscription(job.options.reviews, job.options.start).messages(
            job.spark, job.run.part("reviews").checkpoint
        ),
        job.append_table("matches", matching.MATCH_SCHEMA),
        job.rejects(),
        job.run,
        timeout_ms=job.options.timeout_ms,
    )


@stream_command("page-filter", topic="successful_page_events", status="success")
def _page_filter(job: JobContext) -> StreamJob:
    """Copy the page events that have one status to another topic."""
    messages = job.source(SCHEMAS[events.PAGE_MESSAGES])
    return events.start_status_filter(
        messages, job.topic(), job.rejects(), job.run, status=job.options.status
    )


@stream_command("traffic-windows")
def _traffic_windows(job: JobContext) -> StreamJob:
    """Sum vehicles per traffic light in tumbling, sliding and session windows by the cluster's clock."""
    tables = {
        kind: job.append_table(kind, traffic.WINDOW_SCHEMA)
        for kind in traffic.WINDOW_KINDS
    }
    return traffic.start_processing_time_windows(
        job.source(SCHEMAS["traffic_lines"]), tables, job.run
    )


@stream_command("word-totals", banned="")
def _word_totals(job: JobContext) -> StreamJob:
    """Keep the total of every word, leaving out those in a list separated by spaces."""
    table = job.keyed_table("totals", totals.TOTALS_SCHEMA, ["word"])
    return totals.start_word_totals(
        job.source(SCHEMAS[totals.TEXT]),
        table,
        job.run,
        banned=job.options.banned.split(),
    )


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    job = JobContext(spark, options).start()
    if options.finish:
        job.finish()
    elif options.interval:
        stop_event = threading.Event()
        for stop_signal in (signal.SIGINT, signal.SIGTERM):
            signal.signal(stop_signal, lambda *_: stop_event.set())
        job.wait(stop_event)
    else:
        job.wait()


def _load_day(spark: SparkSession, options: argparse.Namespace) -> None:
    messages = spark.read.schema(SCHEMAS[clicks.MESSAGES]).parquet(options.source)
    regions.load_arrival_day(
        messages, options.day, f"{options.output}/report", f"{options.output}/ledger"
    )


def _count_words(spark: SparkSession, options: argparse.Namespace) -> None:
    print(
        totals.write_word_counts(
            read_lines(spark, options.source), options.output, files=options.files
        )
    )


def _resolve_job_function(dotted_name: str) -> Callable[[SparkSession, str], DataFrame]:
    module, _, name = f"rillmark.jobs.{dotted_name}".rpartition(".")
    try:
        return getattr(importlib.import_module(module), name)
    except (ModuleNotFoundError, AttributeError) as error:
        raise argparse.ArgumentTypeError(
            f"there is no job {dotted_name!r}: {error}"
        ) from error


def _run_report(spark: SparkSession, options: argparse.Namespace) -> None:
    result = options.function(spark, options.tables)
    if options.plan:
        print(summarize_plan(result))
    elif options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rillmark", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="job")

    for name, command in STREAM_COMMANDS.items():
        stream = subparsers.add_parser(
            name, help=command.start.__doc__, description=command.start.__doc__
        )
        stream.add_argument("--source", required=True)
        stream.add_argument("--output", required=True)
        stream.add_argument(
            "--checkpoint",
            required=True,
            help="shared folder from which the job resumes",
        )
        stream.add_argument(
            "--interval",
            help="run until stopped, with a batch this often, such as '10 seconds'",
        )
        stream.add_argument(
            "--clock-lag-ms",
            type=int,
            help="keep the event clock this close to the wall clock",
        )
        stream.add_argument(
            "--start",
            default="earliest",
            choices=["earliest", "latest"],
            help="for topics",
        )
        stream.add_argument(
            "--finish",
            action="store_true",
            help="the input has ended: close all that is still open",
        )
        for option, default in command.options.items():
            flag = f"--{option.replace('_', '-')}"
            if default is ... or default is None:
                stream.add_argument(flag, required=default is ...)
            else:
                stream.add_argument(
                    flag,
                    type=type(default),
                    default=default,
                    help="default: %(default)r",
                )
        stream.set_defaults(action=_run_stream)

    load = subparsers.add_parser(
        "region-daily-load", help="Add one day's arrivals to the regional click report."
    )
    load.add_argument("--source", required=True)
    load.add_argument("--day", required=True, help="UTC day of arrival, as yyyy-MM-dd")
    load.add_argument("--output", required=True)
    load.set_defaults(action=_load_day)

    word_count = subparsers.add_parser(
        "word-count", help="Count the words of a text file or folder into a new folder."
    )
    word_count.add_argument("--source", required=True)
    word_count.add_argument(
        "--output", help="default: a new folder named after the start time"
    )
    word_count.add_argument("--files", type=int, default=1)
    word_count.set_defaults(action=_count_words)

    report = subparsers.add_parser(
        "report", help="Run any job over a folder of stored tables."
    )
    report.add_argument(
        "function",
        type=_resolve_job_function,
        help="such as sales.daily.sales_day_report",
    )
    report.add_argument("--tables", required=True)
    report.add_argument(
        "--output", help="new Parquet folder; without it, the first rows are shown"
    )
    report.add_argument(
        "--plan", action="store_true", help="summarize the plan of the result instead"
    )
    report.set_defaults(action=_run_report)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    options.action(
        SparkSession.getActiveSession() or build_session(f"rillmark {options.command}"),
        options,
    )
