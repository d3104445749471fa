"""Page views and unique visitors, with exact visitor counts site-wide and approximate counts per page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    timestamp_millis,
    unix_millis,
    zeroifnull,
)

from rillmark.functions.conditions import all_not_null
from rillmark.jobs.folders import ArchiveRun
from rillmark.jobs.pages.events import PAGE_MESSAGES, get_valid_events
from rillmark.operators.day_to_date import DAY, TICK, LocalDays
from rillmark.operators.measures import aggregate, count, min_measure, total
from rillmark.operators.unions import union_all
from rillmark.session import cached
from rillmark.sinks import Sink
from rillmark.sinks.routing import TransformSink
from rillmark.sinks.tables import PartialAggregateTable
from rillmark.streaming.day_to_date import DayToDateSink
from rillmark.streaming.runs import Run, StreamJob, start_stream

SITE_DAYS = LocalDays()
SITE_SCHEMA = "tick timestamp, page_views bigint, visitors bigint"
# 2^13 HyperLogLog registers: at most 8 KiB per page and day, for a standard error of about 1.2%.
VISITOR_PRECISION = 13


def compute_visitor_deltas(
    first_visits: DataFrame, stored_first_visits: DataFrame | None
) -> DataFrame:
    """Return ``visitors`` deltas: +1 at each new first visit, and -1 at the tick of any stored visit it supersedes."""
    if stored_first_visits is None:
        return first_visits.withColumn("visitors", lit(1))
    visits = union_all(
        first_visits, stored_first_visits.withColumnRenamed(TICK, "known")
    )
    first_ticks = visits.groupBy(DAY, "user_id").agg(
        F.min(TICK).alias("new"), F.min("known").alias("known")
    )
    deltas = explode(create_map(lit(1), "new", lit(-1), "known")).alias(
        "visitors", TICK
    )
    return (
        first_ticks.where("known IS NULL OR new < known")
        .select(DAY, "user_id", deltas)
        .where(all_not_null(TICK))
    )


def start_site_dashboard(
    messages: DataFrame, sink: Sink, run: Run, *, days: LocalDays = SITE_DAYS
) -> StreamJob:
    """Upsert day-to-date page views and the exact unique visitor count for each tick with an event.

    Events may arrive out of order. Each batch looks up first visits only for the users and days it contains.
    """
    spark = messages.sparkSession
    measures = {
        "page_views": count(col("visitors").isNull()),
        "visitors": total(zeroifnull("visitors")),
    }
    tick = timestamp_millis(TICK).alias("tick")
    output_sink = TransformSink(
        lambda totals: totals.where(all_not_null(TICK)).select(tick, *measures), sink
    )
    totals_sink = DayToDateSink(
        spark, run.state_path("increments"), [], measures, output_sink
    )
    first_visits_table = PartialAggregateTable(
        spark,
        run.state_path("first_visits"),
        [DAY, "user_id"],
        {TICK: min_measure(col(TICK))},
    )

    def write_batch(events: DataFrame, batch_id: int) -> None:
        visits = events.where(all_not_null("user_id"))
        with cached(events, eager=False):
            first_visits = aggregate(
                visits, first_visits_table.keys, first_visits_table.measures
            )
            with cached(
                compute_visitor_deltas(
                    first_visits, first_visits_table.matching(visits, batch_id)
                ),
                eager=False,
            ) as deltas:
                first_visits_table.write(
                    deltas.where("visitors = 1").drop("visitors"), batch_id
                )
                totals_sink.write(union_all(events, deltas), batch_id)

    bucketed_events = days.place(get_valid_events(messages), unix_millis("arrival_ts"))
    return start_stream(bucketed_events.select(DAY, TICK, "user_id"), write_batch, run)


def start_page_visitors(
    messages: DataFrame, sink: Sink, run: Run, *, days: LocalDays = SITE_DAYS
) -> StreamJob:
    """Upsert daily views and estimated unique visitors per page, storing an HLL sketch instead of user ids.

    Late events are never dropped. Each batch updates only the sketches for the pages and days it contains.
    """
    events = get_valid_events(messages).withColumn(
        "view_day", days.label(unix_millis("arrival_ts"))
    )
    page_stats = events.groupBy("view_day", "page_id").agg(
        F.count("*").alias("page_views"),
        hll_sketch_estimate(hll_sketch_agg("user_id", VISITOR_PRECISION)).alias(
            "visitors"
        ),
    )
    return start_stream(page_stats, sink.write, run, mode="update")


def page_pv_uv_today(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return page views and unique visitors since midnight (UTC+8) for every second with an event."""
    archive_run = ArchiveRun(spark, data_dir, "site-dashboard")
    snapshots = archive_run.keyed_table("snapshots", SITE_SCHEMA, ["tick"])
    start_site_dashboard(
        archive_run.stream(PAGE_MESSAGES), snapshots, archive_run.run
    ).finish()
    return snapshots.read()


def page_uv_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's exact views and approximate unique visitors per day (UTC+8)."""
    archive_run = ArchiveRun(spark, data_dir, "page-visitors")
    page_stats = archive_run.keyed_table(
        "figures",
        "view_day string, page_id bigint, page_views bigint, visitors bigint",
        ["view_day", "page_id"],
    )
    start_page_visitors(
        archive_run.stream(PAGE_MESSAGES), page_stats, archive_run.run
    ).finish()
    return page_stats.read()
