"""Additional streaming click counts: multi-table output, top-N ranking, and daily counts with bounded state."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, explode, lit, unix_millis, when

from rillmark.functions.conditions import all_not_null
from rillmark.functions.times import DAY_MS, SECOND_MS, bucket_start, format_date
from rillmark.jobs.ads.clicks import BUCKET_MS, MESSAGES, get_valid_clicks
from rillmark.jobs.folders import ArchiveRun
from rillmark.operators.joins import anti_join, null_safe_semi_join
from rillmark.operators.lateness import EventWindows
from rillmark.operators.measures import count
from rillmark.operators.ranking import RANK, top_n_per_group
from rillmark.operators.unions import union_all, union_with_labels
from rillmark.session import cached
from rillmark.sinks import Sink
from rillmark.sinks.routing import TransformSink, select_columns_sink, side_output_sink
from rillmark.sinks.tables import KeyedTable
from rillmark.streaming.aggregates import start_totals
from rillmark.streaming.event_windows import start_append_windows
from rillmark.streaming.runs import Run, StreamJob, start_stream

# Key columns and types, excluding click_day, of the count tables that share a single source read.
COUNT_TABLES = {
    "region": {"province": "string", "city": "string", "ad_id": "string"},
    "user": {"uid": "string", "ad_id": "string"},
    "trend": {"bucket_ms": "bigint"},
}
PROVINCE_KEY = ["click_day", "province"]
RANKING_SCHEMA = "click_day string, province string, place int, ad_id string, click_count bigint, province_clicks bigint"


def count_table(spark: SparkSession, path: str, name: str) -> KeyedTable:
    key_types = {"click_day": "string", **COUNT_TABLES[name]}
    key_schema = ", ".join(
        f"{column} {data_type}" for column, data_type in key_types.items()
    )
    return KeyedTable(spark, path, f"{key_schema}, click_count bigint", list(key_types))


def start_shared_counts(
    messages: DataFrame, sinks: Mapping[str, Sink], run: Run
) -> StreamJob:
    """Upsert cumulative counts into each of the named ``COUNT_TABLES``, reading the click stream once.

    The tables share one aggregation and one checkpoint. If the job stops between writes, the
    micro-batch is replayed on restart, making the tables consistent again.
    """
    clicks = get_valid_clicks(messages).withColumn(
        "bucket_ms", bucket_start(col("click_ms"), BUCKET_MS)
    )
    tables_by_column = {
        column: [name for name in sinks if column in COUNT_TABLES[name]]
        for key_types in COUNT_TABLES.values()
        for column in key_types
    }
    exploded_clicks = clicks.withColumn(
        "table_name", explode(lit(list(sinks)))
    ).withColumns(
        {
            column: when(col("table_name").isin(names), col(column))
            for column, names in tables_by_column.items()
        }
    )
    outputs = {
        name: select_columns_sink(
            ["click_day", *COUNT_TABLES[name], "click_count"], sinks[name]
        )
        for name in sinks
    }
    group_keys = ["table_name", "click_day", *tables_by_column]
    return start_totals(
        exploded_clicks,
        group_keys,
        {"click_count": count()},
        side_output_sink("table_name", outputs),
        run,
    )


def update_ranking(
    updated_counts: DataFrame, ranking: DataFrame | None, top_n: int
) -> DataFrame:
    """Recompute the top ads for each province in ``updated_counts``, where a null ``ad_id`` marks the province total.

    Counts never decrease, so only the previous top ads and the updated ads need to be ranked.
    """
    previous_top = (
        None
        if ranking is None
        else null_safe_semi_join(ranking, updated_counts, PROVINCE_KEY)
    )
    counts = (
        union_all(updated_counts, previous_top)
        .groupBy(*PROVINCE_KEY, "ad_id")
        .agg(F.max("click_count").alias("click_count"))
    )
    # The total row always ranks first: no ad's count exceeds it, and its null ad_id sorts first on ties.
    ranked = top_n_per_group(
        counts, PROVINCE_KEY, [desc("click_count"), "ad_id"], top_n + 1
    )
    province_clicks = F.max("click_count").over(Window.partitionBy(*PROVINCE_KEY))
    return ranked.withColumns(
        {"province_clicks": province_clicks, RANK: col(RANK) - 1}
    ).where(col(RANK) > 0)


def start_province_ranking(
    messages: DataFrame,
    banned_users: DataFrame,
    ranking: KeyedTable,
    run: Run,
    *,
    top_n: int = 3,
) -> StreamJob:
    """Maintain the most clicked ads per province and day in ``ranking``, excluding banned users.

    The table is keyed by rank, so the upsert overwrites any ad that drops out of the top N.
    """
    clicks = (
        get_valid_clicks(messages)
        .where(all_not_null("ad_id"))
        .select("seq", "uid", *PROVINCE_KEY, "ad_id")
    )
    with_totals = anti_join(clicks, banned_users, "uid").withColumn(
        "ad_id", explode(array("ad_id", lit(None)))
    )
    counts = with_totals.groupBy(*PROVINCE_KEY, "ad_id").agg(
        F.count("*").alias("click_count")
    )

    def write_batch(updated_counts: DataFrame, batch_id: int) -> None:
        with cached(updated_counts):
            ranking.write(
                update_ranking(updated_counts, ranking.before(batch_id), top_n),
                batch_id,
            )

    return start_stream(counts, write_batch, run, mode="update")


def start_daily_ad_counts(
    messages: DataFrame, sink: Sink, run: Run, *, delay_ms: int = 5 * SECOND_MS
) -> StreamJob:
    """Append click counts per ad when each UTC day's window closes, then evict its state.

    A window closes on the first click at least ``delay_ms`` past its end, regardless of micro-batch boundaries.
    """
    clicks = get_valid_clicks(messages).select("seq", "ad_id", "click_ms")
    labelled_sink = TransformSink(
        lambda df: df.withColumn("click_day", format_date(unix_millis("window_start"))),
        sink,
    )
    daily_windows = EventWindows("click_ms", size_ms=DAY_MS, delay_ms=delay_ms)
    return start_append_windows(
        clicks, ["ad_id"], {"click_count": count()}, daily_windows, labelled_sink, run
    )


def ad_counts_shared_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily row and click counts for the region, user and trend tables, whose click totals must match."""
    archive_run = ArchiveRun(spark, data_dir, "shared-counts")
    tables = {
        name: count_table(spark, archive_run.path(name), name) for name in COUNT_TABLES
    }
    start_shared_counts(archive_run.stream(MESSAGES), tables, archive_run.run).finish()
    counts = union_with_labels(
        "table_name", {name: table.read() for name, table in tables.items()}
    )
    return counts.groupBy("table_name", "click_day").agg(
        F.count("*").alias("key_count"), F.sum("click_count").alias("click_count")
    )


def ad_top_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most clicked ads per province and day with the province total, excluding banned users."""
    archive_run = ArchiveRun(spark, data_dir, "province-ranking")
    ranking = archive_run.keyed_table("ranking", RANKING_SCHEMA, [*PROVINCE_KEY, RANK])
    start_province_ranking(
        archive_run.stream(MESSAGES),
        archive_run.read("banned_users"),
        ranking,
        archive_run.run,
    ).finish()
    return ranking.read()


def ad_daily_clicks_bounded_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily clicks per ad with bounded state, dropping clicks that arrive after their window closes."""
    archive_run = ArchiveRun(spark, data_dir, "daily-ad-counts")
    daily_counts = archive_run.append_table(
        "days", "click_day string, ad_id string, click_count bigint"
    )
    archive_run.replay(MESSAGES, ["payload"], start_daily_ad_counts, daily_counts)
    return daily_counts.read()
