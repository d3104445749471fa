"""Track the cities that each user clicks from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, sort_array, struct

from rillmark.functions.conditions import all_not_null
from rillmark.jobs.ads.clicks import MESSAGES, get_valid_clicks
from rillmark.jobs.folders import ArchiveRun
from rillmark.operators.measures import count, min_measure
from rillmark.sinks import Sink
from rillmark.streaming.aggregates import start_totals
from rillmark.streaming.runs import Run, StreamJob


def start_city_tracking(messages: DataFrame, sink: Sink, run: Run) -> StreamJob:
    """Upsert ``first_seq`` and ``clicks`` for each user and city.

    Storing a row per user and city, rather than a list per user, keeps each update small and makes
    the result independent of arrival order.
    """
    clicks = get_valid_clicks(messages).where(all_not_null("uid", "city"))
    return start_totals(
        clicks,
        ["uid", "city"],
        {"first_seq": min_measure(col("seq")), "clicks": count()},
        sink,
        run,
    )


def build_city_lists(city_counts: DataFrame) -> DataFrame:
    """Return each user's cities in first-seen order and their most frequent city, breaking ties by ``first_seq``."""
    top_city = F.min(struct((-col("clicks")).alias("fewer"), "first_seq", "city"))
    return city_counts.groupBy("uid").agg(
        sort_array(collect_list(struct("first_seq", "city")))["city"].alias("cities"),
        top_city["city"].alias("usual_city"),
        F.max("clicks").alias("usual_clicks"),
    )


def ad_user_city_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cities each user has clicked from and their most frequent city."""
    archive_run = ArchiveRun(spark, data_dir, "user-cities")
    city_counts = archive_run.keyed_table(
        "entries",
        "uid string, city string, first_seq bigint, clicks bigint",
        ["uid", "city"],
    )
    start_city_tracking(
        archive_run.stream(MESSAGES), city_counts, archive_run.run
    ).finish()
    return build_city_lists(city_counts.read())
