"""Advertiser reports: billable clicks and reach."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
    xxhash64,
)

from rillmark.functions.conditions import all_not_null
from rillmark.jobs.ads.clicks import DAILY_CLICK_LIMIT, WIRE_FIELDS, read_clicks
from rillmark.operators.joins import lookup_with_defaults
from rillmark.sources.tables import read_table
from rillmark.storage import materialize, new_work_folder

# 2^13 registers: at most 8 KiB per sketch, for a standard error of about 1.2%.
REACH_PRECISION = 13


def audit_clicks(
    clicks: DataFrame, banned_users: DataFrame, limit: int = DAILY_CLICK_LIMIT
) -> DataFrame:
    """Split each ad's daily clicks into ``resent``, ``blocked`` and ``billable``.

    Exact duplicates beyond the first count as resent. The remaining clicks are blocked if their user
    is banned or has ever exceeded the daily limit on any ad.
    """
    distinct_clicks = clicks.groupBy("click_day", *WIRE_FIELDS).agg(
        count("*").alias("copies")
    )
    user_counts = distinct_clicks.groupBy("click_day", "ad_id", "uid").agg(
        F.sum("copies").alias("clicks"), count("*").alias("originals")
    )
    user_counts = materialize(user_counts, "click-audit")
    over_limit_users = user_counts.where(
        col("ad_id").isNotNull() & (col("clicks") > limit)
    ).select("uid")
    blocked_users = (
        over_limit_users.union(banned_users.select("uid"))
        .distinct()
        .withColumn("is_blocked", lit(True))
    )
    return (
        lookup_with_defaults(user_counts, blocked_users, "uid", {"is_blocked": False})
        .groupBy("click_day", "ad_id")
        .agg(
            F.sum("clicks").alias("click_count"),
            F.sum(col("clicks") - col("originals")).alias("resent"),
            F.sum(when(col("is_blocked"), col("originals")).otherwise(0)).alias(
                "blocked"
            ),
            F.sum(when(col("is_blocked"), 0).otherwise(col("originals"))).alias(
                "billable"
            ),
        )
    )


def build_daily_reach_sketches(clicks: DataFrame) -> DataFrame:
    """Compute the click count and a HyperLogLog sketch of distinct users per ad and day."""
    return (
        clicks.where(all_not_null("uid", "ad_id"))
        .groupBy("ad_id", "click_day")
        .agg(
            count("*").alias("click_count"),
            # Hash the ids first, because the sketch ignores empty strings.
            hll_sketch_agg(xxhash64("uid"), REACH_PRECISION).alias("users"),
        )
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate each ad's distinct users per day and across all days (period ``all``)."""
    periods = sketches.withColumn("period", explode(array("click_day", lit("all"))))
    return periods.groupBy("ad_id", "period").agg(
        F.sum("click_count").alias("click_count"),
        hll_sketch_estimate(hll_union_agg("users")).alias("reach"),
    )


def ad_billable_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the resent, blocked and billable click counts per ad and day."""
    return audit_clicks(
        read_clicks(spark, data_dir), read_table(spark, data_dir, "banned_users")
    )


def ad_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each ad's daily and overall reach using only the stored daily sketches."""
    sketches = build_daily_reach_sketches(read_clicks(spark, data_dir))
    path = new_work_folder(spark, "reach")
    sketches.write.partitionBy("click_day").parquet(path)
    return estimate_reach(spark.read.schema(sketches.schema).parquet(path))
