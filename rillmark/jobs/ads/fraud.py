"""Click fraud detection: find fraud rings and score users to catch bots that stay under the daily limit."""

from __future__ import annotations

import logging

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    log1p,
)

from rillmark.functions.conditions import all_not_null
from rillmark.jobs.ads.clicks import DAILY_CLICK_LIMIT, read_clicks
from rillmark.operators.components import connected_components
from rillmark.operators.joins import join_lookup
from rillmark.operators.unions import union_all
from rillmark.sources.tables import read_table
from rillmark.storage import SharedPath, materialize, new_work_folder

log = logging.getLogger(__name__)


def find_rings(clicks: DataFrame, limit: int = DAILY_CLICK_LIMIT) -> DataFrame:
    """Assign each user who exceeded the daily limit to a ring of users connected by the ads they attacked.

    Each attacker is linked only to the ad's hub (its attacker with the lowest ``uid``), so the
    edge count is linear rather than quadratic in the number of attacks.
    """
    daily_counts = (
        clicks.where(all_not_null("uid", "ad_id"))
        .groupBy("uid", "ad_id", "click_day")
        .count()
    )
    attacks = materialize(
        daily_counts.where(col("count") > limit).select("uid", "ad_id").distinct(),
        "attacks",
    )
    hubs = attacks.groupBy("ad_id").agg(F.min("uid").alias("hub"))
    edges = join_lookup(attacks, hubs, "ad_id").select("uid", "hub")
    components = connected_components(edges).toDF("uid", "ring_id")

    # Attribute each ad to its hub so that it is counted exactly once in its ring.
    member_rows = union_all(
        attacks.select("uid"), hubs.select(col("hub").alias("uid"), "ad_id"), components
    )
    ring_id = coalesce(F.min("ring_id"), "uid").alias("ring_id")
    members = member_rows.groupBy("uid").agg(ring_id, count("ad_id").alias("ads"))
    rings = members.groupBy("ring_id").agg(
        count("*").alias("ring_users"), F.sum("ads").alias("ring_ads")
    )
    return join_lookup(members, rings, "ring_id").select(
        "uid", "ring_id", "ring_users", "ring_ads"
    )


def build_behaviour_features(clicks: DataFrame) -> DataFrame:
    """Build per-user features for click volume, concentration and rate."""
    daily_stats = (
        clicks.where(all_not_null("uid"))
        .groupBy("uid", "ad_id", "click_day")
        .agg(
            count("*").alias("clicks"),
            F.min("click_ms").alias("first_ms"),
            F.max("click_ms").alias("last_ms"),
        )
    )
    total_clicks = F.sum("clicks")
    repeat_clicks = F.sum("clicks") - count("*")
    repeat_seconds = F.sum((col("last_ms") - col("first_ms")) / 1000)
    return daily_stats.groupBy("uid").agg(
        F.log(total_clicks).alias("log_clicks"),
        F.log(F.max("clicks")).alias("log_longest_run"),
        F.log(avg("clicks")).alias("log_mean_run"),
        (F.max("clicks") / total_clicks).alias("longest_run_share"),
        (repeat_clicks / total_clicks).alias("repeat_share"),
        log1p(repeat_seconds / greatest(repeat_clicks, lit(1))).alias(
            "log_seconds_between_repeats"
        ),
        log1p((F.max("last_ms") - F.min("first_ms")) / 1000).alias(
            "log_active_seconds"
        ),
    )


def score_users(
    clicks: DataFrame, banned_users: DataFrame, is_holdout: Column
) -> DataFrame:
    """Predict each user's probability of being banned, training on users outside the holdout set."""
    features = build_behaviour_features(clicks)
    labels = banned_users.select("uid", lit(True).alias("is_banned"))
    labelled = features.join(labels, "uid", "left").fillna({"is_banned": False})
    users = materialize(labelled.withColumn("held_out", is_holdout), "fraud-features")
    train_df = users.where(~col("held_out")).withColumn(
        "label", col("is_banned").cast("double")
    )
    ban_rate = train_df.agg(avg("label")).first()[0] or 0.0
    if ban_rate in (0.0, 1.0):
        # A classifier needs both classes in the training set, so fall back to a constant score.
        return users.select(
            "uid", "is_banned", "held_out", lit(ban_rate).alias("score")
        )
    assembler = VectorAssembler(
        inputCols=[name for name in features.columns if name != "uid"],
        outputCol="features",
    )
    # Logistic regression via iteratively reweighted least squares (IRLS) needs few passes with so few features.
    estimator = GeneralizedLinearRegression(family="binomial", regParam=0.001, tol=1e-3)
    predictions = estimator.fit(assembler.transform(train_df)).transform(
        assembler.transform(users)
    )
    # Round for reproducibility: further digits depend on task completion order.
    return predictions.select(
        "uid", "is_banned", "held_out", F.round("prediction", 8).alias("score")
    )


def evaluate_holdout(scores: DataFrame) -> dict:
    """Return the holdout set's total and banned user counts, and its ROC AUC if both classes are present."""
    holdout_df = scores.where("held_out").withColumn(
        "label", col("is_banned").cast("double")
    )
    user_count, banned_count = holdout_df.agg(count("*"), count_if("is_banned")).first()
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(holdout_df)
        if 0 < banned_count < user_count
        else None
    )
    return {"users": user_count, "banned": banned_count, "area_under_roc": auc}


def ad_fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users who exceeded the click limit into fraud rings by the ads they attacked."""
    return find_rings(read_clicks(spark, data_dir))


def ad_fraud_user_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a fraud score for each user. User IDs ending in 0, 1 or 2 are held out for evaluation."""
    is_holdout = col("uid").rlike(r"[012]\z")
    scores = score_users(
        read_clicks(spark, data_dir),
        read_table(spark, data_dir, "banned_users"),
        is_holdout,
    )
    metrics = evaluate_holdout(scores)
    report_path = SharedPath(
        spark, f"{new_work_folder(spark, 'fraud-score')}/quality.json"
    )
    report_path.write_json(metrics)
    log.info("quality on held-out users: %s, saved in %s", metrics, report_path)
    return scores
