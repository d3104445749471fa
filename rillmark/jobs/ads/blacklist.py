"""Ban users who exceed the daily click limit on an ad, and filter out their clicks."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, get, lit, size, sort_array

from rillmark.functions.conditions import all_not_null
from rillmark.jobs.ads.clicks import (
    DAILY_CLICK_LIMIT,
    MESSAGES,
    decode_clicks,
    get_valid_clicks,
)
from rillmark.jobs.folders import ArchiveRun
from rillmark.operators import decoding
from rillmark.operators.joins import anti_join, join_lookup
from rillmark.operators.measures import count
from rillmark.operators.ranking import first_per_key, top_n_per_group
from rillmark.plans.sizing import can_broadcast
from rillmark.session import cached
from rillmark.sinks import Sink
from rillmark.sinks.tables import (
    COMPACT_EVERY,
    AppendTable,
    KeyedTable,
    PartialAggregateTable,
)
from rillmark.sources.topics import Subscription, with_arrival_order
from rillmark.streaming.ordered import OrderedBatch, start_ordered
from rillmark.streaming.runs import Run, StreamJob, start_stream

COUNT_KEY = ["click_day", "uid", "ad_id"]
COUNT_SCHEMA = "click_day string, uid string, ad_id string, click_count bigint"
BLACKLIST_SCHEMA = "uid string, ban_seq bigint, ban_day string, ban_ad_id string"
TOPIC_BLACKLIST_SCHEMA = (
    f"{BLACKLIST_SCHEMA}, ban_topic string, ban_partition_no int, ban_offset bigint"
)
BLOCKED_CLICKS_SCHEMA = "uid string, stopped_clicks bigint"


def blacklist_table(
    spark: SparkSession,
    path: str,
    initial_bans: DataFrame | None = None,
    schema: str = BLACKLIST_SCHEMA,
) -> AppendTable:
    """Return the blacklist table, seeding a new one with the ``uid`` values of ``initial_bans``."""
    blacklist = AppendTable(spark, path, schema, compact_every=COMPACT_EVERY)
    if initial_bans is not None:
        blacklist.seed(initial_bans.select("uid").distinct().to(blacklist.schema))
    return blacklist


def aggregate_clicks(
    clicks: DataFrame, prior_state: DataFrame | None, limit: int
) -> DataFrame:
    """Return the prior count (``before``) and the ``seqs`` of the earliest new clicks per day, user and ad.

    At most ``limit + 1`` clicks per key can be counted, since the last of those triggers a ban.
    The rest are dropped before the shuffle, so bot traffic can't skew a single task.
    """
    first_clicks = top_n_per_group(clicks, COUNT_KEY, ["seq"], limit + 1)
    aggregated = first_clicks.groupBy(*COUNT_KEY).agg(
        sort_array(collect_list("seq")).alias("seqs")
    )
    if prior_state is None:
        return aggregated.withColumn("before", lit(0))
    prior_counts = prior_state.groupBy(*COUNT_KEY).agg(
        F.sum("added").cast("int").alias("before")
    )
    return aggregated.join(prior_counts, COUNT_KEY, "left").fillna({"before": 0})


def find_bans(aggregated: DataFrame, limit: int) -> DataFrame:
    """Return the first over-limit click for each user who exceeds the limit."""
    ban_seq = get("seqs", limit - col("before"))
    candidates = aggregated.select("uid", ban_seq, "click_day", "ad_id").toDF(
        "uid", "ban_seq", "ban_day", "ban_ad_id"
    )
    return first_per_key(candidates.where(all_not_null("ban_seq")), ["uid"], "ban_seq")


def count_clicks_until_ban(aggregated: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Count the clicks ``added`` up to and including any that triggered a ban, and the updated ``click_count``."""
    bans = blacklist.select("uid", "ban_seq", lit(True).alias("is_banned"))
    added = size(
        F.filter(
            "seqs", lambda seq: col("is_banned").isNull() | (seq <= col("ban_seq"))
        )
    )
    updates = (
        join_lookup(aggregated, bans, "uid", "left")
        .withColumn("added", added.cast("bigint"))
        .where("added > 0")
    )
    return updates.select(
        *COUNT_KEY, "added", (col("before") + col("added")).alias("click_count")
    )


def stopped_clicks(clicks: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Count each banned user's clicks that arrived after the ban."""
    matched = join_lookup(
        clicks.select("uid", "seq"), blacklist.select("uid", "ban_seq"), "uid"
    )
    return (
        matched.where("ban_seq IS NULL OR seq > ban_seq")
        .groupBy("uid")
        .agg(F.count("*").alias("stopped_clicks"))
    )


def with_ban_offsets(bans: DataFrame, clicks: DataFrame) -> DataFrame:
    """Add the topic, partition and offset of the click that triggered each ban, if the clicks came from topics."""
    if decoding.ORIGIN not in clicks.columns:
        return bans
    origin_cols = [
        col(decoding.ORIGIN)[name].alias(f"ban_{name}")
        for name in ("topic", "partition_no", "offset")
    ]
    return bans.join(
        clicks.select(col("seq").alias("ban_seq"), *origin_cols), "ban_seq"
    )


def start_blacklist(
    messages: DataFrame,
    blacklist: AppendTable,
    counts: Sink,
    rejects: Sink,
    run: Run,
    *,
    limit: int = DAILY_CLICK_LIMIT,
    stopped: Sink | None = None,
) -> StreamJob:
    """Count clicks per UTC day, user and ad, and ban a user at the click that exceeds ``limit``.

    That click is still counted. The user's later clicks, even within the same micro-batch, are
    blocked for every ad and day. New bans are appended to ``blacklist``, which is reloaded for
    each batch, and cumulative counts are upserted into ``counts``. If given, ``stopped`` receives
    each batch's blocked click count per user.
    """
    count_state = PartialAggregateTable(
        messages.sparkSession, run.state_path("counted"), COUNT_KEY, {"added": count()}
    )

    def process_batch(batch: OrderedBatch) -> None:
        clicks = batch.rows.where(all_not_null("uid", "ad_id"))
        prior_state = batch.relevant(count_state)
        banned = blacklist.before(batch.id)
        with cached(
            aggregate_clicks(clicks, prior_state, limit), eager=False
        ) as aggregated:
            bans = with_ban_offsets(find_bans(aggregated, limit), clicks)
            blacklist.write(
                bans if banned is None else bans.join(banned, "uid", "left_anti"),
                batch.id,
            )
            banned = blacklist.before(batch.id + 1)
            optional_writes = (
                [(stopped, stopped_clicks(clicks, banned))] if stopped else []
            )
            with cached(count_clicks_until_ban(aggregated, banned)) as updates:
                batch.write(
                    (counts, updates.drop("added")),
                    (count_state, updates.drop("click_count")),
                    *optional_writes,
                )

    return start_ordered(
        decoding.select_with_verdict(decode_clicks(messages), *COUNT_KEY),
        process_batch,
        run,
        rejects=rejects,
    )


def start_topic_blacklist(
    subscription: Subscription,
    blacklist: AppendTable,
    counts: Sink,
    stopped: Sink,
    rejects: Sink,
    run: Run,
    *,
    limit: int = DAILY_CLICK_LIMIT,
) -> StreamJob:
    """Run ``start_blacklist`` directly on partitioned topics, ordered by arrival time, topic, partition and offset."""
    messages = with_arrival_order(
        subscription.messages(blacklist.spark, run.checkpoint)
    )
    return start_blacklist(
        messages, blacklist, counts, rejects, run, limit=limit, stopped=stopped
    )


def build_ban_report(blacklist: DataFrame, stopped: DataFrame) -> DataFrame:
    """Return each banned user's total blocked clicks and the topic, partition and offset that triggered the ban."""
    totals = stopped.groupBy("uid").agg(F.sum("stopped_clicks").alias("stopped_clicks"))
    bans = blacklist.select("uid", "ban_topic", "ban_partition_no", "ban_offset")
    return bans.join(totals, "uid", "left").fillna({"stopped_clicks": 0})


def start_blacklist_filter(
    messages: DataFrame, read_blacklist: Callable[[], DataFrame], sink: Sink, run: Run
) -> StreamJob:
    """Append clicks from users who aren't blacklisted to ``sink``.

    The blacklist is reloaded for every micro-batch, so changes take effect without a restart.
    """

    def write_batch(clicks: DataFrame, batch_id: int) -> None:
        banned = read_blacklist()
        # If the blacklist is too large to broadcast, the join rescans the batch to detect hot keys, so cache it.
        with nullcontext() if can_broadcast(banned) else cached(clicks, eager=False):
            sink.write(anti_join(clicks, banned, "uid"), batch_id)

    return start_stream(
        get_valid_clicks(messages).select("seq", "uid", "ad_id", "click_ms"),
        write_batch,
        run,
    )


def _run_blacklist(
    spark: SparkSession, data_dir: str
) -> tuple[AppendTable, KeyedTable]:
    archive_run = ArchiveRun(spark, data_dir, "blacklist")
    blacklist = blacklist_table(
        spark, archive_run.path("blacklist"), archive_run.read("banned_users")
    )
    counts = archive_run.keyed_table("counts", COUNT_SCHEMA, COUNT_KEY)
    archive_run.replay(
        MESSAGES, ["payload"], start_blacklist, blacklist, counts, archive_run.rejects()
    )
    return blacklist, counts


def ad_click_blacklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored blacklist plus new bans from the click stream, each with its triggering click."""
    blacklist, _ = _run_blacklist(spark, data_dir)
    return blacklist.read()


def ad_click_user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily click counts per user and ad, excluding clicks after the user was banned."""
    _, counts = _run_blacklist(spark, data_dir)
    return counts.read()


def ad_clicks_not_banned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clicks from users who aren't on the stored blacklist."""
    archive_run = ArchiveRun(spark, data_dir, "allowed-clicks")
    allowed = archive_run.append_table(
        "clicks", "seq bigint, uid string, ad_id string, click_ms bigint"
    )
    start_blacklist_filter(
        archive_run.stream(MESSAGES),
        lambda: archive_run.read("banned_users"),
        allowed,
        archive_run.run,
    ).finish()
    return allowed.read()
