"""Tests for jobs that read topics with per-partition offsets. Jobs restart from their checkpoint for every segment."""

from __future__ import annotations

import json
from collections import defaultdict
from itertools import count

import pytest
from pyspark.sql.functions import unix_millis

from rillmark.cli import JobContext, build_parser
from rillmark.jobs.ads import blacklist
from rillmark.jobs.orders import revenue
from rillmark.operators.decoding import TOPIC_REJECT_SCHEMA
from rillmark.sinks.topics import publish_segment
from rillmark.sources.topics import MESSAGE_SCHEMA, Subscription
from tests.small_tables import arrow_table, make_click_payload
from tests.streams import multiset, collect_multiset

pytestmark = pytest.mark.side_by_side


def feed(rig, segments, start_job):
    """Publish segments of (topic, partition, payload) with increasing arrival times, running the job after each."""
    offsets = defaultdict(count)
    arrival_times = count()
    for index, segment in enumerate(segments):
        rows = [
            (
                next(offsets[topic, partition]),
                next(arrival_times),
                topic,
                partition,
                None,
                payload,
            )
            for topic, partition, payload in segment
        ]
        publish_segment(
            rig.spark.createDataFrame(arrow_table(MESSAGE_SCHEMA, rows)),
            rig.path("topics"),
            str(index),
        )
        job = start_job()
        job.wait()
    return job


def command(rig, name, *options):
    path_args = (
        "--source",
        f"topics:{rig.path('topics')}#t",
        "--output",
        rig.folder,
        "--checkpoint",
        rig.run.checkpoint,
    )
    return lambda: JobContext(
        rig.spark, build_parser().parse_args([name, *path_args, *options])
    ).start()


def order(order_id, event_time, money=0, **extra_fields):
    return json.dumps(
        {"order_id": order_id, "event_time": event_time, "money": money, **extra_fields}
    )


def test_words_are_counted_across_all_partitions(rig):
    feed(
        rig,
        [[("t", 0, "a b"), ("t", 0, ""), ("t", 1, "a")], [("t", 2, "b a")]],
        command(rig, "word-totals"),
    )
    totals = rig.keyed_table("totals", "word string, frequency bigint", ["word"])
    assert collect_multiset(totals.read()) == multiset(("a", 3), ("b", 2), ("", 1))


def test_ban_records_triggering_message_when_offsets_decrease_between_batches(
    spark, rig
):
    blacklist_table = blacklist.blacklist_table(
        spark, rig.path("blacklist"), schema=blacklist.TOPIC_BLACKLIST_SCHEMA
    )
    counts_table = rig.keyed_table(
        "counts", blacklist.COUNT_SCHEMA, blacklist.COUNT_KEY
    )
    blocked_clicks = rig.append_table("stopped", blacklist.BLOCKED_CLICKS_SCHEMA)
    rejects = rig.append_table("rejects", TOPIC_REJECT_SCHEMA)
    job_args = (
        Subscription(f"topics:{rig.path('topics')}"),
        blacklist_table,
        counts_table,
        blocked_clicks,
        rejects,
        rig.run,
    )
    bot_click = make_click_payload("robot", "A", 0)
    segments = [
        [("t", 0, bot_click)] * 3,
        [("t", 1, "junk"), ("t", 1, bot_click), ("t", 0, bot_click)],
        [("u", 0, bot_click)],
    ]
    feed(rig, segments, lambda: blacklist.start_topic_blacklist(*job_args, limit=3))
    assert collect_multiset(
        blacklist.build_ban_report(blacklist_table.read(), blocked_clicks.read())
    ) == multiset(("robot", "t", 1, 1, 2))
    assert collect_multiset(counts_table.read().select("click_count")) == multiset((4,))
    assert collect_multiset(rejects.read()) == multiset(("t", 1, 0, "not_json", "junk"))


def test_valid_records_are_decoded_and_malformed_records_rejected(rig):
    segments = [
        [("t", 0, '{"category":"tea","price":2.5}'), ("t", 0, '{"price":"free"}')],
        [("t", 1, '{"price":1}')],
    ]
    feed(rig, segments, command(rig, "sales-dashboard"))
    snapshots = rig.keyed_table(
        "snapshots", "place int, category string, day_total decimal(18,2)", ["place"]
    )
    assert collect_multiset(snapshots.read()) == multiset(
        (1, "tea", 3.5), (2, None, 3.5)
    )
    assert collect_multiset(
        rig.append_table("undecodable", "reason string").read()
    ) == multiset(("bad_price",))


def test_lateness_uses_arrival_order_across_partitions(rig):
    segments = [
        [
            ("t", 1, order("a", 0, 1)),
            ("t", 1, order("b", 60_000, 2)),
            ("t", 0, order("c", 0, 4)),
        ]
    ]
    feed(
        rig, [*segments, [("t", 2, order("d", 60_001, 8))]], command(rig, "order-sums")
    ).finish()
    assert collect_multiset(
        rig.append_table("sums", "money_sum bigint").read()
    ) == multiset((1,), (10,))
    assert collect_multiset(
        rig.append_table("too_late", "order_id string").read()
    ) == multiset(("c",))


def test_first_arrival_of_duplicate_order_sets_deadline_regardless_of_offset(
    rig, empty_tables
):
    segments = [
        [("t", 0, order(None, 0)), ("t", 0, order("a", 0)), ("t", 1, order("a", 7))],
        [("t", 2, order("b", 9))],
    ]
    feed(
        rig,
        segments,
        command(
            rig, "auto-review", "--reviews", f"{empty_tables}/order_reviews.parquet"
        ),
    ).finish()
    decisions_df = rig.append_table(
        "decisions", "order_id string, deadline timestamp"
    ).read()
    assert collect_multiset(
        decisions_df.select("order_id", unix_millis("deadline"))
    ) == multiset(("a", 5_000), ("b", 5_009))
    assert collect_multiset(rig.rejects().read().select("reason")) == multiset(
        ("no_order_id",)
    )


def test_click_trend_aggregates_across_topic_batches(rig):
    segments = [
        [("t", 0, make_click_payload("u", "A", 0))] * 3,
        [("t", 1, make_click_payload("u", "A", 1))],
    ]
    feed(rig, segments, command(rig, "click-trend")).finish()
    assert collect_multiset(
        rig.append_table("series", "yclick bigint").read()
    ) == multiset(*[(4,)] * 6)


def test_order_update_deletes_emptied_group(spark, rig):
    segments = [
        [("t", 0, order("a", 0, 5, product="tea"))],
        [("t", 1, order("a", 0, None, product="kites"))],
    ]
    feed(rig, segments, command(rig, "product-revenue"))
    report_df = revenue.revenue_table(spark, rig.path("revenue")).read()
    assert collect_multiset(report_df.drop("hour_start")) == multiset(
        ("kites", 1, None)
    )


def test_review_is_written_once_after_both_join_sides_arrive(rig):
    def make_review_message(review_id, order_id, review_time):
        return (
            "reviews",
            0,
            json.dumps(
                {
                    "review_id": review_id,
                    "order_id": order_id,
                    "review_time": review_time,
                }
            ),
        )

    segments = [
        [
            make_review_message(1, "a", 5_000),
            make_review_message(2, "never", 0),
            make_review_message(3, None, 0),
            ("t", 0, order("b", 0, seq=1)),
        ],
        [
            make_review_message(1, "a", 5_000),
            make_review_message(4, "b", 5_001),
            ("t", 1, order("a", 0, seq=2)),
        ],
        [
            make_review_message(4, "b", 5_001),
            make_review_message(5, "a", -1),
            ("t", 0, order("a", -9, seq=3)),
        ],
    ]
    job = feed(
        rig,
        segments,
        command(
            rig, "review-matching", "--reviews", f"topics:{rig.path('topics')}#reviews"
        ),
    )
    matches = rig.append_table("matches", "review_id bigint, verdict string")
    expected_before_finish = multiset(
        (1, "in_time"), (3, "invalid"), (4, "after_deadline"), (5, "early")
    )
    assert collect_multiset(matches.read()) == expected_before_finish
    job.finish()
    assert collect_multiset(matches.read()) == expected_before_finish + multiset(
        (2, "orphan")
    )
