"""Tests for streaming job output across micro-batches. ``Rig.feed`` stops and resumes the job for every batch."""

from __future__ import annotations

import json
import threading
import time
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_seconds

from rillmark.functions.times import DAY_MS, HOUR_MS
from rillmark.jobs.ads import blacklist, counts, trend
from rillmark.jobs.orders import late, reviews, windows
from rillmark.jobs.pages import visitors
from rillmark.jobs.sales import dashboard
from rillmark.jobs.traffic import windows as traffic
from rillmark.jobs.words import changes, totals
from rillmark.operators.measures import count
from rillmark.sinks.json_file import LatestJsonFileSink
from rillmark.sinks.routing import TransformSink
from rillmark.sinks.tables import SnapshotTable
from rillmark.sources.heartbeats import stream_heartbeats
from rillmark.sources.tables import SCHEMAS
from rillmark.streaming.event_windows import start_append_windows
from rillmark.streaming.runs import Run, start_stream
from rillmark.streaming.timers import start_timers
from rillmark.streaming.window_queries import start_window_query
from tests.small_tables import make_click_payload
from tests.streams import multiset, collect_multiset

pytestmark = pytest.mark.side_by_side

MESSAGE_SCHEMA = "seq bigint, payload string"
LINE_SCHEMA = "seq bigint, raw_line string"


def count_state_rows(rig):
    return rig.spark.read.format("statestore").load(rig.run.query_checkpoint).count()


def test_ban_excludes_all_subsequent_user_clicks_from_counts(rig):
    blacklist_table = blacklist.blacklist_table(rig.spark, rig.path("blacklist"))
    counts_table = rig.keyed_table(
        "counts", blacklist.COUNT_SCHEMA, blacklist.COUNT_KEY
    )
    clicks = (
        [("robot", "A")] * 60
        + [("human", "A")] * 60
        + [("robot", ad) for ad in "BAAC"]
        + [("robot", "B")]
    )
    rows = [
        (seq, make_click_payload(uid, ad, 0)) for seq, (uid, ad) in enumerate(clicks)
    ]
    batches = [rows[:30], rows[30:120], rows[120:124], rows[124:]]
    rig.feed(
        MESSAGE_SCHEMA,
        batches,
        lambda stream: blacklist.start_blacklist(
            stream, blacklist_table, counts_table, rig.rejects(), rig.run
        ),
    )
    assert collect_multiset(blacklist_table.read()) == multiset(
        ("robot", 121, "1970-01-01", "A")
    )
    assert collect_multiset(counts_table.read().drop("click_day")) == multiset(
        ("robot", "A", 61), ("robot", "B", 1), ("human", "A", 60)
    )


def test_blacklist_update_applies_without_restart(spark, rig):
    blacklist_table = rig.append_table("banned", "uid string")
    allowed_clicks = rig.append_table("allowed", "seq bigint")
    run = Run(rig.run.checkpoint, "50 milliseconds")
    with blacklist.start_blacklist_filter(
        rig.stream(MESSAGE_SCHEMA), blacklist_table.read, allowed_clicks, run
    ) as job:
        rig.deliver(MESSAGE_SCHEMA, [(1, make_click_payload("u", "A", 0))])
        job.catch_up()
        blacklist_table.amend(spark.createDataFrame([("u",)], "uid string"))
        rig.deliver(
            MESSAGE_SCHEMA,
            [
                (2, make_click_payload("u", "A", 0)),
                (3, make_click_payload(None, "A", 0)),
            ],
        )
        job.catch_up()
    assert collect_multiset(allowed_clicks.read()) == multiset((1,), (3,))


def test_chart_shows_closed_windows_and_ignores_stale_writes(rig):
    chart = LatestJsonFileSink(rig.spark, rig.path("chart.json"))
    clicks = [
        (seq, make_click_payload("u", "A", DAY_MS + ms))
        for seq, ms in enumerate([-5_000, 4_999, 15_000])
    ]
    rig.feed(
        MESSAGE_SCHEMA,
        [clicks[:2]],
        lambda stream: trend.start_chart_file(stream, chart, rig.rejects(), rig.run),
    )
    assert chart.read().isEmpty()
    rig.feed(
        MESSAGE_SCHEMA,
        [clicks[2:]],
        lambda stream: trend.start_chart_file(stream, chart, rig.rejects(), rig.run),
    )
    chart.write(
        rig.spark.createDataFrame([(DAY_MS, "[]")], "as_of bigint, document string"), 0
    )
    expected = [
        {"xtime": "00:00:00", "yclick": "1"},
        {"xtime": "00:00:10", "yclick": "1"},
    ]
    assert (
        json.loads(chart.file.read_text()) == expected
        and chart.as_of() == DAY_MS + 10_000
    )


def test_outranked_ad_is_removed_from_ranking(spark, rig):
    ranking = rig.keyed_table(
        "ranking", counts.RANKING_SCHEMA, [*counts.PROVINCE_KEY, "place"]
    )
    empty_blacklist_df = spark.createDataFrame([], "uid string")
    batches = [
        [(seq, make_click_payload("u", ad, 0)) for seq, ad in enumerate(ads)]
        for ads in ("AAABBCD", "DD")
    ]
    rig.feed(
        MESSAGE_SCHEMA,
        batches,
        lambda stream: counts.start_province_ranking(
            stream, empty_blacklist_df, ranking, rig.run
        ),
    )
    assert collect_multiset(ranking.read().drop(*counts.PROVINCE_KEY)) == multiset(
        (1, "A", 3, 9), (2, "D", 3, 9), (3, "B", 2, 9)
    )


def test_closed_day_is_written_once_and_evicted_from_state(rig):
    daily_counts = rig.append_table("days", "click_day string, click_count bigint")
    event_times = [0, DAY_MS + 4_999, 1, DAY_MS + 5_000, 2]
    batches = [
        [(seq, make_click_payload("u", "A", ms))] for seq, ms in enumerate(event_times)
    ]
    job = rig.feed(
        MESSAGE_SCHEMA,
        batches,
        lambda messages: counts.start_daily_ad_counts(messages, daily_counts, rig.run),
    )
    assert collect_multiset(daily_counts.read()) == multiset(("1970-01-01", 2))
    assert (
        SnapshotTable(rig.spark, rig.run.state_path("open_windows")).read().count() == 1
    )
    job.finish()
    assert collect_multiset(daily_counts.read()) == multiset(
        ("1970-01-01", 2), ("1970-01-02", 2)
    )


def test_window_is_emitted_only_on_close(rig):
    sums = rig.append_table("sums", "money_sum bigint")

    def feed_orders(*orders):
        return rig.feed(
            late.ORDER_SCHEMA,
            [orders],
            lambda stream: windows.start_window_sums(stream, sums, rig.run),
        )

    feed_orders((1, "a", 7, 1, 0), (2, "b", 7, 20, 7_999))
    assert sums.read().isEmpty()
    job = feed_orders((3, "c", 7, 2, 4_999), (4, "d", 7, 30, 8_000), (5, "e", 7, 4, 0))
    assert collect_multiset(sums.read()) == multiset((3,))
    job.finish()
    windows.start_window_sums(rig.stream(late.ORDER_SCHEMA), sums, rig.run).finish()
    assert collect_multiset(sums.read()) == multiset((3,), (50,))
    with pytest.raises(StreamingQueryException, match="has been finished"):
        feed_orders((6, "f", 7, 1, 9_000))


def test_null_event_times_are_excluded_and_do_not_mask_late_rows(rig):
    closed_windows = rig.append_table("closed", "orders bigint")
    measures = {"orders": count()}
    batches = [
        [
            (1, "a", 7, 0, None),
            (2, "b", 7, 0, 9_000),
            (3, "c", 7, 0, 0),
            (4, "d", 7, 0, 9_000),
        ]
    ]

    def start_job(orders):
        return start_append_windows(
            orders, [], measures, windows.ORDER_WINDOWS, closed_windows, rig.run
        )

    rig.feed(late.ORDER_SCHEMA, batches, start_job).finish()
    assert collect_multiset(closed_windows.read()) == multiset((2,))


def test_sql_query_runs_on_complete_windows(spark, rig):
    results = rig.append_table("results", "label string, values bigint")
    query = """
        WITH paid AS (SELECT * FROM live_orders WHERE money > 0)
        SELECT '{' || unix_seconds(window_start) || '}' AS label, count(DISTINCT money) AS values
        FROM paid GROUP BY window_start
    """

    def start_job(orders):
        orders.createOrReplaceTempView("live_orders")
        return start_window_query(
            spark, "live_orders", query, windows.ORDER_WINDOWS, results, rig.run
        )

    batches = [
        [(1, "a", 7, 1, 0), (2, "b", 7, 2, 0)],
        [(3, "c", 7, 2, 0), (4, "d", 7, 5, 8_000), (5, "e", 7, 3, 0)],
    ]
    rig.feed(late.ORDER_SCHEMA, batches, start_job).finish()
    assert collect_multiset(results.read()) == multiset(("{0}", 2), ("{5}", 1))


def test_late_orders_update_window_within_allowed_lateness_then_require_backfill(rig):
    table = rig.keyed_table("sums", late.BACKFILL_SUMS_SCHEMA, late.WINDOW_KEY)
    sums = TransformSink(lambda df: df.to(table.schema), table)
    late_orders = rig.append_table("late", late.ORDER_SCHEMA)

    def read_first_window():
        return collect_multiset(
            late.get_backfilled_windows(table)
            .where("unix_millis(window_start) = 0")
            .drop("window_start")
        )

    def feed_orders(*orders):
        rig.feed(
            late.ORDER_SCHEMA,
            [orders],
            lambda stream: late.start_sums_with_lateness(
                stream, sums, late_orders, rig.run
            ),
        )
        return read_first_window()

    assert feed_orders((1, "a", 7, 1, 0), (2, "b", 7, 0, 9_000)) == multiset(
        (7, 1, 1, 0)
    )
    assert feed_orders((3, "c", 7, 2, 2_000), (4, "d", 7, 0, 13_000)) == multiset(
        (7, 2, 3, 0)
    )
    assert feed_orders((5, "e", 7, 4, 3_000), (6, "f", None, None, 0)) == multiset(
        (7, 2, 3, 0)
    )
    for _ in range(2):
        late.backfill(table, late_orders.read())
        assert read_first_window() == multiset((7, 3, 7, 1), (None, 1, None, 1))


def test_order_waits_for_reviews_until_deadline(spark, rig):
    reviews_table = rig.append_table("reviews", SCHEMAS["order_reviews"])
    decisions = rig.append_table("decisions", "order_id string, outcome string")
    rejects = rig.rejects()

    def start_job(orders):
        return reviews.start_auto_review(
            orders, reviews_table.read, decisions, rejects, rig.run
        )

    rig.feed(
        late.ORDER_SCHEMA,
        [[(1, "a", 7, 0, None), (2, "a", 7, 0, 0), (3, "b", 7, 0, 5_000)]],
        start_job,
    )
    assert decisions.read().isEmpty()
    reviews_table.amend(
        spark.createDataFrame([(1, "a", 2, 5_000)], reviews_table.schema)
    )
    job = rig.feed(
        late.ORDER_SCHEMA,
        [[(4, "c", 7, 0, 5_001), (5, "a", 7, 0, -9_000), (6, None, 7, 0, 0)]],
        start_job,
    )
    assert collect_multiset(decisions.read()) == multiset(("a", "reviewed"))
    job.finish()
    assert collect_multiset(decisions.read()) == multiset(
        ("a", "reviewed"), ("b", "auto"), ("c", "auto")
    )
    assert collect_multiset(rejects.read().drop("payload")) == multiset(
        (1, "no_event_time"), (6, "no_order_id")
    )


def test_deadlines_expire_by_wall_clock_when_source_is_idle(rig):
    reviews_table = rig.append_table("reviews", SCHEMAS["order_reviews"])
    decisions = rig.append_table("decisions", "order_id string")
    now_ms = int(time.time() * 1000)
    rig.deliver(late.ORDER_SCHEMA, [(1, "a", 7, 0, now_ms)])
    run = Run(rig.run.checkpoint, "200 milliseconds", clock_lag_ms=0)
    with reviews.start_auto_review(
        rig.stream(late.ORDER_SCHEMA), reviews_table.read, decisions, rig.rejects(), run
    ) as job:
        while decisions.read().isEmpty() and time.time() * 1000 < now_ms + 90_000:
            job.queries[0].awaitTermination(0.3)
    assert (
        collect_multiset(decisions.read()) == multiset(("a",))
        and time.time() * 1000 > now_ms + reviews.REVIEW_TIMEOUT_MS
    )


def test_timer_does_not_fire_for_other_orders_of_same_user(rig):
    fired_timers = rig.append_table("released", "order_id string, fired_seq bigint")
    pending_timers = SnapshotTable(rig.spark, rig.path("waiting"))

    def start_job(orders):
        return start_timers(
            orders,
            "order_id",
            "event_time",
            5_000,
            fired_timers,
            pending_timers,
            rig.run,
        )

    rig.feed(
        late.ORDER_SCHEMA,
        [[(1, "a", 7, 0, 0), (2, "b", 7, 0, 4_000)], [(3, "a", 7, 0, 5_000)]],
        start_job,
    )
    assert collect_multiset(fired_timers.read()) == multiset(("a", 3))
    assert collect_multiset(
        pending_timers.read().select("order_id", "due_ms")
    ) == multiset(("b", 9_000))


def test_idle_category_stays_on_dashboard_until_midnight(rig):
    snapshots = rig.keyed_table(
        "snapshots", dashboard.DASHBOARD_SCHEMA, ["tick", "place"]
    )
    midnight = 16 * HOUR_MS * 1000
    sales = [
        (midnight - 2_000_000, "tea", 5.0),
        (midnight - 2, "kites", 1.0),
        (midnight - 1, "kites", 1.0),
    ]
    batches = [
        [(seq, *sale)] for seq, sale in enumerate([*sales, (midnight, "kites", 3.0)])
    ]
    rig.feed(
        SCHEMAS["category_sales"],
        batches,
        lambda stream: dashboard.start_dashboard(stream, snapshots, rig.run),
    )
    actual_df = snapshots.read().withColumn(
        "tick", unix_seconds("tick") - midnight // 10**6
    )
    expected = [
        (-2, 1, "tea", 5, 5),
        (-1, 1, "tea", 5, 7),
        (-1, 2, "kites", 2, 7),
        (0, 1, "kites", 3, 3),
    ]
    assert collect_multiset(actual_df) == multiset(
        *[(*row[:3], *map(Decimal, row[3:])) for row in expected]
    )


def test_late_event_from_previous_day_updates_first_visit(rig):
    snapshots = rig.keyed_table("snapshots", visitors.SITE_SCHEMA, ["tick"])
    visits = [
        [(2, 1), (2, 2), (2, 3)],
        [(3, 1), (3, None)],
        [(86_401, 1)],
        [(1, 2), (3, 4)],
    ]
    batches = [
        [(0, second * 10**6, json.dumps({"user_id": user})) for second, user in batch]
        for batch in visits
    ]
    schema = SCHEMAS["page_event_messages"]
    rig.feed(
        schema,
        batches,
        lambda messages: visitors.start_site_dashboard(messages, snapshots, rig.run),
    )
    actual_df = snapshots.read().withColumn("tick", unix_seconds("tick"))
    assert collect_multiset(actual_df) == multiset(
        (1, 1, 1), (2, 4, 3), (3, 7, 4), (86_401, 1, 1)
    )


def test_page_sketches_count_late_events_from_any_earlier_day(rig):
    metrics = rig.keyed_table(
        "figures", "view_day string, page_views bigint, visitors bigint", ["view_day"]
    )
    batches = [[(0, day * DAY_MS * 1000, '{"user_id":1}')] for day in (1, 2, 1, 3, 1)]
    schema = SCHEMAS["page_event_messages"]
    rig.feed(
        schema,
        batches,
        lambda messages: visitors.start_page_visitors(messages, metrics, rig.run),
    )
    assert collect_multiset(metrics.read()) == multiset(
        ("1970-01-02", 3, 1), ("1970-01-03", 1, 1), ("1970-01-04", 1, 1)
    )
    assert count_state_rows(rig) == 3


def test_session_continues_across_batches_at_exact_gap_duration(rig):
    sessions = rig.append_table(
        "sessions", "sensor_id string, readings bigint, vehicles bigint"
    )
    rejects = rig.rejects()
    lines = [(1, "s,1"), (11, "t,9"), (11, "s,2"), (12, "junk"), (30, "t,5")]
    batches = [
        [(seq, second * 10**6, line)] for seq, (second, line) in enumerate(lines)
    ]

    def start_job(stream):
        window_spec = traffic.ARRIVAL_WINDOWS["session"]
        late_readings = rig.append_table("left_behind", "seq bigint")
        return traffic.start_arrival_windows(
            stream, window_spec, sessions, rejects, late_readings, rig.run
        )

    job = rig.feed(SCHEMAS["traffic_lines"], batches, start_job)
    assert collect_multiset(sessions.read()) == multiset(("s", 2, 3), ("t", 1, 9))
    job.finish()
    assert collect_multiset(sessions.read()) == multiset(
        ("s", 2, 3), ("t", 1, 9), ("t", 1, 5)
    )
    assert collect_multiset(rejects.read()) == multiset((3, "bad_count", "junk"))


@pytest.mark.parametrize(
    ("kind", "windows_per_reading"), [("tumbling", 1), ("sliding", 2), ("session", 1)]
)
def test_every_reading_is_counted_or_routed_to_late_sink(
    rig, kind, windows_per_reading
):
    closed_windows = rig.append_table("closed", "vehicles bigint")
    late_readings = rig.append_table("left_behind", "vehicles int")
    arrivals = [[(-99, 1)], [(60, 2)], [(56, 4), (3, 8)]]
    batches = [
        [(0, second * 10**6, f"s,{vehicles}") for second, vehicles in batch]
        for batch in arrivals
    ]
    job_args = (
        traffic.ARRIVAL_WINDOWS[kind],
        closed_windows,
        rig.rejects(),
        late_readings,
        rig.run,
    )
    rig.feed(
        SCHEMAS["traffic_lines"],
        batches,
        lambda lines: traffic.start_arrival_windows(lines, *job_args),
    ).finish()
    assert (
        closed_windows.read().agg(F.sum("vehicles")).first()[0]
        == 7 * windows_per_reading
    )
    assert collect_multiset(late_readings.read()) == multiset((8,))


def test_changelog_retracts_old_frequency_before_update(rig):
    changelog = rig.append_table(
        "log", "seq bigint, is_add boolean, word string, frequency bigint"
    )
    batches = [[(1, "Hello World")], [(2, "Hello")]]
    rig.feed(
        LINE_SCHEMA,
        batches,
        lambda lines: changes.start_frequency_changelog(lines, changelog, rig.run),
    )
    expected = (
        (1, True, "Hello", 1),
        (1, True, "World", 1),
        (2, False, "Hello", 1),
        (2, True, "Hello", 2),
    )
    assert collect_multiset(changelog.read()) == multiset(*expected)


def test_append_mode_rejects_updating_result(rig):
    changelog = rig.append_table("log", "word string")
    with pytest.raises(ValueError, match="updating result"):
        changes.start_frequency_changelog(
            rig.stream(LINE_SCHEMA), changelog, rig.run, encoding="append"
        )
    with pytest.raises(AnalysisException, match="(?i)append"):
        start_stream(
            totals.count_words(rig.stream(LINE_SCHEMA)),
            changelog.write,
            rig.run,
            mode="append",
        )


def test_running_counts_accumulate_across_many_small_batches(rig):
    counts_table = rig.append_table(
        "counts", "seq bigint, word string, frequency bigint"
    )
    with changes.start_running_counts(
        rig.stream(LINE_SCHEMA),
        counts_table,
        Run(rig.run.checkpoint, "10 milliseconds"),
    ) as job:
        for seq in range(1, 20):
            rig.deliver(
                LINE_SCHEMA, [(seq, "always rarely" if seq % 9 == 1 else "always")]
            )
            job.catch_up()
    expected = [(seq, "always", seq) for seq in range(1, 20)] + [
        (1, "rarely", 1),
        (10, "rarely", 2),
        (19, "rarely", 3),
    ]
    assert collect_multiset(counts_table.read()) == multiset(*expected)


def test_ordered_job_fails_on_out_of_order_input(rig):
    counts_table = rig.append_table("counts", "seq bigint")
    with pytest.raises(StreamingQueryException, match="out of order"):
        rig.feed(
            LINE_SCHEMA,
            [[(5, "a")], [(4, "a")]],
            lambda lines: changes.start_running_counts(lines, counts_table, rig.run),
        )
    assert collect_multiset(counts_table.read()) == multiset((5,))


def test_stop_waits_for_in_flight_batch(spark, rig):
    sink = rig.append_table("copy", LINE_SCHEMA)
    write_started = threading.Event()

    def write_slowly(batch_df, batch_id):
        write_started.set()
        time.sleep(0.5)
        sink.write(batch_df, batch_id)

    rig.deliver(LINE_SCHEMA, [(1, "a")])
    with start_stream(
        rig.stream(LINE_SCHEMA),
        write_slowly,
        Run(rig.run.checkpoint, "50 milliseconds"),
    ):
        assert write_started.wait(60)
    assert (
        collect_multiset(sink.read()) == multiset((1, "a"))
        and rig.run.next_batch_id(spark) == 1
    )


def test_busy_job_stops_cleanly_and_resumes_from_next_batch(spark, rig):
    batch_ids = []
    run = Run(rig.run.checkpoint, "0 seconds")
    for _ in range(15):
        with start_stream(
            stream_heartbeats(spark),
            lambda batch_df, batch_id: batch_ids.append(batch_id),
            run,
        ) as job:
            job.catch_up()
        assert job.queries[0].exception() is None
    assert batch_ids == list(range(run.next_batch_id(spark)))


def test_job_with_heartbeats_can_be_finished(rig):
    sums = rig.append_table("sums", "money_sum bigint")
    run = Run(rig.run.checkpoint, "1 second", clock_lag_ms=DAY_MS)
    rig.deliver(late.ORDER_SCHEMA, [(1, "a", 7, 5, int(time.time() * 1000))])
    windows.start_window_sums(rig.stream(late.ORDER_SCHEMA), sums, run).finish()
    assert collect_multiset(sums.read()) == multiset((5,))
