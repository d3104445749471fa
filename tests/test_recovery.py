"""Test that jobs produce exact results when they crash and restart in every micro-batch."""

from __future__ import annotations

import threading
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from rillmark.jobs.ads import counts
from rillmark.jobs.folders import ArchiveRun
from rillmark.jobs.orders import reviews
from rillmark.jobs.pages import events
from rillmark.jobs.traffic import windows
from rillmark.jobs.words import totals
from rillmark.sinks.topics import FolderTopic
from rillmark.sources.replay import Replay
from rillmark.sources.tables import read_table
from rillmark.sources.topics import read_topics
from rillmark.storage import SharedPath
from tests.small_tables import make_click_payload
from tests.streams import multiset, collect_multiset
from tests.test_window_queries import assert_matches_model

pytestmark = pytest.mark.side_by_side

MESSAGE_SCHEMA = "seq bigint, payload string"


@pytest.fixture(scope="module")
def crashing():
    """Yield a wrapper for a job's start function that fails each batch after one output, then restarts.

    Replays of stored tables get the same fault injection automatically.
    """
    create_once = SharedPath.create_once
    write_locks = {}

    def create_or_crash(path, write):
        for folder, write_lock in list(write_locks.items()):
            if path.path.startswith(folder):
                if write_lock.acquire(blocking=False):
                    create_once(path, write)
                raise RuntimeError("planned crash")
        return create_once(path, write)

    def inject_crash(job_folder, start):
        def crash_then_resume(*args):
            write_locks[job_folder.folder] = threading.Lock()
            with pytest.raises(StreamingQueryException, match="planned crash"):
                start(*args).wait()
            del write_locks[job_folder.folder]
            return start(*args)

        return crash_then_resume

    def replay_with_crashes(
        archive_run, table, columns, start, *args, order="seq", **_
    ):
        with Replay(archive_run.read(table), order, columns) as replay:
            for _ in replay.releases():
                job = inject_crash(archive_run, start)(
                    replay.stream, *args, archive_run.run
                )
                job.wait()
            job.finish()

    with (
        mock.patch.object(SharedPath, "create_once", create_or_crash),
        mock.patch.object(ArchiveRun, "replay", replay_with_crashes),
    ):
        yield inject_crash


def test_open_sliding_and_session_windows_recover_from_crash_in_every_batch(
    spark, odd_tables, crashing
):
    assert_matches_model(spark, odd_tables)


def test_tables_with_shared_source_are_consistent_after_recovery(rig, crashing):
    tables = {
        name: counts.count_table(rig.spark, rig.path(name), name)
        for name in counts.COUNT_TABLES
    }
    batches = [
        [(1, make_click_payload("u", "A", 0))],
        [
            (2, make_click_payload("u", "A", 1)),
            (3, make_click_payload(None, None, 20_000)),
        ],
    ]
    rig.feed(
        MESSAGE_SCHEMA,
        batches,
        crashing(
            rig,
            lambda stream_df: counts.start_shared_counts(stream_df, tables, rig.run),
        ),
    )
    assert all(
        collect_multiset(table.read().select("click_count")) == multiset((2,), (1,))
        for table in tables.values()
    )


def test_filtered_events_are_published_exactly_once_and_evenly_partitioned(
    spark, rig, crashing
):
    topic = FolderTopic(rig.path("topics"), "kept")
    rows = [
        (seq, '{"user_id":"1","status":"success","extra":0}') for seq in range(3000)
    ]
    start = crashing(
        rig,
        lambda stream_df: events.start_status_filter(
            stream_df, topic, rig.rejects(), rig.run
        ),
    )
    rig.feed(MESSAGE_SCHEMA, [rows[:1000], rows[1000:]], start)
    published_df = read_topics(spark, topic.root)
    assert collect_multiset(published_df.groupBy("payload").count()) == multiset(
        ('{"user_id":1,"status":"success"}', 3000)
    )
    assert dict(
        published_df.groupBy("partition_no").count().collect()
    ) == pytest.approx({0: 1000, 1: 1000, 2: 1000}, 0.1)
