"""Tests for rows that stay in state for many micro-batches before their deadline expires."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq

from rillmark.streaming import timers
from tests.streams import collect_multiset

SCHEMA = "seq bigint, id string, at bigint"
TIMEOUT_MS = 45
# Ten rows per batch. The last two are a late event and a duplicate of id0 with the batch's start time.
BATCHES = [
    [
        (event_ms, f"id{event_ms}", event_ms)
        for event_ms in range(batch_start, batch_start + 8)
    ]
    + [
        (batch_start + 8, f"old{batch_start}", batch_start - 50),
        (batch_start + 9, "id0", batch_start),
    ]
    for batch_start in range(0, 100, 10)
]


def test_state_is_written_incrementally_and_expired_rows_are_emitted_once(
    rig, monkeypatch
):
    monkeypatch.setattr(timers, "COMPACT_EVERY", 3)
    expired_table = rig.append_table("released", "id string, due_ms bigint")
    deadlines = {}
    state_row_counts = []
    state_dir = rig.inbox.parent / "checkpoint" / "carried" / "deadlines"

    def start_job(stream_df):
        return timers.start_deadlines(
            stream_df, "id", "at", TIMEOUT_MS, expired_table, rig.run
        )

    for batch_id, batch in enumerate(BATCHES):
        job = rig.feed(SCHEMA, [batch], start_job)
        for _, id_, event_ms in batch:
            deadlines.setdefault(id_, event_ms + TIMEOUT_MS)
        clock_ms = max(deadlines.values()) - TIMEOUT_MS
        assert collect_multiset(expired_table.read()) == Counter(
            (id_, due_ms) for id_, due_ms in deadlines.items() if due_ms < clock_ms
        )
        state_row_counts += [
            len(pq.read_table(folder))
            for folder in state_dir.glob(f"batch={batch_id}*")
        ]
    job.finish()
    assert collect_multiset(expired_table.read()) == Counter(deadlines.items())
    # Compaction runs every third batch. The ninth compacts all 72 stored rows and keeps the 38 still pending.
    assert state_row_counts == [8, 8, 24, 8, 8, 24, 8, 8, 38, 8]
