from __future__ import annotations

import pytest

from rillmark.jobs.words import changes
from rillmark.session import run_in_parallel

LINE_SCHEMA = "seq bigint, raw_line string"


def test_job_leaves_session_state_unchanged(spark, rig):
    original_conf = spark.conf.getAll
    counts_table = rig.append_table("counts", "seq bigint")
    rig.feed(
        LINE_SCHEMA,
        [[(1, "a")]],
        lambda lines: changes.start_running_counts(lines, counts_table, rig.run),
    )
    assert spark.conf.getAll == original_conf and not spark.streams.active
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_run_in_parallel_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]
