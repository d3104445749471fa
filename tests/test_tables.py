from __future__ import annotations

from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, input_file_name

from rillmark.jobs.folders import ArchiveRun
from rillmark.operators.measures import total
from rillmark.session import using_settings
from rillmark.sinks.tables import (
    LOOKUP_PAGE_ROWS,
    AppendTable,
    KeyedTable,
    PartialAggregateTable,
    SnapshotTable,
)
from rillmark.sources.replay import MIN_BATCHES_SETTING, TASK_BYTES_SETTING, batch_count
from rillmark.storage import SharedPath, materialize, work_root
from rillmark.streaming.queries import STREAM_DEFAULTS
from rillmark.streaming.runs import start_stream
from tests.small_tables import arrow_table
from tests.streams import multiset, collect_multiset

SCHEMA = "key string, value bigint"


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(arrow_table(SCHEMA, values))


def test_batch_append_is_idempotent(spark, tmp_path, rows):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    assert table.read().isEmpty() and table.before(0) is None
    for batch_id in (0, 1, 1):
        table.write(rows(("a", batch_id)), batch_id)
    assert (
        collect_multiset(table.read())
        == collect_multiset(spark.read.parquet(str(tmp_path)).drop("batch"))
        == multiset(("a", 0), ("a", 1))
    )
    assert collect_multiset(table.before(1)) == multiset(("a", 0))


def test_table_rejects_batch_id_reset(spark, tmp_path, rows):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    for batch_id in (0, 1):
        table.write(rows(("a", batch_id)), batch_id)
    with pytest.raises(RuntimeError, match="later batches"):
        table.write(rows(("b", 0)), 0)


def test_failed_write_commits_no_rows(spark, tmp_path, rows):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    failing_df = spark.range(4).selectExpr(
        "if(id = 3, raise_error('planned failure'), 'a') AS key", "id AS value"
    )
    with pytest.raises(Exception, match="planned failure"):
        table.write(failing_df, 0)
    assert table.read().isEmpty()
    table.write(rows(("b", 1)), 0)
    assert collect_multiset(table.read()) == multiset(("b", 1))


def test_upserts_keep_latest_row_across_compaction(spark, tmp_path, rows):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], compact_every=3)
    expected = {"old": 1, None: 1}
    table.seed(rows(*expected.items()))
    for batch_id in range(10):
        previous_state = dict(expected)
        updates = {[None, "a", "b"][batch_id % 3]: batch_id if batch_id % 4 else None}
        expected.update(updates)
        for _ in range(2):
            table.write(rows(*updates.items()), batch_id)
        assert collect_multiset(table.before(batch_id)) == multiset(
            *previous_state.items()
        )
    assert collect_multiset(table.read()) == multiset(*expected.items())


def test_compaction_skips_large_old_versions_and_deletes_superseded_versions(
    spark, tmp_path, rows
):
    table = AppendTable(spark, str(tmp_path), SCHEMA, compact_every=3)
    for batch_id in range(13):
        table.write(rows(("a", batch_id)), batch_id)
    assert collect_multiset(table.read()) == multiset(
        *[("a", batch_id) for batch_id in range(13)]
    )
    active_versions = {"batch=8.level2", "batch=11.level1", "batch=12"}
    assert {
        Path(file).parent.name for file in table.read().inputFiles()
    } == active_versions
    assert set(table.folder.children()) == active_versions | {"batch=9", "batch=10"}


def test_amendment_is_applied_between_batches(spark, tmp_path, rows):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.write(rows(("a", 0), ("b", 0)), 0)
    table.amend(rows(("a", 5), ("b", 5)))
    table.write(rows(("b", 1)), 1)
    assert collect_multiset(table.read()) == multiset(("a", 5), ("b", 1))


def test_partial_aggregates_merge_across_compaction_and_restarts(spark, tmp_path, rows):
    for batch_id in range(7):
        table = PartialAggregateTable(
            spark,
            str(tmp_path),
            ["key"],
            {"value": total(col("value"))},
            compact_every=3,
        )
        table.write(rows((None, 1), ("a", batch_id)), batch_id)
    assert collect_multiset(table.read()) == multiset((None, 7), ("a", 21))


def test_table_deletes_only_versions_from_current_run(spark, tmp_path, rows):
    SnapshotTable(spark, str(tmp_path)).write(rows(("earlier run", 0)), 0)
    table = SnapshotTable(spark, str(tmp_path))
    for batch_id in range(1, 5):
        table.write(rows(("a", batch_id)), batch_id)
    assert table.folder.children() == ["batch=0", "batch=3", "batch=4"]
    assert collect_multiset(table.read()) == multiset(("a", 4))


def test_write_text_overwrites_without_leaving_temp_files(spark, tmp_path):
    file = SharedPath(spark, str(tmp_path / "note.txt"))
    for text in ("first", "第二"):
        file.write_text(text)
    assert file.read_text() == "第二" and not list(tmp_path.glob("*draft*"))


def test_discard_rejects_unowned_path(spark, tmp_path):
    with pytest.raises(PermissionError):
        SharedPath(spark, str(tmp_path)).discard()
    assert tmp_path.exists()


def test_materialize_writes_to_shared_directory(spark, rows):
    materialized_df = materialize(rows(("a", 1)), "test")
    assert all(
        urlparse(file).path.startswith(urlparse(work_root(spark).path).path)
        for file in materialized_df.inputFiles()
    )
    assert collect_multiset(materialized_df) == multiset(("a", 1))


def test_work_root_requires_shared_directory_on_cluster():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        work_root(mock_spark)


@pytest.mark.parametrize(("stop_once", "expected_starts"), [(False, 1), (True, 2)])
def test_shuffled_table_is_replayed_in_order_from_few_files(
    spark, tmp_path, stop_once, expected_starts
):
    lines_df = spark.range(600).selectExpr(
        "id div 3 AS seq", "'' AS file_name", "'' AS raw_line"
    )
    lines_df.repartition(16).write.parquet(str(tmp_path / "text_lines.parquet"))
    batches, files, started_runs = [], set(), []

    def record_batch(batch_df, batch_id):
        batch_rows = batch_df.collect()
        batches.append(sorted(row.seq for row in batch_rows))
        files.update(Path(urlparse(row.file).path) for row in batch_rows)

    def start_job(stream, run):
        started_runs.append(run)
        return start_stream(
            stream.withColumn("file", input_file_name()), record_batch, run
        )

    with using_settings(spark, {MIN_BATCHES_SETTING: "10"}):
        ArchiveRun(spark, str(tmp_path), "test").replay(
            "text_lines", [], start_job, stop_once=stop_once
        )
    assert sum(batches, []) == sorted(list(range(200)) * 3) and all(
        len(batch) % 3 == 0 for batch in batches
    )
    assert (len(batches), len(files), len(started_runs)) == (10, 10, expected_starts)
    assert not any(file.exists() for file in files)


def test_batch_count_scales_with_input_size(spark):
    settings = {
        MIN_BATCHES_SETTING: "2",
        TASK_BYTES_SETTING: "100",
        "spark.sql.shuffle.partitions": "4",
    }
    with using_settings(spark, settings):
        assert [batch_count(spark, size) for size in (0, 800, 801, 40_000)] == [
            2,
            2,
            3,
            100,
        ]


def count_scanned_rows(df):
    """Execute the DataFrame and return the total number of rows output by its Parquet scans."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaves.apply(i)
        for i in range(leaves.size())
        if "parquet" in leaves.apply(i).nodeName()
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


@pytest.mark.parametrize("keys", [10_000, 1_000_000])
def test_small_batch_scan_is_bounded_regardless_of_state_size(spark, tmp_path, keys):
    table = PartialAggregateTable(
        spark, str(tmp_path), ["key"], {"value": total(col("value"))}
    )
    table.write(
        spark.range(keys, numPartitions=8).selectExpr(
            "string(id) AS key", "id AS value"
        ),
        0,
    )
    batch_df = spark.range(0, 10_000, 100).selectExpr(
        "string(id) AS key", "1L AS value"
    )
    with using_settings(
        spark, STREAM_DEFAULTS | {"spark.sql.adaptive.enabled": "false"}
    ):
        totals_df = table.totals_with(batch_df, 1)
        assert 100 <= count_scanned_rows(totals_df) <= 100 * LOOKUP_PAGE_ROWS
    assert dict(totals_df.collect()) == {
        str(key): key + 1 for key in range(0, 10_000, 100)
    }
