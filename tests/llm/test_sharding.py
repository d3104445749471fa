from __future__ import annotations

import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from rillmark.llm.queries import shard_manifest
from rillmark.llm.sharding import (
    assign_shards,
    plan_resharding,
    shard_for_key,
    write_shards,
)
from rillmark.llm.tables import read_table
from rillmark.session import using_settings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    with_conflicting_columns,
)

pytestmark = pytest.mark.side_by_side


def keys(spark, count=20_000):
    return spark.range(count).toDF("doc_id")


def assert_contiguous_slots(rows):
    shard_sizes = Counter(row.shard for row in rows)
    expected = [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected


def test_shard_sizes_are_proportional_to_weights(spark):
    counts = dict(
        keys(spark)
        .groupBy(shard_for_key("doc_id", {0: 1, 5: 3, 9: 4}))
        .count()
        .collect()
    )
    assert counts == pytest.approx({0: 2500, 5: 7500, 9: 10_000}, rel=0.05)


def test_resharding_moves_records_only_to_or_from_changed_shard(spark):
    moved_rows = plan_resharding(keys(spark), 24, 25).collect()
    assert {row.to_shard for row in moved_rows} == {24} and len(
        moved_rows
    ) == pytest.approx(800, rel=0.15)
    assert {
        row.from_shard
        for row in plan_resharding(keys(spark), 3, {0: 1, 2: 1}).collect()
    } == {1}
    assert {
        row.to_shard
        for row in plan_resharding(keys(spark), 3, {0: 2, 1: 1, 2: 1}).collect()
    } == {0}


def test_assignments_are_independent_of_partitioning_and_key_width(spark):
    int_keys_df = keys(spark, 500).select(col("doc_id").cast("int")).repartition(7)
    assert collect_sorted_by_id(
        assign_shards(int_keys_df, 4, range_bits=2)
    ) == collect_sorted_by_id(assign_shards(keys(spark, 500), 4))


def test_slot_assignment_distributes_skewed_key_across_tasks(spark):
    skewed_df = keys(spark, 9000).withColumn(
        "site", when(col("doc_id") % 3 == 0, -1).otherwise(col("doc_id"))
    )
    with using_settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"},
    ):
        assignments = (
            assign_shards(skewed_df, 4, key="site")
            .withColumn("task", spark_partition_id())
            .collect()
        )
    assert len({row.shard for row in assignments if row.site == -1}) == 1
    assert max(Counter(row.task for row in assignments).values()) < 9000 / 8
    assert_contiguous_slots(assignments)


def test_manifest_covers_all_documents(spark, sample_tables):
    manifest = collect_sorted_by_id(shard_manifest(spark, sample_tables))
    texts = [
        row.text.encode()
        for row in collect_sorted_by_id(read_table(spark, sample_tables, "documents"))
    ]
    assert [(row.size, row.text_crc32) for row in manifest] == [
        (len(text) + 8, zlib.crc32(text)) for text in texts
    ]
    assert {row.shard for row in manifest} == set(range(24))
    assert all(row.grown_shard in (row.shard, 24) for row in manifest)
    assert_contiguous_slots(manifest)


def test_assigns_and_writes_shards_for_edge_case_rows(spark, tmp_path):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS * 2, [None, 1, 2, 3, None] * 4)
    )
    rows = assign_shards(docs, 3).collect()
    assert len(rows) == 20 and len({(row.doc_id, row.shard) for row in rows}) == 4
    assert_contiguous_slots(rows)
    write_shards(docs, 3, str(tmp_path / "shards"))
    written_rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert Counter((row.doc_id, row.shard) for row in written_rows) == Counter(
        (row.doc_id, row.shard) for row in rows
    )
    assert assign_shards(documents(spark, []), 3).collect() == []
    with pytest.raises(ValueError, match="weight"):
        shard_for_key("doc_id", {0: 0})
