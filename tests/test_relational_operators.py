from __future__ import annotations

import random

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from rillmark.jobs.words.totals import word_count
from rillmark.operators.components import connected_components
from rillmark.operators.joins import (
    anti_join,
    join_first_event_within,
    lookup_with_defaults,
    null_safe_semi_join,
)
from rillmark.operators.partitioning import (
    repartition_round_robin,
    partition_sizes,
    repartition_by_rule,
)
from rillmark.session import using_settings
from rillmark.streaming.runs import start_stream
from tests.small_tables import arrow_table
from tests.streams import multiset, collect_multiset


def table(spark, schema, rows):
    return spark.createDataFrame(arrow_table(schema, rows))


@pytest.fixture(params=["10MB", "-1"], ids=["broadcast", "salted"])
def either_join(request, spark):
    with using_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": request.param}):
        yield


def test_lookup_applies_defaults_only_to_unmatched_rows(spark, either_join):
    scores_df = table(
        spark, "id bigint", [(1,)] * 50 + [(2,), (3,), (None,)]
    ).repartition(3)
    names_df = table(
        spark, "id int, name string", [(1, "Ada"), (2, None), (4, "unused")]
    )
    expected = multiset(*[(1, "Ada")] * 50, (2, None), (3, "?"), (None, "?"))
    assert (
        collect_multiset(lookup_with_defaults(scores_df, names_df, "id", {"name": "?"}))
        == expected
    )


def test_streaming_anti_join_drops_only_matching_keys(spark, rig, either_join):
    schema = "seq bigint, uid string"
    blocklist_df = table(spark, "uid string", [("bad",), ("bad",), (None,)])
    rows = list(enumerate(["bad", "good", None] * 10))
    output_table = rig.append_table("kept", schema)
    rig.feed(
        schema,
        [rows],
        lambda stream_df: start_stream(
            anti_join(stream_df, blocklist_df, "uid"), output_table.write, rig.run
        ),
    )
    assert collect_multiset(output_table.read()) == multiset(
        *[row for row in rows if row[1] != "bad"]
    )


def test_null_safe_semi_join_matches_null_keys(spark):
    state_df = table(spark, "key string, n int", [("a", 1), ("b", 2), (None, 3)])
    batch_df = table(spark, "key string", [("a",), ("a",), (None,)])
    assert collect_multiset(
        null_safe_semi_join(state_df, batch_df, ["key"])
    ) == multiset(("a", 1), (None, 3))


@given(
    starts=st.lists(st.integers(-12, 12), min_size=4, max_size=4),
    events=st.lists(
        st.tuples(st.none() | st.integers(0, 4), st.none() | st.integers(-15, 20)),
        min_size=15,
    ),
    within=st.integers(0, 7),
)
def test_join_matches_first_event_within_interval(spark, starts, events, within):
    indexed_events = [(key, time, index) for index, (key, time) in enumerate(events)]
    joined_df = join_first_event_within(
        table(spark, "key int, start bigint", list(enumerate(starts))),
        table(spark, "key int, time bigint, number int", indexed_events * 2),
        "key",
        start="start",
        event_time="time",
        tie_break="number",
        within_ms=within,
    )
    for key, start, event in joined_df.select("key", "start", "first_event").collect():
        interval = range(start, start + within + 1)
        candidates = [
            (time, index)
            for event_key, time, index in indexed_events
            if event_key == key and time in interval
        ]
        assert event == min(candidates, default=None)
    assert joined_df.count() == len(starts)


CHAIN = random.Random(0).sample(range(200), 200)


@given(edges=st.lists(st.tuples(st.integers(0, 25), st.integers(0, 25)), max_size=25))
@example(edges=list(zip(CHAIN, CHAIN[1:])))
def test_connected_components_on_random_graphs_and_long_chain(spark, edges):
    components = {node: {node} for edge in edges for node in edge}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert collect_multiset(
        connected_components(table(spark, "a int, b int", edges))
    ) == multiset(*expected)


def test_repartition_by_rule_assigns_rows_to_target_partitions(spark):
    repartitioned_df = repartition_by_rule(
        spark.range(10), 3, when(col("id") < 3, 2).otherwise(0)
    )
    assert dict(partition_sizes(repartitioned_df, 3).collect()) == {0: 7, 1: 0, 2: 3}


def test_round_robin_repartition_balances_skewed_input(spark):
    skewed_df = spark.range(0, 1001, numPartitions=3).where("id > 100")
    assert [
        row.row_count
        for row in partition_sizes(repartition_round_robin(skewed_df, 3), 3).collect()
    ] == [pytest.approx(300, abs=3)] * 3


def test_word_counts_are_sorted_by_descending_frequency(spark, odd_tables):
    frequencies = [row.frequency for row in word_count(spark, odd_tables).collect()]
    assert frequencies == sorted(frequencies, reverse=True)
