from __future__ import annotations

import math
from itertools import zip_longest

import numpy as np
import pytest

from rillmark.llm.queries import nearest_embeddings
from rillmark.llm.tables import read_table
from rillmark.llm.top_k import plan_waves, summarize, top_k
from rillmark.plans.inspection import summarize_plan
from tests.llm.corpora import create_df, with_conflicting_columns

pytestmark = pytest.mark.side_by_side

WHOLE = "vec_id bigint, embedding array<bigint>"
REAL = "vec_id bigint, embedding array<double>"


def brute_force_top_k(queries, candidates, k, metric="inner_product"):
    def score(a, b):
        pairs = zip_longest(a, b, fillvalue=0)
        return sum(
            x * y if metric == "inner_product" else (x - y) ** 2 for x, y in pairs
        )

    sign = -1 if metric == "inner_product" else 1
    neighbors = []
    for query_id, query in queries:
        scored = sorted(
            (sign * score(query, vector), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        neighbors += [
            (query_id, rank, vec_id, sign * value)
            for rank, (value, vec_id) in enumerate(scored[:k], 1)
        ]
    return sorted(neighbors)


def results(df):
    return sorted(map(tuple, df.collect()))


def test_finer_summaries_tighten_distance_lower_bound():
    a, b = np.random.default_rng(0).normal(size=(2, 500, 64))
    bounds = [
        np.square(summarize(a, n) - summarize(b, n)).sum(axis=1)
        for n in (1, 2, 8, 32, 64)
    ]
    assert (np.diff(bounds, axis=0) > -1e-9).all() and np.allclose(
        bounds[-1], np.square(a - b).sum(axis=1)
    )


@pytest.mark.parametrize("metric", ["inner_product", "squared_distance"])
@pytest.mark.parametrize(("schema", "step"), [(WHOLE, 1), (REAL, 0.25)])
def test_multi_tile_search_with_ties_matches_brute_force(spark, metric, schema, step):
    rows = list(
        enumerate((np.random.default_rng(1).integers(-2, 3, (400, 11)) * step).tolist())
    )
    rows += [(400 + i, rows[0][1]) for i in range(200)]
    vectors_df = create_df(spark, rows, schema)
    neighbors_df = top_k(
        vectors_df.where("vec_id % 4 = 0"),
        vectors_df,
        7,
        metric,
        exclude_self=True,
        block_values=1500,
    )
    assert results(neighbors_df) == brute_force_top_k(rows[::4], rows, 7, metric)


@pytest.mark.parametrize(
    ("query_blocks", "candidate_blocks"),
    [(1, 1), (3, 40), (375, 7500), (9000, 1), (800, 800)],
)
def test_waves_cover_all_queries_with_linearly_bounded_size(
    query_blocks, candidate_blocks
):
    waves = plan_waves(query_blocks, candidate_blocks, tasks=100)
    tile_counts = [len(wave) * candidate_blocks for wave in waves]
    assert [block for wave in waves for block in wave] == list(range(query_blocks))
    assert (
        max(tile_counts) <= 2 * max(query_blocks + candidate_blocks, 100)
        and min(tile_counts[:-1], default=100) >= 100
    )


def test_multi_wave_search_matches_brute_force(spark):
    rows = list(enumerate(np.random.default_rng(2).integers(-9, 10, (200, 9)).tolist()))
    vectors_df = create_df(spark, rows, WHOLE)
    neighbors_df = top_k(vectors_df, vectors_df, 5, exclude_self=True, block_values=220)
    assert any("/neighbours-" in path for path in neighbors_df.inputFiles())
    assert results(neighbors_df) == brute_force_top_k(rows, rows, 5)


def test_sample_embedding_neighbors_match_brute_force(spark, sample_tables):
    embeddings = read_table(spark, sample_tables, "embeddings").collect()
    rows = [
        (vec_id, [math.floor(64 * x) for x in vector]) for vec_id, vector in embeddings
    ]
    neighbors_df = nearest_embeddings(spark, sample_tables)
    plan = summarize_plan(neighbors_df)
    assert (plan.pairwise_joins, plan.broadcasts, plan.single_partition_shuffles) == (
        0,
        0,
        0,
    )
    assert results(neighbors_df) == brute_force_top_k(
        [row for row in rows if row[0] % 20 == 0], rows, 20
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    valid_rows = [(1, [1.0, 2.0]), (2, [3.0]), (3, []), (4, [0.0, -1.0, 5.0])]
    invalid_rows = [
        (None, [1.0]),
        (5, None),
        (6, [None, 1.0]),
        (7, [math.nan]),
        (8, [-math.inf]),
    ]
    vectors_df = with_conflicting_columns(
        create_df(spark, valid_rows + valid_rows[:1] + invalid_rows, REAL)
    )
    assert results(
        top_k(vectors_df, vectors_df, 20, exclude_self=True)
    ) == brute_force_top_k(valid_rows, valid_rows + valid_rows[:1], 20)
    empty_df = create_df(spark, [], REAL)
    assert (
        top_k(vectors_df, empty_df, 3).collect()
        == top_k(empty_df, vectors_df, 3).collect()
        == []
    )


def test_integer_scores_are_exact_and_saturate_on_overflow(spark):
    vectors_df = create_df(
        spark, [(1, [2**31 + 1]), (2, [2**31 - 1]), (3, [-(2**40)])], WHOLE
    )
    neighbors_df = top_k(vectors_df.where("vec_id = 1"), vectors_df, 3)
    assert results(neighbors_df) == [
        (1, 1, 1, (2**31 + 1) ** 2),
        (1, 2, 2, 2**62 - 1),
        (1, 3, 3, 1 - 2**63),
    ]
