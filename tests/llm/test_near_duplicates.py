from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from rillmark.llm import near_duplicates
from rillmark.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from rillmark.llm.prob_minhash import Shingles
from rillmark.llm.queries import duplicate_classes
from rillmark.llm.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)

pytestmark = pytest.mark.side_by_side


def shingle_counts(text: str) -> Counter:
    words = text.lower().encode().split()
    return Counter(b" ".join(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def reference_similarity(x: Counter, y: Counter) -> Fraction:
    """Compute the exact probability Jaccard similarity, grouping shingles by their pair of weights."""
    weight_pair_counts = Counter(
        (x[shingle], y[shingle]) for shingle in x.keys() | y.keys()
    ).items()
    return sum(
        count
        / sum(
            other_count * max(Fraction(c, a), Fraction(d, b))
            for (c, d), other_count in weight_pair_counts
        )
        for (a, b), count in weight_pair_counts
        if a and b
    )


def reference_cluster_labels(texts: list[str]) -> list[int]:
    counts, labels = list(map(shingle_counts, texts)), list(range(len(texts)))
    shingle_sets = list(map(set, counts))
    for a, b in combinations(range(len(texts)), 2):
        if labels[a] != labels[b] and (shared := shingle_sets[a] & shingle_sets[b]):
            if 2 * sum(counts[a][shingle] for shingle in shared) < counts[a].total():
                continue
            if reference_similarity(counts[a], counts[b]) >= Fraction(4, 5):
                low, high = sorted((labels[a], labels[b]))
                labels = [low if label == high else label for label in labels]
    return labels


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        del words[rng.randrange(len(words))]
    return " ".join(words)


def build_adversarial_corpus() -> list[str]:
    """Build edited copies above and below the threshold, a sliding-window chain, and texts sharing a passage."""
    rng = random.Random(5)
    base = generate_text(70, 10)
    passage = generate_text(60, 11)
    chain_words = generate_text(200, 12).split()
    texts = [apply_random_edits(base, rng.randint(2, 4), rng) for _ in range(90)]
    texts += [" ".join(chain_words[start : start + 80]) for start in range(0, 120, 6)]
    texts += [
        f"{passage} {generate_text(rng.randint(6, 30), 100 + seed)}"
        for seed in range(70)
    ]
    texts += [
        f"{passage} " * repeats + generate_text(5, repeats) for repeats in range(2, 6)
    ]
    rng.shuffle(texts)
    return texts


def test_exact_and_estimated_similarity_match_reference():
    rng = random.Random(1)
    texts = [
        " ".join(rng.choices("aaab", k=size)) for size in (0, 3, 6, 20, 60, 400)
    ] + [generate_text(300, 1), generate_text(200, 1)]
    shingles = Shingles.of(pa.array(texts), 5)
    signatures = shingles.signatures(4096)
    for a, b in combinations(range(len(texts)), 2):
        expected = float(
            reference_similarity(shingle_counts(texts[a]), shingle_counts(texts[b]))
        )
        assert shingles.similarity(a, b) == pytest.approx(expected)
        assert np.mean(signatures[a] == signatures[b]) == pytest.approx(
            expected, abs=0.03
        )


def test_signatures_are_independent_of_batch_contents():
    texts = [generate_text(size, size) for size in (0, 1, 7, 90, 20_000)]
    batch_signatures = Shingles.of(pa.array(texts * 30), 5).signatures(160)
    for text, signature in zip(texts, batch_signatures):
        assert (Shingles.of(pa.array([text]), 5).signatures(160) == signature).all()


@pytest.mark.parametrize("block_bytes", [1 << 20, 6000])
def test_clusters_match_brute_force(spark, block_bytes):
    texts = build_adversarial_corpus()
    expected = reference_cluster_labels(texts)
    rows = collect_sorted_by_id(
        find_near_duplicates(
            documents(spark, texts), SimilarityConfig(block_bytes=block_bytes)
        )
    )
    assert 10 < len(set(expected)) < len(texts) - 30
    assert [(row.class_id, row.class_size) for row in rows] == [
        (label, expected.count(label)) for label in expected
    ]


def test_sample_document_clusters_match_brute_force(spark, sample_tables):
    expected = reference_cluster_labels(
        [
            row.text
            for row in collect_sorted_by_id(
                read_table(spark, sample_tables, "documents")
            )
        ]
    )
    assert [
        row.class_id
        for row in collect_sorted_by_id(duplicate_classes(spark, sample_tables))
    ] == expected


def test_texts_sharing_a_passage_are_clustered_without_tiling(spark, monkeypatch):
    suffix_lengths = [7 + i % 20 for i in range(2000)]
    texts = [
        generate_text(100, 1) + "".join(f" {doc_id}.{word}" for word in range(length))
        for doc_id, length in enumerate(suffix_lengths)
    ]
    tiled_counts = []
    link_in_tiles = near_duplicates._link_in_tiles

    def link_in_tiles_spy(members, *args):
        tiled_counts.append(members.count())
        return link_in_tiles(members, *args)

    monkeypatch.setattr(near_duplicates, "_link_in_tiles", link_in_tiles_spy)
    class_ids = [
        row.class_id
        for row in collect_sorted_by_id(find_near_duplicates(documents(spark, texts)))
    ]
    assert (
        class_ids
        == [
            0 if 96 / (96 + 7 + length) >= 0.8 else doc_id
            for doc_id, length in enumerate(suffix_lengths)
        ]
        and not tiled_counts
    )


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        generate_text(44, 7),
        generate_text(54, 7),
        generate_text(43, 8),
        generate_text(54, 8),
    ]
    assert [
        row.class_id
        for row in collect_sorted_by_id(find_near_duplicates(documents(spark, texts)))
    ] == [0, 0, 2, 3]


def edge_case_documents(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE ",
        EDGE_CASE_TEXTS[-1] + " more",
        "twice",
        "twice",
        "same id",
        "no id",
        "one",
    ]
    return with_conflicting_columns(
        documents(spark, texts, [*range(12), 12, 12, 12, None, None])
    )


def test_clusters_edge_case_rows(spark):
    rows = collect_sorted_by_id(find_near_duplicates(edge_case_documents(spark)))
    assert [row.class_id for row in rows[:15]] == [
        0,
        0,
        0,
        3,
        4,
        5,
        6,
        7,
        8,
        9,
        3,
        9,
        12,
        12,
        12,
    ]
    assert {row[1:] for row in rows[15:]} == {(None, 1), (3, 3)}


def test_deduplication_keeps_one_row_per_cluster(spark):
    docs = edge_case_documents(spark)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [row.doc_id for row in collect_sorted_by_id(deduplicated_df)] == [
        0,
        3,
        4,
        5,
        6,
        7,
        8,
        9,
        12,
        12,
        None,
    ]


def test_handles_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
    assert drop_near_duplicates(documents(spark, [])).collect() == []
