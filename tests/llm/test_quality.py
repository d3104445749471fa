from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from rillmark.llm import quality
from rillmark.llm.queries import document_quality
from rillmark.plans.inspection import summarize_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)

pytestmark = pytest.mark.side_by_side

CLEAN_TEXT = generate_text(80, seed=2)
# Clean and deliberately degraded texts, mapped to the standard policy rules they fail.
QUALITY_CASES = {
    CLEAN_TEXT: [],
    generate_text(20, seed=3): [],
    "far too short": ["too_few_words"],
    f"{CLEAN_TEXT} {CLEAN_TEXT}": ["repeated_passages"],
    CLEAN_TEXT.replace(" ", "# "): ["many_symbols"],
    CLEAN_TEXT.upper(): ["mostly_capitals"],
    CLEAN_TEXT.upper().replace(" ", "| "): ["many_symbols", "mostly_capitals"],
    " ".join(f"{word} {word}" for word in CLEAN_TEXT.split()): ["stuttering"],
    " ".join(map(str, range(100, 180))): ["few_letters"],
}


def reference_counts(text: str | None) -> tuple[int, ...]:
    words = re.findall(quality.WORD_PATTERN, text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(quality.WORD_PATTERN, line)
    ]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    num_symbols = len(re.findall(quality.SYMBOL_PATTERN, text or ""))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_quality_metrics_match_reference_counts(spark):
    rng = random.Random(0)
    fragments = ["a ", "b ", "a\n", "# ", "\n", "😀\r\n", "a a a "]
    texts = (
        EDGE_CASE_TEXTS
        + ["".join(rng.choices(fragments, k=size)) for size in range(120)]
        + ["a " * 30_000]
    )
    metrics = collect_sorted_by_id(
        quality.compute_quality_metrics(documents(spark, texts))
    )
    assert [tuple(row[1:6]) for row in metrics] == list(map(reference_counts, texts))


def test_policies_and_ablations_use_only_precomputed_metrics(spark):
    metrics_df = (
        quality.compute_quality_metrics(documents(spark, list(QUALITY_CASES)))
        .select("doc_id", "n_words", "failure_bits")
        .cache()
    )
    assert [
        row.failed_rules
        for row in collect_sorted_by_id(quality.apply_policy(metrics_df))
    ] == list(QUALITY_CASES.values())
    for row in quality.ablate_rules(metrics_df).collect():
        assert row.failed_docs == sum(
            row.rule in failed_rules for failed_rules in QUALITY_CASES.values()
        )
        recovered_word_counts = [
            len(text.split())
            for text, failed_rules in QUALITY_CASES.items()
            if failed_rules == [row.rule]
        ]
        assert (row.recovered_docs, row.recovered_words) == (
            len(recovered_word_counts),
            sum(recovered_word_counts),
        )
        if row.rule == "many_symbols":
            assert (row.always, row.sometimes) == (1 << 2, 1 << 2 | 1 << 7)
    changes = quality.compare_policies(
        metrics_df, quality.STANDARD_POLICY, quality.STRICT_POLICY
    ).collect()
    assert {row[:2]: row.docs for row in changes} == {
        (True, True): 1,
        (True, False): 1,
        (False, False): 7,
    }
    metrics_df.unpersist()


def test_quality_decisions_match_labels(spark, sample_tables):
    labels_df = spark.read.parquet(f"{sample_tables}/labels.parquet")
    labeled_rows = (
        document_quality(spark, sample_tables).join(labels_df, "doc_id").collect()
    )
    assert not any(row.kept and row.base_failed for row in labeled_rows)
    assert all(
        row.kept == bool(row.quality) for row in labeled_rows if not row.base_failed
    )


def test_filter_preserves_passing_edge_case_rows(spark):
    docs = with_conflicting_columns(
        documents(
            spark, [CLEAN_TEXT, CLEAN_TEXT, CLEAN_TEXT, None, ""], [1, 1, None, 2, 3]
        )
    )
    assert collect_sorted_by_id(quality.filter_by_policy(docs)) == collect_sorted_by_id(
        docs.where("length(text) > 0")
    )
    assert quality.filter_by_policy(documents(spark, [])).count() == 0
    assert (
        quality.ablate_rules(
            quality.compute_quality_metrics(documents(spark, []))
        ).count()
        == 0
    )


def test_filter_plan_has_no_python_udfs_or_shuffles(spark, sample_tables):
    plan = summarize_plan(
        quality.filter_by_policy(
            spark.read.parquet(f"{sample_tables}/documents.parquet")
        )
    )
    assert (plan.shuffles, plan.python_steps, len(plan.scanned_columns)) == (0, 0, 1)
