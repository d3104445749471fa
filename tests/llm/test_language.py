from __future__ import annotations

import math
from collections import Counter

import pytest
import regex

from rillmark.llm.language import (
    identify_languages,
    filter_by_language_confidence,
    train_language_model,
)
from rillmark.llm.queries import document_languages
from rillmark.llm.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_sorted_by_id,
    documents,
    create_df,
    generate_text,
    with_conflicting_columns,
)

pytestmark = pytest.mark.side_by_side

LABELLED_TEXTS = [
    (generate_text(60 + 5 * len(lang) + seed, seed, lang), lang)
    for seed, lang in enumerate([*SYLLABLES] * 3)
]


def labelled_df(spark):
    return create_df(
        spark,
        [*LABELLED_TEXTS, (None, "north"), ("1 2", "digits"), ("zzz", None)],
        "text string, lang string",
    )


def reference_prediction(text: str, max_entries: int) -> tuple[str, float]:
    def extract_features(word, n):
        padded = f" {word} " if n > 1 else word
        return [padded[i : i + n] for i in range(len(padded) - n + 1)] if n else [word]

    weights = {}
    for lang in SYLLABLES:
        words = [
            word
            for sample, label in LABELLED_TEXTS
            if label == lang
            for word in sample.split()
        ]
        for n in range(6):
            counts = Counter(
                feature for word in words for feature in extract_features(word, n)
            )
            for feature, count in counts.items():
                if (
                    weight := math.log(count / counts.total() / (12 / max_entries))
                ) > 0:
                    weights.setdefault((n, feature), Counter())[lang] = weight
    scores = dict.fromkeys(SYLLABLES, 0.0)
    for word in regex.findall(r"\p{L}+", text.lower()):
        for n in (0, 5, 4, 3, 2, 1):
            if matches := [
                weights[n, feature]
                for feature in extract_features(word, n)
                if (n, feature) in weights
            ]:
                for lang in scores:
                    scores[lang] += sum(weight[lang] for weight in matches) / len(
                        matches
                    )
                break
    best_lang = max(scores, key=scores.get)
    return best_lang, 1 / sum(
        math.exp(score - scores[best_lang]) for score in scores.values()
    )


def test_accuracy_on_held_out_documents(spark, sample_tables):
    labels_df = read_table(spark, sample_tables, "documents").select("doc_id", "lang")
    held_out = (
        document_languages(spark, sample_tables)
        .where("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert len(held_out) > 200 and sum(
        row.lang == row.lang_pred for row in held_out
    ) >= 0.98 * len(held_out)


@pytest.mark.parametrize("max_entries", [1999, 2_000_000])
def test_scores_match_reference_backoff_model(spark, max_entries):
    texts = [
        "Sk, la!",
        "wwwa wwwo",
        "vikvikvikvikvik lalalalaña",
        "e",
        generate_text(2, 90) + " " + generate_text(2, 91, "south"),
    ]
    model = train_language_model(labelled_df(spark), max_entries=max_entries)
    assert set(model.languages) == set(SYLLABLES) and len(model.features) <= max_entries
    for row in identify_languages(documents(spark, texts), model).collect():
        language, score = reference_prediction(row.text, max_entries)
        assert (row.lang_pred, row.score) == (language, pytest.approx(score, abs=1e-4))


def test_handles_edge_case_rows(spark):
    model = train_language_model(with_conflicting_columns(labelled_df(spark)))
    texts = [*EDGE_CASE_TEXTS, "汉字", "汉字"]
    docs_df = with_conflicting_columns(
        documents(spark, texts, [*range(len(EDGE_CASE_TEXTS)), None, None])
    )
    predictions = [
        (row.lang_pred, row.score)
        for row in collect_sorted_by_id(identify_languages(docs_df, model))
    ]
    assert [predictions[i] for i in (0, 1, 2, 4)] == [("und", 0)] * 4
    assert predictions[-3:] == [
        ("north", 1),
        (model.languages[0], 0.5),
        (model.languages[0], 0.5),
    ]
    filtered_df = filter_by_language_confidence(docs_df, model)
    assert filtered_df.columns == docs_df.columns and filtered_df.count() == sum(
        score > 0.5 for _, score in predictions
    )


def test_handles_empty_input(spark):
    model = train_language_model(documents(spark, []))
    assert identify_languages(documents(spark, []), model).count() == 0
    assert identify_languages(documents(spark, ["word"]), model).first()[-2:] == (
        "und",
        0,
    )
