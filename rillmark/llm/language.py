"""Word-based language identification with backoff to progressively shorter character n-grams.

See Jauhiainen et al., "HeLI, a Word-Based Backoff Method for Language Identification", VarDial 2016.
A word in any language's vocabulary is scored by its log frequency in each language. An out-of-vocabulary
word gets the mean score of its in-vocabulary n-grams, using the highest order that has a match.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    lit,
    log,
    posexplode,
    regexp_extract_all,
    struct,
)

from rillmark.llm import batches
from rillmark.llm.columns import unique_column_name
from rillmark.llm.tables import store

UNDETERMINED = "und"
WHOLE_WORD = 0
# Extract n-grams in small blocks, since they take several times the memory of the input words.
_NGRAM_BLOCK_BYTES = 1 << 18
# Longer runs without whitespace are split into multiple words.
_MAX_WORD_LENGTH = 200


@dataclass(frozen=True)
class LanguageModel:
    """Language labels, sorted by descending training word count, and per-language feature scores.

    ``features`` has one row per ``order`` (0 for words, otherwise the n-gram length) and ``feature``.
    ``gains`` lists each language whose vocabulary has the feature, with its log frequency relative to
    the frequency floor assigned to all other languages.
    """

    languages: tuple[str, ...]
    features: pa.Table


def train_language_model(
    docs: DataFrame,
    text: str = "text",
    label: str = "lang",
    *,
    max_order: int = 5,
    max_entries: int = 2_000_000,
) -> LanguageModel:
    """Train a model from the word and n-gram counts of all labelled texts.

    Each language's vocabulary holds the features whose relative frequency exceeds a floor, chosen to cap
    the model at ``max_entries`` entries regardless of corpus size. Rows with no label or no letters are
    ignored, duplicate rows are counted each time, and empty input produces an empty model.
    """
    labelled = docs.where(col(label) != UNDETERMINED).select(
        col(label), batches.sanitize_text(text)
    )
    partial_counts = labelled.toDF("language", "text").mapInArrow(
        _count_words, "language string, feature string, n bigint"
    )
    word_counts = store(
        partial_counts.groupBy("language", "feature").agg(F.sum("n").alias("n")),
        "language-words",
    )

    orders = range(max_order + 1)
    totals = [
        F.sum(col("n") * _feature_count(F.length("feature"), order)) for order in orders
    ]
    language_totals = (
        word_counts.groupBy("language").agg(array(*totals).alias("totals")).collect()
    )
    language_totals.sort(key=lambda row: (-row.totals[WHOLE_WORD], row.language))
    languages = tuple(row.language for row in language_totals)

    language_index = (
        array_position(
            lit(list(languages)).cast("array<string>"), col("language")
        ).cast("int")
        - 1
    )
    features_by_order = posexplode(
        array(*[_extract_features(col("feature"), order) for order in orders])
    )
    feature_counts = (
        word_counts.select(
            language_index.alias("language"),
            "n",
            features_by_order.alias("order", "features"),
        )
        .select("language", "order", explode("features").alias("feature"), "n")
        .groupBy("language", "order", "feature")
        .agg(F.sum("n").alias("n"))
    )
    total = lit([row.totals for row in language_totals]).cast("array<array<bigint>>")[
        col("language")
    ][col("order")]
    min_freq = max(len(languages), 1) * len(orders) / max_entries
    vocab = feature_counts.withColumn(
        "gain", log(col("n") / total / min_freq).cast("float")
    ).where("gain > 0")
    features = vocab.groupBy("order", "feature").agg(
        collect_list(struct("language", "gain")).alias("gains")
    )
    return LanguageModel(languages, features.toArrow())


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add or replace ``lang_pred``, the full text's predicted language, and ``score``, its posterior probability.

    The result is ``und`` with score 0 if the text is null or has no letters, or if the model is empty. Ties
    resolve to the language with the most training words; an unseen script ties across all N languages and
    scores 1 / N. Rows are scored independently, and other columns are preserved.
    """
    prediction_col = unique_column_name(docs, "_verdict")
    scored = docs.withColumn(prediction_col, _verdict(docs.sparkSession, model, text))
    return scored.withColumns(
        {name: col(prediction_col)[name] for name in ("lang_pred", "score")}
    ).drop(prediction_col)


def filter_by_language_confidence(
    docs: DataFrame, model: LanguageModel, text: str = "text", threshold: float = 0.5
) -> DataFrame:
    """Return the rows, unchanged, whose predicted language has a probability greater than ``threshold``."""
    return docs.where(_verdict(docs.sparkSession, model, text)["score"] > threshold)


def _verdict(spark: SparkSession, model: LanguageModel, text: str) -> Column:
    get_scorer = batches.broadcast_with_worker_cache(
        spark, (model.languages, model.features), lambda args: _Scorer(*args)
    )
    return batches.map_text_blocks(
        text,
        "lang_pred string, score double",
        lambda texts: get_scorer().identify(texts),
    )


def _boundary_marker(order: int) -> str:
    """Return the word boundary marker. Unigrams are not padded, since the marker alone carries no information."""
    return " " if order > 1 else ""


def _feature_count(length: Column, order: int) -> Column:
    return (
        lit(1)
        if order == WHOLE_WORD
        else greatest(length + 2 * len(_boundary_marker(order)) - order + 1, lit(0))
    )


def _extract_features(word: Column, order: int) -> Column:
    if order == WHOLE_WORD:
        return array(word)
    marker = lit(_boundary_marker(order))
    return regexp_extract_all(
        concat(marker, word, marker), lit(rf"(?=(\P{{Cs}}{{{order}}}))"), 1
    )


def _extract_ngrams(words: pa.Array, order: int) -> pa.ListArray:
    """Extract the same features as ``_extract_features`` from an Arrow array inside a task."""
    if order == WHOLE_WORD:
        return batches.to_list_array(words, np.arange(len(words) + 1))
    marker = _boundary_marker(order)
    padded = (f"{marker}{word}{marker}" for word in words.to_pylist())
    ngrams = [
        [word[start : start + order] for start in range(len(word) - order + 1)]
        for word in padded
    ]
    return pa.array(ngrams, pa.list_(pa.string()))


def _extract_words(tokens: pa.Array) -> pa.ListArray:
    """Split each token into words: lowercased runs of letters and their combining marks."""
    if pc.any(pc.greater(pc.binary_length(tokens), _MAX_WORD_LENGTH)).as_py():
        tokens = pc.replace_substring_regex(tokens, f".{{{_MAX_WORD_LENGTH}}}", r"\0 ")
    runs = pc.split_pattern_regex(pc.utf8_lower(tokens), r"[^\pL\pM]+")
    return batches.filter_list_elements(
        runs, pc.match_substring_regex(runs.flatten(), r"\pL")
    )


def _count_words(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rows:
        for language in batch["language"].unique():
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            for block in batches.get_block_slices(texts):
                tokens, counts = (
                    batches.split_words(texts[block]).flatten().value_counts().flatten()
                )
                words = _extract_words(tokens)
                counts = counts.take(batches.owners(words))
                yield pa.record_batch(
                    {
                        "language": pa.repeat(language, len(counts)),
                        "feature": words.flatten(),
                        "n": counts,
                    }
                )


class _Scorer:
    def __init__(self, languages: tuple[str, ...], features: pa.Table):
        self._languages = pa.array(languages or [UNDETERMINED], pa.string())
        self._is_trained = bool(languages)
        self._levels = []
        for order in sorted(
            features["order"].unique().to_pylist(),
            key=lambda order: (order != WHOLE_WORD, -order),
        ):
            level = features.filter(pc.equal(features["order"], order))
            self._levels.append(
                (
                    order,
                    level["feature"].combine_chunks(),
                    level["gains"].combine_chunks(),
                )
            )
        self._token_gains = batches.MemoizedFunction(self._score_tokens)

    def identify(self, texts: pa.Array) -> pa.StructArray:
        tokens = batches.split_words(texts)
        encoded = tokens.flatten().dictionary_encode()
        gains = (
            self._token_gains(encoded.dictionary)
            .flatten()
            .to_numpy()
            .reshape(-1, len(self._languages))
        )
        totals = _sum_rows(gains, encoded.indices.to_numpy(), tokens)
        posterior = 1 / np.exp(totals - totals.max(axis=1, keepdims=True)).sum(axis=1)
        can_predict = pc.and_(pc.match_substring_regex(texts, r"\pL"), self._is_trained)
        predictions = pc.if_else(
            can_predict, self._languages.take(totals.argmax(axis=1)), UNDETERMINED
        )
        return pa.StructArray.from_arrays(
            [predictions, pc.if_else(can_predict, posterior, 0.0)],
            ["lang_pred", "score"],
        )

    def _score_tokens(self, tokens: pa.Array) -> pa.FixedSizeListArray:
        words_by_token = _extract_words(tokens)
        words = words_by_token.flatten()
        gains = np.zeros((len(words), len(self._languages)))
        for block in batches.get_block_slices(words, _NGRAM_BLOCK_BYTES):
            gains[block] = self._score_words(words[block])
        totals = _sum_rows(gains, np.arange(len(words)), words_by_token).astype(
            np.float32
        )
        return pa.FixedSizeListArray.from_arrays(totals.ravel(), len(self._languages))

    def _score_words(self, words: pa.Array) -> np.ndarray:
        """Return each word's gain per language, using the first backoff level that matches any of its features."""
        scores = np.zeros((len(words), len(self._languages)))
        unscored = np.arange(len(words))
        for order, features, gains in self._levels:
            ngrams = _extract_ngrams(words.take(unscored), order)
            feature_indices = (
                pc.index_in(ngrams.flatten(), features).fill_null(-1).to_numpy()
            )
            word_indices = batches.owners(ngrams)[feature_indices >= 0]
            match_counts = np.bincount(word_indices, minlength=len(unscored))
            matched_gains = gains.take(feature_indices[feature_indices >= 0])
            language_indices, gain_values = (
                field.to_numpy() for field in matched_gains.flatten().flatten()
            )
            word_indices = word_indices[batches.owners(matched_gains)]
            np.add.at(
                scores,
                (unscored[word_indices], language_indices),
                gain_values / match_counts[word_indices],
            )
            unscored = unscored[match_counts == 0]
        return scores


def _sum_rows(matrix: np.ndarray, rows: np.ndarray, lists: pa.ListArray) -> np.ndarray:
    """Sum matrix rows per list, where ``rows`` maps each flattened list element to a matrix row index."""
    parent_indices = batches.owners(lists)
    return np.column_stack(
        [np.bincount(parent_indices, column[rows], len(lists)) for column in matrix.T]
    )
