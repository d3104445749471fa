"""Credential detection and redaction using only Spark SQL expressions.

A broad regex finds candidates, and a random forest trained on labelled findings filters out false
positives such as digests, identifiers and placeholders. Scanning requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    col,
    concat,
    explode,
    expr,
    inline,
    left,
    length,
    lit,
    regexp_extract_all,
    right,
    sha2,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from rillmark.llm.columns import (
    let,
    null_to_empty,
    prefix_sums,
    unique_column_name,
    with_computed_column,
)
from rillmark.llm.forest import Forest, fit_forest
from rillmark.llm.secret_features import (
    CREDENTIAL_WORDS,
    DICTIONARY,
    extract_candidate_features,
    detect_credential_kind,
)
from rillmark.llm.tables import store

CONTEXT_CHARS = 40
REDACTED = "[REDACTED]"

# Each pattern matches only the value, so the text between matches is exactly what redaction must preserve.
_PRIVATE_KEY_PATTERN = r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[^-]++|-(?!----))*+-----END [A-Z ]{0,20}PRIVATE KEY-----"
_URL_PASSWORD_PATTERN = r"(?<=:)(?<=://[\w.-]{1,30}:)[^\s@/]{4,}+(?=@)"
# Any value assigned to a name like "password". The first lookbehind is a cheap guard for the second.
_ASSIGNED_VALUE_PATTERN = (
    r"""(?<=[:="']|[:=][ \t]|[ \t]{2})"""
    rf"""(?<=(?i:{CREDENTIAL_WORDS})\w{{0,16}}["']?[ \t]{{0,4}}[:=][ \t]{{0,4}}["']?)"""
    r"""[^\s"',;]{5,}[^\s"',;.]"""
)
# A run of 16 or more token characters, in any context, that doesn't look like an ordinary word.
_LONG_TOKEN_PATTERN = r"(?<![\w+/-])(?=[\w+/-]{16})(?=[\w+/-]*?(?:\d|[a-z][A-Z]|A[KS]IA))[\w+/-]++(?:\.[\w-]{16,}+){0,2}={0,2}(?![\w=])"
CANDIDATE_PATTERN = "|".join(
    [
        _PRIVATE_KEY_PATTERN,
        _URL_PASSWORD_PATTERN,
        _ASSIGNED_VALUE_PATTERN,
        _LONG_TOKEN_PATTERN,
    ]
)


@dataclass(frozen=True)
class SecretModel:
    """A random forest, the dictionary it was trained with, and the vote share threshold for flagging a secret."""

    forest: Forest
    dictionary: tuple[str, ...] = DICTIONARY
    threshold: float = 0.5


def train_secret_model(
    findings: DataFrame,
    dictionary: Sequence[str] = DICTIONARY,
    *,
    max_findings: int = 100_000,
    trees: int = 25,
    depth: int = 10,
) -> SecretModel:
    """Train a model on findings with the columns ``value``, ``before``, ``after``, ``path`` and ``is_secret``.

    ``find_candidates`` produces such rows for manual labelling. Unlabelled rows are ignored. At most
    ``max_findings`` labelled rows are sampled by hash, so the same findings produce the same model.
    """
    input_cols = [col(name) for name in ("value", "before", "after", "path")]
    labelled = findings.select(*input_cols, "is_secret").where("is_secret is not null")
    sample = labelled.orderBy(xxhash64(*labelled.columns)).limit(max_findings)
    featurized = sample.select(
        extract_candidate_features(*input_cols, dictionary).alias("features"),
        "is_secret",
    )
    examples = store(featurized, "secret-examples").select("features.*", "is_secret")
    return SecretModel(
        fit_forest(examples, examples.columns[:-1], "is_secret", trees, depth),
        tuple(dictionary),
    )


def find_candidates(
    docs: DataFrame,
    key: str = "doc_id",
    text_col: str = "text",
    path_col: str = "source",
) -> DataFrame:
    """Return one row per candidate secret: the key, ``path``, ``start``, ``value``, ``before`` and ``after``."""
    candidates = inline(_split_on_candidates(col(text_col))["candidates"])
    return docs.select(key, col(path_col).alias("path"), candidates)


def find_secrets(
    docs: DataFrame,
    model: SecretModel,
    key: str = "doc_id",
    text_col: str = "text",
    path_col: str = "source",
) -> DataFrame:
    """Return one row per secret: the key, ``start``, ``length``, ``kind``, ``score`` and ``sha256``.

    ``start`` (zero-based) and ``length`` are in code points. The secret itself is omitted; its digest
    identifies other leaks of the same value. Null and empty texts produce no rows, a null path is
    treated as empty, and duplicate rows are each reported. The score threshold is inclusive. Other
    columns are dropped.
    """
    scan_col = unique_column_name(docs, "_scan")
    scored = explode(
        arrays_zip(
            col(f"{scan_col}.candidates").alias("found"),
            col(f"{scan_col}.scores").alias("score"),
        )
    )
    findings = _scan(docs, model, text_col, path_col, scan_col).select(
        key, scored.alias(scan_col)
    )
    value = col(f"{scan_col}.found.value")
    return findings.where(col(f"{scan_col}.score") >= model.threshold).select(
        key,
        f"{scan_col}.found.start",
        length(value).cast("bigint").alias("length"),
        detect_credential_kind(value).alias("kind"),
        f"{scan_col}.score",
        sha2(value, 256).alias("sha256"),
    )


def redact_secrets(
    docs: DataFrame,
    model: SecretModel,
    text_col: str = "text",
    path_col: str = "source",
    marker: str = REDACTED,
) -> DataFrame:
    """Replace each secret that ``find_secrets`` reports with ``marker``. Null texts and all other data are preserved."""
    scan_col = unique_column_name(docs, "_scan")
    values = zip_with(
        f"{scan_col}.candidates",
        f"{scan_col}.scores",
        lambda candidate, score: when(score >= model.threshold, marker).otherwise(
            candidate["value"]
        ),
    )
    parts = zip_with(
        f"{scan_col}.gaps", values, lambda gap, value: concat(gap, null_to_empty(value))
    )
    redacted = when(col(text_col).isNotNull(), array_join(parts, ""))
    return (
        _scan(docs, model, text_col, path_col, scan_col)
        .withColumn(text_col, redacted)
        .drop(scan_col)
    )


def _split_on_candidates(text: Column) -> Column:
    """Split text into a struct of ``candidates`` and the unmatched ``gaps`` before, between and after them."""
    text = null_to_empty(text)

    def build_result(values: Column, gaps: Column) -> Column:
        def build_candidate(end_offset: Column, index: Column) -> Column:
            return struct(
                (end_offset - length(values[index])).alias("start"),
                values[index].alias("value"),
                right(gaps[index], lit(CONTEXT_CHARS)).alias("before"),
                left(gaps[index + 1], lit(CONTEXT_CHARS)).alias("after"),
            )

        end_offsets = prefix_sums(
            transform(values, lambda value, index: length(gaps[index]) + length(value))
        )
        return struct(
            transform(end_offsets, build_candidate).alias("candidates"),
            gaps.alias("gaps"),
        )

    def split_text(values: Column) -> Column:
        all_gaps = when(size(values) > 0, F.split(text, CANDIDATE_PATTERN)).otherwise(
            array(text)
        )
        return let(all_gaps, lambda gaps: build_result(values, gaps))

    return let(regexp_extract_all(text, lit(CANDIDATE_PATTERN), 0), split_text)


def _scan(
    docs: DataFrame, model: SecretModel, text_col: str, path_col: str, scan_col: str
) -> DataFrame:
    """Add the struct ``scan_col``: the ``_split_on_candidates`` fields plus candidate ``features`` and ``scores``."""

    def extract_features(candidate: Column) -> Column:
        return extract_candidate_features(
            candidate["value"],
            candidate["before"],
            candidate["after"],
            col(path_col),
            model.dictionary,
        )

    featurized = let(
        _split_on_candidates(col(text_col)),
        lambda split: split.withField(
            "features", transform(split["candidates"], extract_features)
        ),
    )
    scores = expr(
        f"transform({scan_col}.features, features -> {model.forest.vote_share('features')})"
    )
    return with_computed_column(
        with_computed_column(docs, scan_col, featurized),
        scan_col,
        col(scan_col).withField("scores", scores),
    )
