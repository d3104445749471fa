"""Licence detection by sentence matching and ordered rules, using only Spark SQL expressions.

See German et al., "A Sentence-Matching Method for Automatic License Identification of Source Code
Files", ASE 2010. Legal sentences are normalised and mapped to identifiers, and the sequence of
identifiers is matched against the rules in ``license_rules``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    flatten,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    trim,
    upper,
    when,
)

from rillmark.llm import license_rules
from rillmark.llm.columns import (
    let,
    null_to_empty,
    unique_column_name,
    with_computed_column,
)

UNKNOWN = "UNKNOWN"
# Split on terminal punctuation before whitespace (except in "v. 2.0"), or on a blank line, ignoring comment markers.
_SENTENCE_END_PATTERN = r"[.!?](?<!\b[vV]\.)[\"')]?\s+|\n[ \t\r#*/;-]*\n"

Patterns = Sequence[tuple[str, str]]


def scan_licenses(
    docs: DataFrame,
    text: str = "text",
    sentence_patterns: Patterns = license_rules.SENTENCE_PATTERNS,
    rules: Patterns = license_rules.LICENSE_PATTERNS,
) -> DataFrame:
    """Scan each full text for licences, and add or replace the result columns.

    ``sentence_ids`` lists the IDs of the legal sentences in order, with ``UNKNOWN`` for unmatched ones.
    ``licenses`` lists distinct SPDX identifiers in order of appearance. ``category`` is their most restrictive
    category, even if they are offered as alternatives. If no licence is detected, it is ``unknown`` when there
    are legal sentences and ``none`` otherwise, including for null or empty text. Rows are scanned
    independently, and other columns are preserved.
    """

    def build_result(sentence_ids: Column) -> Column:
        return let(
            _match_licenses(sentence_ids, rules),
            lambda licenses: struct(
                licenses.alias("licenses"),
                _categorize_licenses(licenses, sentence_ids).alias("category"),
                sentence_ids.alias("sentence_ids"),
            ),
        )

    result_col = unique_column_name(docs, "_found")
    scanned = with_computed_column(
        docs,
        result_col,
        let(
            _extract_sentence_ids(null_to_empty(text), sentence_patterns), build_result
        ),
    )
    return scanned.withColumns(
        {
            name: col(result_col)[name]
            for name in scanned.schema[result_col].dataType.names
        }
    ).drop(result_col)


def _replace_all(text: Column, replacements: Iterable[tuple[str, str]]) -> Column:
    for pattern, replacement in replacements:
        text = regexp_replace(text, pattern, replacement)
    return text


def _normalize(sentence: Column) -> Column:
    punctuation = [
        ("©", " copyright "),
        (r"(?<=\d)\+", " or later "),
        (r"(?<!\d)\.|\.(?!\d)", " "),
        (r"[^a-z0-9.]+", " "),
    ]
    return _replace_all(
        trim(_replace_all(lower(sentence), punctuation)),
        license_rules.NORMALIZATION_RULES,
    )


def _extract_sentence_ids(text: Column, sentence_patterns: Patterns) -> Column:
    """Return the sentence IDs in order. A run-on sentence, such as an unpunctuated heading, may produce several."""
    replacements = [
        (rf"\b(?:{pattern})\b", f"<{name}>")
        for name, pattern in (license_rules.DENIAL, *sentence_patterns)
    ]

    def match_sentence(sentence: Column) -> Column:
        tagged = regexp_replace(
            upper(_replace_all(_normalize(sentence), replacements)), r":(\d)>", ":$1.0>"
        )
        matched_ids = regexp_extract_all(tagged, lit("<([^<>]+)>"), 1)
        return let(
            matched_ids,
            lambda ids: when(size(ids) > 0, ids).otherwise(array(lit(UNKNOWN))),
        )

    keyword_pattern = "(?i)" + license_rules.LEGAL_KEYWORDS_PATTERN
    legal_sentences = F.filter(
        split(text, _SENTENCE_END_PATTERN),
        lambda sentence: sentence.rlike(keyword_pattern),
    )
    return when(
        text.rlike(keyword_pattern), flatten(transform(legal_sentences, match_sentence))
    ).otherwise(array())


def _match_licenses(sentence_ids: Column, rules: Patterns) -> Column:
    sequence = concat(lit("<"), array_join(sentence_ids, "><"), lit(">"))
    matched = _replace_all(
        sequence, [(pattern, f"[{name}]") for name, pattern in rules]
    )
    return array_distinct(regexp_extract_all(matched, lit(r"\[([^\]]+)\]"), 1))


def _categorize_licenses(licenses: Column, sentence_ids: Column) -> Column:
    names = array_join(licenses, "\n")
    matches = [
        when(names.rlike(f"(?m){pattern}"), category)
        for category, pattern in license_rules.CATEGORY_PATTERNS
    ]
    return coalesce(*matches, when(size(sentence_ids) > 0, "unknown").otherwise("none"))
