"""Document quality rules, with failures recorded as a bitmask in a metrics table.

Texts are scanned once to compute metrics and evaluate every rule. Applying policies, comparing them and
running ablations then need only the narrow metrics table. Everything uses Spark SQL expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    bit_and,
    bit_or,
    col,
    concat_ws,
    expr,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from rillmark.llm.columns import (
    let,
    null_to_empty,
    unique_column_name,
    with_computed_column,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
NGRAM_SIZE = 5


@dataclass(frozen=True)
class Rule:
    """A SQL predicate over the quality metrics. Stored results refer to it by ``bit``, so never reuse a bit."""

    bit: int
    name: str
    fails_when: str

    @property
    def mask(self) -> int:
        return 1 << self.bit


RULES = (
    Rule(0, "too_few_words", "n_words < 10"),
    Rule(1, "repeated_passages", "100 * n_repeat_words > 20 * n_words"),
    Rule(2, "many_symbols", "100 * n_symbols > 10 * n_words"),
    Rule(3, "repeated_lines", "100 * n_dup_lines > 50 * n_lines"),
    Rule(4, "short_words", "word_chars < 2 * n_words"),
    Rule(5, "long_words", "word_chars > 20 * n_words"),
    Rule(6, "few_letters", "100 * n_letters < 30 * word_chars"),
    Rule(7, "mostly_capitals", "100 * n_capitals > 60 * n_letters"),
    Rule(8, "stuttering", "100 * n_doubled_words > 30 * n_words"),
    Rule(9, "under_fifty_words", "n_words < 50"),
    Rule(10, "mostly_bullets", "100 * n_bullet_lines > 90 * n_lines"),
    Rule(11, "trailing_off", "100 * n_ellipsis_lines > 30 * n_lines"),
)


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules that a document must pass."""

    version: str
    rules: tuple[Rule, ...] = ()

    def extended(self, version: str, *rule_names: str) -> Policy:
        rules_by_name = {rule.name: rule for rule in RULES}
        return Policy(
            version, (*self.rules, *(rules_by_name[name] for name in rule_names))
        )

    def violations(self, failure_bits: Column) -> Column:
        return failure_bits.bitwiseAND(sum({rule.mask for rule in self.rules}))

    def keeps(self, failure_bits: Column) -> Column:
        return self.violations(failure_bits) == 0


BASE_POLICY = Policy("none").extended("base-1", "too_few_words", "repeated_passages")
STANDARD_POLICY = BASE_POLICY.extended(
    "standard-1",
    "many_symbols",
    "repeated_lines",
    "short_words",
    "long_words",
    "few_letters",
    "mostly_capitals",
    "stuttering",
)
STRICT_POLICY = STANDARD_POLICY.extended(
    "strict-1", "under_fifty_words", "mostly_bullets", "trailing_off"
)


def measure(text: Column | str) -> Column:
    """Return a struct of quality metrics for the whole text. Null text is treated as empty and yields zeros.

    Words are split on ASCII whitespace, and blank lines are ignored. ``n_dup_lines`` counts lines that
    duplicate an earlier line, ``n_doubled_words`` counts words equal to the previous word, and
    ``n_repeat_words`` counts words covered by any occurrence of a repeated 5-gram.
    """
    text = null_to_empty(text)

    def build_metrics(words: Column, lines: Column) -> Column:
        metrics = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": let(_word_ngrams(words), _count_words_in_repeated_ngrams),
            "n_lines": size(lines),
            "n_letters": length(regexp_replace(text, r"[^\p{L}\p{M}]+", "")),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_doubled_words": size(
                F.filter(words, lambda word, index: word == get(words, index - 1))
            ),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: line.rlike(r"^\s*+[-*•‣◦]\s"))
            ),
            "n_ellipsis_lines": size(
                F.filter(lines, lambda line: line.endswith("...") | line.endswith("…"))
            ),
        }
        return struct(
            *[value.cast("bigint").alias(name) for name, value in metrics.items()]
        )

    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        all_words,
        lambda words: let(non_blank_lines, lambda lines: build_metrics(words, lines)),
    )


def compute_quality_metrics(
    docs: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    text_col: str = "text",
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Return the ``keys``, quality metrics and ``failure_bits`` for every input row, including duplicates.

    Other columns are dropped, so their names can't conflict. Null and empty texts fail ``too_few_words``.
    """
    metrics_col = unique_column_name(docs, "_measured")
    masks = [when(expr(rule.fails_when), rule.mask).otherwise(0) for rule in rules]
    metrics = with_computed_column(docs, metrics_col, measure(text_col)).select(
        *keys, f"{metrics_col}.*"
    )
    return metrics.withColumn(
        "failure_bits",
        reduce(lambda a, b: a.bitwiseOR(b), masks, lit(0).cast("bigint")),
    )


def apply_policy(metrics: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Add the ``kept`` flag, the ``policy`` version, and the names of the policy's ``failed_rules``."""
    bits = col("failure_bits")
    failed_rules = array(
        *[when(bits.bitwiseAND(rule.mask) != 0, rule.name) for rule in policy.rules]
    )
    return metrics.withColumns(
        {
            "kept": policy.keeps(bits),
            "policy": lit(policy.version),
            "failed_rules": array_compact(failed_rules),
        }
    )


def filter_by_policy(
    docs: DataFrame, policy: Policy = STANDARD_POLICY, text_col: str = "text"
) -> DataFrame:
    """Return the rows that pass the policy, unchanged. Each row is carried as a struct to avoid a shuffle."""
    packed = docs.select(struct("*").alias("row"), col(text_col).alias("text"))
    return (
        apply_policy(
            compute_quality_metrics(packed, ["row"], rules=policy.rules), policy
        )
        .where("kept")
        .select("row.*")
    )


def ablate_rules(
    metrics: DataFrame, policy: Policy = STANDARD_POLICY, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Report how much data each ``rule`` in a policy filters out, overall or per group.

    Returns ``failed_docs``, the documents and words recovered by removing only that rule, and bitmasks
    of the policy's rules that ``always`` or ``sometimes`` fail together with it.
    """
    failure_counts = metrics.groupBy(
        *group_cols, policy.violations(col("failure_bits")).alias("bits")
    ).agg(F.count("*").alias("docs"), F.sum("n_words").alias("words"))
    rule_structs = [
        struct(lit(rule.name).alias("rule"), lit(rule.mask).alias("mask"))
        for rule in policy.rules
    ]
    bits = col("bits")
    is_failure = bits.bitwiseAND(col("mask")) != 0
    is_only_failure = bits == col("mask")
    return (
        failure_counts.select("*", inline(array(*rule_structs)))
        .groupBy(*group_cols, "rule")
        .agg(
            F.sum(when(is_failure, col("docs")).otherwise(0)).alias("failed_docs"),
            F.sum(when(is_only_failure, col("docs")).otherwise(0)).alias(
                "recovered_docs"
            ),
            F.sum(when(is_only_failure, col("words")).otherwise(0)).alias(
                "recovered_words"
            ),
            bit_and(when(is_failure, bits)).alias("always"),
            bit_or(when(is_failure, bits)).alias("sometimes"),
        )
    )


def compare_policies(metrics: DataFrame, before: Policy, after: Policy) -> DataFrame:
    """Count documents and words for each combination of ``kept_before`` and ``kept_after``."""
    bits = col("failure_bits")
    grouped = metrics.groupBy(
        before.keeps(bits).alias("kept_before"), after.keeps(bits).alias("kept_after")
    )
    return grouped.agg(F.count("*").alias("docs"), F.sum("n_words").alias("words"))


def _word_ngrams(words: Column) -> Column:
    start_words = F.slice(words, 1, greatest(size(words) - NGRAM_SIZE + 1, lit(0)))
    return transform(
        start_words,
        lambda _, index: concat_ws(" ", F.slice(words, index + 1, NGRAM_SIZE)),
    )


def _count_words_in_repeated_ngrams(windows: Column) -> Column:
    """Count the words covered by repeated n-grams. The sort is skipped for texts without any."""

    def find_duplicate_starts(ordered: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return entry["window"].isin(
                get(ordered, index - 1)["window"], get(ordered, index + 1)["window"]
            )

        return sort_array(F.filter(ordered, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        counts = transform(
            starts,
            lambda start, index: least(start - get(starts, index - 1), lit(NGRAM_SIZE)),
        )
        return aggregate(counts, lit(0), lambda acc, count: acc + count)

    indexed = transform(
        windows,
        lambda window, index: struct(window.alias("window"), index.alias("start")),
    )
    has_duplicates = size(array_distinct(windows)) < size(windows)
    return when(
        has_duplicates,
        let(let(sort_array(indexed), find_duplicate_starts), count_covered_words),
    ).otherwise(0)
