"""Example text jobs that show how to apply user-defined Python functions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rillmark.jobs.words.totals import BANNED_WORDS, TEXT
from rillmark.operators.user_code import flat_map_rows, map_rows
from rillmark.sources.tables import read_repartitioned

MASK = "***"


def tokenize_line(line: tuple) -> list[tuple[int, int, str]]:
    """Return a line's words with their positions, using the same rules as ``functions.text.split_words``."""
    trimmed = line.raw_line.rstrip(" ")
    words = trimmed.split(" ") if trimmed or not line.raw_line else []
    return [(line.seq, word_no, word) for word_no, word in enumerate(words, start=1)]


def has_text(line: tuple) -> bool:
    return bool(line.raw_line.strip(" "))


def mask_words(line: tuple, banned: frozenset[str]) -> tuple[int, str, int]:
    """Return the line's ``seq``, its text with banned words masked, and the number of masked words."""
    tokens = line.raw_line.split(" ")
    masked = " ".join(MASK if token in banned else token for token in tokens)
    return line.seq, masked, sum(token in banned for token in tokens)


def text_tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each line into one row per word with a flat-map function."""
    lines = read_repartitioned(spark, data_dir, TEXT).select("seq", "raw_line")
    return flat_map_rows(lines, tokenize_line, "seq bigint, word_no int, word string")


def text_mask_user_function(
    spark: SparkSession, data_dir: str, banned: Sequence[str] = BANNED_WORDS
) -> DataFrame:
    """Return the non-blank lines with banned words masked. The word list is loaded once per task."""
    lines = read_repartitioned(spark, data_dir, TEXT).select("seq", "raw_line")
    schema = "seq bigint, masked_line string, masked_words int"
    return map_rows(
        lines, mask_words, schema, keep=has_text, setup=lambda: frozenset(banned)
    )
