"""Splitting, parsing and formatting text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    concat_ws,
    lit,
    regexp_replace,
    rtrim,
    split,
    struct,
    to_json,
    trim,
    when,
)


def split_words(line: Column) -> Column:
    """Split a line on single spaces, dropping trailing empty tokens.

    Leading and consecutive spaces produce empty tokens. An empty line yields one empty token, and a
    line of only spaces yields none.
    """
    trimmed = rtrim(line)
    return when((trimmed != "") | (line == ""), split(trimmed, " ")).otherwise(
        array().cast("array<string>")
    )


def parse_integer(text: Column, integer_type: str = "bigint") -> Column:
    """Parse optionally signed ASCII digits as an integer; return null for other text or on overflow."""
    return when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast(integer_type))


def unquote(text: Column) -> Column:
    """Trim surrounding spaces, then strip one enclosing pair of double quotes."""
    return regexp_replace(trim(text), r'(?s)\A"(.*)"\z', "$1")


def format_record(*fields: Column, separator: str = ",") -> Column:
    """Format fields in parentheses, such as ``(word,7)``. Nothing is escaped, and null is written as ``null``."""
    formatted_fields = [coalesce(field.cast("string"), lit("null")) for field in fields]
    return concat(lit("("), concat_ws(separator, *formatted_fields), lit(")"))


def to_json_object(**fields: Column) -> Column:
    """Serialize fields to a compact JSON object in the given order, omitting nulls."""
    record = struct(*[value.alias(name) for name, value in fields.items()])
    return to_json(record, {"ignoreNullFields": "true"})
