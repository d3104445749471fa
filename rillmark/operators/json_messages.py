"""Conversion between typed rows and JSON strings in a ``payload`` column."""

from __future__ import annotations

import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    get,
    lit,
    regexp_replace,
    when,
)
from pyspark.sql.types import IntegralType, StructField, StructType

from rillmark.functions.text import to_json_object, parse_integer
from rillmark.operators.decoding import OK, with_verdict

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Marks the end of the array that wraps a payload for parsing. It is random so that a payload can't forge it.
_END_SENTINEL = secrets.token_hex(8)
# Match numbers that Spark's parser would reformat, and the text up to the next such number used as a field value.
_LOSSY_NUMBER_PATTERN = (
    r"(?:-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?(?:[eE][+-]?\d++)?|-0)(?![\w.])"
)
_NUMBER_PREFIX_PATTERN = (
    rf"""\G(?:"(?:[^"\\]++|\\.)*+"|[^":]++|:(?!\s*+{_LOSSY_NUMBER_PATTERN}))*+:\s*+"""
)


def with_json_fields(messages: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add ``body``: the given top-level fields of ``payload`` as strings, or null if it isn't a single object.

    Numbers are read as their original text, because producers may or may not quote them, and Spark
    would parse a quoted number as null.
    """
    schema = (
        f"array<struct<{','.join(f'`{field}`:string' for field in (*fields, '_end'))}>>"
    )
    payload = col("payload")
    quoted = regexp_replace(
        payload, f"({_NUMBER_PREFIX_PATTERN})({_LOSSY_NUMBER_PATTERN})", '$1"$2"'
    )
    normalized = when(payload.rlike(r":\s*+(?:-0|-?\d++[.eE])"), quoted).otherwise(
        payload
    )
    # Spark ignores trailing text after the first object. Wrapping the payload in an array makes it a parse error.
    parsed = from_json(
        concat(lit("["), normalized, lit(f',{{"_end":"{_END_SENTINEL}"}}]')),
        schema,
        STRICT_JSON_OPTIONS,
    )
    # The explode blocks predicate pushdown, so each message is parsed only once.
    parsed_df = messages.withColumn("body", explode(array(parsed)))
    return parsed_df.withColumn(
        "body", when(get("body", 1)["_end"] == _END_SENTINEL, get("body", 0))
    )


def json_verdict(*checks: tuple[Column, str]) -> Column:
    """Build the verdict column: ``empty``, ``not_json``, the reason for the first failed check, or ``ok``."""
    verdict = when(coalesce("payload", lit("")) == "", "empty").when(
        col("body").isNull(), "not_json"
    )
    for condition, reason in checks:
        verdict = verdict.when(~condition.eqNullSafe(True), reason)
    return verdict.otherwise(OK)


def decode_json(messages: DataFrame, schema: str, *, strict: bool = False) -> DataFrame:
    """Add a verdict to each message and parse valid ones into the columns of a flat DDL ``schema``.

    All fields are optional, and unknown fields are ignored. Any field that is present must be valid for
    its type, quoted or not; otherwise the whole message is rejected as ``bad_<field>``.
    """
    fields = StructType.fromDDL(schema)
    parsed_df = with_json_fields(messages, fields.names).withColumns(
        {field.name: _cast_field(field) for field in fields}
    )
    checks = [
        (col("body")[name].isNull() | col(name).isNotNull(), f"bad_{name}")
        for name in fields.names
    ]
    values = {name: col(name) for name in fields.names}
    return with_verdict(
        parsed_df, json_verdict(*checks), col("payload"), values, strict
    ).drop("body", "payload")


def encode_json(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Replace the given columns with a JSON ``payload`` that contains them in the given order."""
    return df.withColumn(
        "payload", to_json_object(**{name: col(name) for name in fields})
    ).drop(*fields)


def _cast_field(field: StructField) -> Column:
    text = col("body")[field.name]
    if isinstance(field.dataType, IntegralType):
        return parse_integer(text, field.dataType.simpleString())
    return text.try_cast(field.dataType)
