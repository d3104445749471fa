"""Helpers for splitting raw input into valid and rejected rows.

A decoder keeps every row and adds a ``verdict`` column: ``ok`` or the rejection reason. Jobs then
process the accepted rows and route the rejected ones to a dead-letter table.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, assert_true, col, explode, format_string, when

OK = "ok"
VERDICT = "verdict"
REJECTED_INPUT = "rejected_input"
# A row's source position in a partitioned topic, retained after a job assigns its own ``seq``.
ORIGIN = "origin"
REJECT_SCHEMA = "seq bigint, reason string, payload string"
TOPIC_REJECT_SCHEMA = (
    "topic string, partition_no int, offset bigint, reason string, payload string"
)


def with_verdict(
    df: DataFrame,
    verdict: Column,
    raw: Column,
    fields: Mapping[str, Column],
    strict: bool = False,
) -> DataFrame:
    """Add the verdict, the typed ``fields`` of accepted rows and the ``raw`` text of rejected ones.

    With ``strict``, the first rejected row fails the job instead.
    """
    is_ok = col(VERDICT) == OK
    validated_df = df.withColumn(VERDICT, explode(array(verdict)))
    if strict:
        error_message = format_string("invalid input at seq %s: %s", "seq", VERDICT)
        validated_df = validated_df.where(assert_true(is_ok, error_message).isNull())
    return validated_df.withColumns(
        {
            REJECTED_INPUT: when(~is_ok, raw),
            **{name: when(is_ok, value) for name, value in fields.items()},
        }
    )


def select_with_verdict(decoded: DataFrame, *columns: str | Column) -> DataFrame:
    """Select ``columns`` along with the columns needed to report rejected rows."""
    return decoded.select("seq", *columns, VERDICT, REJECTED_INPUT)


def get_accepted_rows(decoded: DataFrame) -> DataFrame:
    return decoded.where(col(VERDICT) == OK).drop(VERDICT, REJECTED_INPUT)


def get_rejected_rows(decoded: DataFrame) -> DataFrame:
    origin_cols = [f"{ORIGIN}.*"] if ORIGIN in decoded.columns else []
    return decoded.where(col(VERDICT) != OK).select(
        "seq",
        *origin_cols,
        col(VERDICT).alias("reason"),
        col(REJECTED_INPUT).alias("payload"),
    )
