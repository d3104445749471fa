"""Changelogs that represent table updates as additions and retractions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, struct, when

IS_ADD = "is_add"
ENCODINGS = ("retract", "upsert")


def validate_changelog_encoding(encoding: str) -> None:
    """Raise ``ValueError`` for an encoding that can't represent updates, such as insert-only."""
    if encoding not in ENCODINGS:
        raise ValueError(
            f"an updating result can't be emitted as {encoding!r}; use one of {ENCODINGS}"
        )


def encode_changes(
    updates: DataFrame, value: str, previous: Column, encoding: str = "retract"
) -> DataFrame:
    """Convert updates to a key's ``value`` into changelog messages flagged by ``is_add``.

    ``upsert`` emits only the new value. ``retract`` first retracts the ``previous`` value, unless
    it is null. Filtering a retract log gives the changelog of the filtered table.
    """
    validate_changelog_encoding(encoding)
    if encoding == "upsert":
        return updates.withColumn(IS_ADD, lit(True))
    flags = when(previous.isNull(), lit([True])).otherwise(lit([False, True]))
    return updates.withColumn(IS_ADD, explode(flags)).withColumn(
        value, when(col(IS_ADD), col(value)).otherwise(previous)
    )


def to_retract_log(
    updates: DataFrame, value_cols: Sequence[str], previous: Column
) -> DataFrame:
    """Build a retract log from the new values in ``value_cols`` and a struct of the ``previous`` values.

    A null struct indicates a new key, which emits only an addition. Unchanged rows emit no messages.
    """
    old_values = struct(*[previous[name].alias(name) for name in value_cols])
    flags = when(previous.isNull(), lit([True])).when(
        old_values != struct(*value_cols), lit([False, True])
    )
    output_cols = {
        name: when(col(IS_ADD), col(name)).otherwise(previous[name])
        for name in value_cols
    }
    return updates.withColumn(IS_ADD, explode(flags)).withColumns(output_cols)


def apply_retractions(changelog: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct rows with more additions than retractions, regardless of message order."""
    net_count = F.sum(when(col(IS_ADD), 1).otherwise(-1)).alias("_balance")
    return (
        changelog.groupBy(*columns)
        .agg(net_count)
        .where(col("_balance") > 0)
        .drop("_balance")
    )
