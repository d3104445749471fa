"""Streaming deduplication and detection of first-seen keys.

Spark's ``dropDuplicates`` keeps an arbitrary row of a micro-batch and shuffles all of a key's
duplicates to one task. These operators use update-mode aggregations instead: duplicates are combined
before the shuffle, and previously seen ids are kept in Spark's state store, so the cost of a batch
doesn't grow with their number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, current_timestamp, struct

from rillmark.operators.measures import Measures, aggregate, max_measure, min_measure
from rillmark.operators.unions import union_all


def batch_marker() -> Column:
    """Return the micro-batch timestamp, which is the same for all rows in a batch and stable across retries."""
    return current_timestamp()


def aggregate_new_keys(
    df: DataFrame, keys: Sequence[str], measures: Measures
) -> DataFrame:
    """Aggregate by key, emitting each key only in the micro-batch in which it first appears."""
    batch_markers = {
        "_first_batch": min_measure(batch_marker()),
        "_last_batch": max_measure(batch_marker()),
    }
    return (
        aggregate(df, keys, {**measures, **batch_markers})
        .where("_first_batch = _last_batch")
        .drop(*batch_markers)
    )


def deduplicate_by_id(df: DataFrame, key: str, order: str = "seq") -> DataFrame:
    """Return the first row for each id, reading the stream once. Rows with a null id are dropped."""
    value_cols = [name for name in df.columns if name not in (key, order)]
    first_df = aggregate_new_keys(
        df.where(col(key).isNotNull()),
        [key],
        {"first_row": min_measure(struct(order, *value_cols))},
    )
    return first_df.select(key, "first_row.*").select(*df.columns)


def deduplicate_keeping_null_ids(
    df: DataFrame, key: str, order: str = "seq"
) -> DataFrame:
    """Return the first row for each id, plus all null-id rows, which bypass state through a second read."""
    return union_all(deduplicate_by_id(df, key, order), df.where(col(key).isNull()))
