"""Lookup, anti and interval joins that stay balanced under key skew."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from rillmark.functions.conditions import all_not_null
from rillmark.functions.times import bucket_number
from rillmark.operators.ranking import first_per_key
from rillmark.plans.sizing import can_broadcast, get_parallelism
from rillmark.plans.spans import HotKeys

STREAM_SALT_BUCKETS = 32


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    *,
    most_bytes: int | None = None,
) -> DataFrame:
    """Join a batch or streaming DataFrame to a lookup table that has one row per key.

    The lookup table is broadcast if the optimizer's estimate or the caller's upper bound ``most_bytes``
    is small enough. Otherwise, hot keys are salted and only their lookup rows are replicated. A stream
    can't be sampled for hot keys, so all of its keys are salted. Batch input is read more than once
    and should be materialized or cached.
    """
    if can_broadcast(lookup_df, most_bytes):
        return df.join(broadcast(lookup_df), key, how)
    if df.isStreaming:
        num_salts = lit(min(get_parallelism(df.sparkSession), STREAM_SALT_BUCKETS))
    else:
        lookup_df = lookup_df.withColumn(
            key, col(key).try_cast(df.schema[key].dataType)
        )
        num_salts = HotKeys.measure(df, [key]).weight
    # Hashing the partition id spreads out identical rows and, unlike a random salt, is stable across retries.
    salted_df = df.withColumn(
        "_salt", pmod(F.hash(spark_partition_id(), *df.columns), num_salts)
    )
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")


def lookup_with_defaults(
    df: DataFrame, lookup_df: DataFrame, key: str, defaults: Mapping[str, object]
) -> DataFrame:
    """Add the lookup columns named in ``defaults``. Only unmatched rows get defaults; matched nulls are kept."""
    struct_df = lookup_df.select(key, struct(*defaults).alias("_found"))
    is_unmatched = col("_found").isNull()
    values = {
        name: when(is_unmatched, default).otherwise(col("_found")[name])
        for name, default in defaults.items()
    }
    return join_lookup(df, struct_df, key, "left").withColumns(values).drop("_found")


def anti_join(df: DataFrame, excluded_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is not in ``excluded_df``. Rows with a null key are always kept."""
    return join_lookup(df, excluded_df.select(key), key, "left_anti")


def null_safe_semi_join(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key occurs in ``other_df``, using null-safe equality."""
    keys_df = other_df.select(
        *[col(key).alias(f"_wanted_{key}") for key in keys]
    ).distinct()
    return df.join(
        keys_df,
        [col(key).eqNullSafe(col(f"_wanted_{key}")) for key in keys],
        "left_semi",
    )


def join_first_event_within(
    df: DataFrame,
    events: DataFrame,
    key: str,
    *,
    start: str,
    event_time: str,
    tie_break: str,
    within_ms: int,
) -> DataFrame:
    """Add ``first_event``: the key's earliest event between ``start`` and ``start + within_ms``, or null.

    Both bounds are inclusive, and ``df`` must have one row per key. Events are deduplicated by key and
    millisecond, and the join key includes a time bucket, so each row joins to a bounded number of
    events however many its key has.
    """
    bucket_ms = max(within_ms, 1)
    detail_cols = [name for name in events.columns if name not in (key, event_time)]
    bucket = bucket_number(col(event_time), bucket_ms)
    candidates = first_per_key(
        events.where(all_not_null(key, event_time)), [key, event_time], tie_break
    ).select(
        key,
        explode(array(bucket - 1, bucket)).alias("_slot"),
        struct(event_time, *detail_cols).alias("_event"),
    )
    in_interval = (col("_event")[event_time] - col(start)).between(0, within_ms)
    return (
        df.withColumn("_slot", bucket_number(col(start), bucket_ms))
        .join(candidates, [key, "_slot"], "left")
        .groupBy(*df.columns, "_slot")
        .agg(F.min(when(in_interval, col("_event"))).alias("first_event"))
        .drop("_slot")
    )
