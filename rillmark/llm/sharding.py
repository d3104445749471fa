"""Sharding by weighted rendezvous hashing.

See Schindelhauer and Schomaker, "Weighted Distributed Hash Tables", SPAA 2005. For each shard, the record
key and shard id are hashed to an exponential waiting time whose rate is the shard's weight. The record
is assigned to the shard with the shortest time, so adding, removing or reweighting one shard only moves
records into or out of that shard.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    col,
    lit,
    log,
    shiftright,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
    zip_with,
)

from rillmark.llm.positions import with_row_index

# Either a count of equally weighted shards or a mapping from shard id to weight.
Shards = int | Mapping[int, float]


def shard_for_key(key: Column | str, shards: Shards) -> Column:
    """Return the shard for a key. Keys are hashed as strings, so widening an id's type doesn't change its shard.

    Null is a valid key, equal keys map to the same shard, and ties go to the lowest shard id.
    """
    weights = (
        dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else dict(shards)
    )
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError(
            "there must be a shard, and every weight must be positive and finite"
        )

    def score_shard(shard: Column, weight: Column) -> Column:
        uniform = (
            shiftrightunsigned(xxhash64(_key_hash(key), shard), 12) + 0.5
        ) / 2.0**52
        return struct((-log(uniform) / weight).alias("wait"), shard.alias("shard"))

    scores = zip_with(
        lit(list(weights)),
        lit([float(weight) for weight in weights.values()]),
        score_shard,
    )
    return array_min(scores)["shard"]


def assign_shards(
    df: DataFrame, shards: Shards, key: str = "doc_id", range_bits: int = 10
) -> DataFrame:
    """Add or replace ``shard`` and ``slot``, a contiguous zero-based row index within each shard.

    Slots are ordered by a hash of the whole row, giving each shard a reproducible pseudorandom order.
    Each shard is indexed in ``2 ** range_bits`` hash ranges in parallel, so neither a whole shard nor a
    skewed key (including null) ends up in a single task. Duplicate rows get adjacent slots.
    """
    sharded = df.drop("slot").withColumn("shard", shard_for_key(key, shards))
    row_hash = xxhash64(to_json(struct(sharded["*"]), {"timeZone": "UTC"}))
    indexed = with_row_index(
        sharded, "shard", shiftright(row_hash, 64 - range_bits), [row_hash], "slot"
    )
    return indexed.withColumn("slot", col("slot.index"))


def plan_resharding(
    df: DataFrame, before: Shards, after: Shards, key: str = "doc_id"
) -> DataFrame:
    """Return the rows whose shard differs between two layouts, with ``from_shard`` and ``to_shard``."""
    assignments = df.withColumns(
        {
            "from_shard": shard_for_key(key, before),
            "to_shard": shard_for_key(key, after),
        }
    )
    return assignments.where("from_shard != to_shard")


def write_shards(df: DataFrame, shards: Shards, path: str, key: str = "doc_id") -> None:
    """Write Parquet partitioned by shard to a new path. Spark splits large shards across multiple write tasks."""
    df.withColumn("shard", shard_for_key(key, shards)).hint(
        "rebalance", "shard"
    ).write.partitionBy("shard").parquet(path)


def _key_hash(key: Column | str) -> Column:
    return xxhash64((col(key) if isinstance(key, str) else key).cast("string"))
