"""Sinks for serving results from a key-value store.

A job represents its output as entries: rows of ``structure``, ``store_key``, ``member`` and
``value``. Entries hold absolute values rather than deltas, so writes are idempotent. Only channel
messages can be delivered more than once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import groupby
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from rillmark.operators.user_code import transform_partitions
from rillmark.plans.sizing import get_parallelism
from rillmark.sinks.tables import KeyedTable

ENTRY_SCHEMA = "structure string, store_key string, member string, value string"
STRING = "string"
HASH = "hash"
LIST = "list"
SET = "set"
SORTED_SET = "sorted_set"
HYPERLOGLOG = "hyperloglog"
CHANNEL = "channel"


def _build_entries(
    df: DataFrame,
    structure: str,
    key: Column,
    member: Column | None,
    value: Column | None,
) -> DataFrame:
    columns = {
        "structure": lit(structure),
        "store_key": key,
        "member": member,
        "value": value,
    }
    return df.select(
        *[lit(column).cast("string").alias(name) for name, column in columns.items()]
    )


def string_entries(df: DataFrame, key: Column, value: Column) -> DataFrame:
    return _build_entries(df, STRING, key, None, value)


def hash_entries(df: DataFrame, key: Column, field: Column, value: Column) -> DataFrame:
    return _build_entries(df, HASH, key, field, value)


def list_entries(
    df: DataFrame, key: Column, position: Column, item: Column
) -> DataFrame:
    """Build list entries. Positions must be zero-based and contiguous."""
    return _build_entries(df, LIST, key, position, item)


def set_entries(df: DataFrame, key: Column, member: Column) -> DataFrame:
    return _build_entries(df, SET, key, member, None).distinct()


def sorted_set_entries(
    df: DataFrame, key: Column, member: Column, score: Column
) -> DataFrame:
    """Build sorted set entries. A null score removes the member."""
    return _build_entries(df, SORTED_SET, key, member, score)


def hyperloglog_entries(df: DataFrame, key: Column, item: Column) -> DataFrame:
    return _build_entries(df, HYPERLOGLOG, key, item, None).distinct()


def channel_entries(
    df: DataFrame, channel: Column, message_id: Column, message: Column
) -> DataFrame:
    return _build_entries(df, CHANNEL, channel, message_id, message)


class FolderStore(KeyedTable):
    """A key-value store backed by a table in shared storage, for running jobs without a server."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, ENTRY_SCHEMA, ["structure", "store_key", "member"]
        )

    def read(self) -> DataFrame:
        return (
            super()
            .read()
            .where((col("structure") != SORTED_SET) | col("value").isNotNull())
        )


REDIS_COMMANDS: dict[str, Callable[[Any, str, str, str], object]] = {
    STRING: lambda client, key, member, value: client.set(key, value),
    HASH: lambda client, key, member, value: client.hset(key, member, value),
    LIST: lambda client, key, member, value: client.rpush(key, value),
    SET: lambda client, key, member, value: client.sadd(key, member),
    SORTED_SET: lambda client, key, member, value: (
        client.zrem(key, member)
        if value is None
        else client.zadd(key, {member: float(value)})
    ),
    HYPERLOGLOG: lambda client, key, member, value: client.pfadd(key, member),
    CHANNEL: lambda client, key, member, value: client.publish(key, value),
}


class RedisStore:
    """Writes entries to Redis from parallel tasks.

    ``connect`` is called in each task and must return a client compatible with the ``redis``
    package, so the caller controls connection pooling, clustering and credentials.
    """

    def __init__(
        self,
        connect: Callable[[], Any],
        *,
        connections: int | None = None,
        commands_per_trip: int = 1000,
    ):
        self.connect = connect
        self.connections = connections
        self.commands_per_trip = commands_per_trip

    def write(self, df: DataFrame, batch_id: int) -> None:
        # Lists must be appended to in order over one connection. Other structures are also partitioned by member.
        is_list = col("structure") == LIST
        sorted_df = df.repartition(
            self.connections or get_parallelism(df.sparkSession),
            "store_key",
            when(~is_list, col("member")),
        ).sortWithinPartitions(
            "structure", "store_key", col("member").try_cast("bigint")
        )
        entries_df = sorted_df.select("structure", "store_key", "member", "value")
        transform_partitions(entries_df, self._send, "sent bigint").write.format(
            "noop"
        ).mode("append").save()

    def _send(self, entries: Iterable[tuple]) -> list[tuple]:
        client = self.connect()
        try:
            pipeline, sent_count = client.pipeline(transaction=False), 0
            for (structure, key), key_entries in groupby(
                entries, key=lambda entry: entry[:2]
            ):
                list_length = client.llen(key) if structure == LIST else None
                for _, _, member, value in key_entries:
                    if list_length is not None and int(member) < list_length:
                        continue
                    REDIS_COMMANDS[structure](pipeline, key, member, value)
                    sent_count += 1
                    if sent_count % self.commands_per_trip == 0:
                        pipeline.execute()
            pipeline.execute()
            return [(sent_count,)]
        finally:
            client.close()
