"""Parquet tables that store each micro-batch in its own folder.

Each batch folder is committed atomically and never rewritten, which makes these sinks exactly-once.
``before`` returns the table as it was when a batch first ran, so a job can also use these tables
as a state store and retry a batch safely.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit, max_by, xxhash64
from pyspark.sql.types import LongType, StructField, StructType

from rillmark.operators.joins import null_safe_semi_join
from rillmark.operators.measures import Measures, merge_partials
from rillmark.operators.unions import union_all
from rillmark.plans.sizing import MIN_TASK_BYTES, estimate_size_bytes
from rillmark.storage import SharedPath

SEED_BATCH = -1
COMPACT_EVERY = 16
REVISION = "_revision"
KEY_HASH = "_key_hash"
# A lookup reads one page of LOOKUP_PAGE_ROWS rows per key. Above MAX_LOOKUP_KEYS, it falls back to a table scan.
LOOKUP_PAGE_ROWS = 128
MAX_LOOKUP_KEYS = 500
# Larger writes are range-partitioned so that their files hold disjoint keys and a lookup reads only one file.
MAX_BYTES_WITHOUT_RANGE_PARTITIONING = 4 * 2**20


class TableVersion(NamedTuple):
    """A table folder holding one write, compacted with all earlier versions of a lower ``level``."""

    batch_id: int
    amendment: int = 0
    level: int = 0

    @property
    def folder_name(self) -> str:
        amendment = f".{self.amendment}" if self.amendment else ""
        level = f".level{self.level}" if self.level else ""
        return f"batch={self.batch_id}{amendment}{level}"

    @classmethod
    def parse(cls, name: str) -> TableVersion | None:
        match = re.fullmatch(r"batch=(-?\d+)(?:\.(\d+))?(?:\.level(\d+))?", name)
        return match and cls(*map(int, match.groups("0")))


class AppendTable:
    """An append-only table. If no schema is declared, it is taken from the first write.

    With ``compact_every``, that many folders at one level are compacted into one at the next, so the
    folder count and write amplification both grow logarithmically with the number of batches. Enable
    compaction for tables that a job reads in every batch, but not for streaming sources.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        *,
        compact_every: int | None = None,
    ):
        self.spark = spark
        self.compact_every = compact_every
        self.folder = SharedPath(spark, path)
        self.schema = StructType.fromDDL(schema) if schema else self._saved_schema()
        self._created: dict[TableVersion, SharedPath] = {}

    def write(self, df: DataFrame, batch_id: int) -> None:
        self._add(df, TableVersion(batch_id))

    def seed(self, df: DataFrame) -> None:
        """Write the table's initial rows. Only the first call takes effect."""
        self.write(df, SEED_BATCH)

    def amend(self, df: DataFrame) -> None:
        """Write rows from outside the stream, versioned between the latest batch and the next."""
        latest = max(self._versions(), default=TableVersion(SEED_BATCH))
        self._add(df, TableVersion(latest.batch_id, latest.amendment + 1))

    def read(self) -> DataFrame:
        """Return the current contents of the table."""
        return self._load(self._versions())

    def before(self, batch_id: int) -> DataFrame | None:
        """Return the table as it was before ``batch_id``, or None if nothing had been written."""
        versions = self._versions(TableVersion(batch_id))
        return self._load(versions) if versions else None

    def _versions(self, before: TableVersion | None = None) -> list[TableVersion]:
        """Return the table's active versions, newest first."""
        active: list[TableVersion] = []
        for version in sorted(
            filter(None, map(TableVersion.parse, self.folder.children())), reverse=True
        ):
            if (before is None or version < before) and (
                not active or version.level >= active[-1].level
            ):
                active.append(version)
        return active

    def _add(self, df: DataFrame, version: TableVersion) -> None:
        if self.schema is None:
            self.schema = df.schema.toNullable()
            (self.folder / "_schema.json").write_json(self.schema.jsonValue())
        stored_df = self._as_stored(
            df.select(*self.schema.names).to(self.schema), version
        )
        if self.compact_every:
            stored_df, version = self._compacted(stored_df, version)
        folder = self.folder / version.folder_name
        if not folder.create_once(self._writer(stored_df).parquet):
            self._check_is_repeat(version)
        elif self.compact_every:
            self._created[version] = folder

    def _check_is_repeat(self, version: TableVersion) -> None:
        """Raise if the table contains a batch later than ``version``.

        Only the latest batch is ever retried. Skipping an earlier one would silently lose its rows.
        """
        if self._versions()[0].batch_id > version.batch_id:
            raise RuntimeError(
                f"{self.folder} holds later batches than {version.batch_id}: is the checkpoint new?"
            )

    def _compacted(
        self, stored_df: DataFrame, version: TableVersion
    ) -> tuple[DataFrame, TableVersion]:
        """Compact a write with the versions of each level it fills, cascading up from level 0."""
        prior_versions, level = self._versions(version), 0
        while sum(prior.level == level for prior in prior_versions) >= max(
            self.compact_every - 1, 1
        ):
            level += 1
        if level == 0:
            return stored_df, version
        self._discard_all_but(prior_versions, version)
        lower_levels_df = self._scan(
            [prior for prior in prior_versions if prior.level < level]
        )
        return self._merged(stored_df.unionByName(lower_levels_df)), version._replace(
            level=level
        )

    def _discard_all_but(
        self, retained_versions: Sequence[TableVersion], before: TableVersion
    ) -> None:
        """Delete this run's superseded versions. Cleanup lags by one compaction so that readers can finish."""
        for version in list(self._created):
            if version < before and version not in retained_versions:
                self._created.pop(version).discard()

    def _saved_schema(self) -> StructType | None:
        schema_file = self.folder / "_schema.json"
        return (
            StructType.fromJson(schema_file.read_json())
            if schema_file.exists()
            else None
        )

    def _scan(
        self, versions: Sequence[TableVersion], *extra_fields: StructField
    ) -> DataFrame:
        folders = [f"{self.folder}/{version.folder_name}" for version in versions]
        return self.spark.read.schema(
            StructType([*self._stored_schema(), *extra_fields])
        ).parquet(*folders)

    def _stored_schema(self) -> StructType:
        return self.schema

    def _as_stored(self, df: DataFrame, version: TableVersion) -> DataFrame:
        return df

    def _writer(self, stored_df: DataFrame) -> DataFrameWriter:
        return stored_df.write

    def _merged(self, stored_df: DataFrame) -> DataFrame:
        return stored_df.hint("rebalance")

    def _load(self, versions: Sequence[TableVersion]) -> DataFrame:
        return self._scan(versions)


class SnapshotTable(AppendTable):
    """A table that holds only the latest write. Suitable for small state, such as open windows."""

    def __init__(self, spark: SparkSession, path: str, schema: str | None = None):
        super().__init__(spark, path, schema, compact_every=1)

    def _versions(self, before: TableVersion | None = None) -> list[TableVersion]:
        return super()._versions(before)[:1]

    def _compacted(
        self, stored_df: DataFrame, version: TableVersion
    ) -> tuple[DataFrame, TableVersion]:
        self._discard_all_but(self._versions(version), version)
        return stored_df, version


class ClusteredTable(AppendTable):
    """A table whose files are sorted by the hash of ``keys``, so that lookups can use Parquet's page index."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: str | None = None,
        compact_every: int = COMPACT_EVERY,
    ):
        super().__init__(spark, path, schema, compact_every=compact_every)
        self.keys = keys

    def matching(self, df: DataFrame, batch_id: int) -> DataFrame | None:
        """Return the result of ``before``, filtered to the keys in ``df``.

        ``df`` may be evaluated more than once and should be cached.
        """
        versions = self._versions(TableVersion(batch_id))
        if not versions or not self.keys:
            return self.before(batch_id)
        keys_df = df.select(
            *[col(key).cast(self.schema[key].dataType) for key in self.keys]
        )
        stored_df = self._scan(versions, StructField(KEY_HASH, LongType()))
        if estimate_size_bytes(stored_df) > MIN_TASK_BYTES:
            # If there are too many hashes, a low-cardinality leading key, such as a day, can still prune files.
            for name, expr in (
                (KEY_HASH, xxhash64(*self.keys)),
                (self.keys[0], self.keys[0]),
            ):
                values = [
                    value
                    for (value,) in keys_df.select(expr)
                    .distinct()
                    .take(MAX_LOOKUP_KEYS + 1)
                ]
                if len(values) <= MAX_LOOKUP_KEYS and None not in values:
                    stored_df = stored_df.where(col(name).isin(values))
                    break
        return null_safe_semi_join(stored_df.drop(KEY_HASH), keys_df, self.keys)

    def _writer(self, stored_df: DataFrame) -> DataFrameWriter:
        if not self.keys:
            return stored_df.write
        hashed_df = stored_df.withColumn(KEY_HASH, xxhash64(*self.keys))
        if estimate_size_bytes(stored_df) > MAX_BYTES_WITHOUT_RANGE_PARTITIONING:
            hashed_df = hashed_df.repartitionByRange(KEY_HASH)
        return hashed_df.sortWithinPartitions(KEY_HASH).write.option(
            "parquet.page.row.count.limit", LOOKUP_PAGE_ROWS
        )


class PartialAggregateTable(ClusteredTable):
    """Stores any number of partial aggregates per key and merges them during compaction.

    Each batch writes only its own partial aggregates, so write cost does not grow with state size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        measures: Measures,
        compact_every: int = COMPACT_EVERY,
    ):
        super().__init__(spark, path, keys, compact_every=compact_every)
        self.measures = measures

    def read(self) -> DataFrame:
        """Return one merged aggregate per key. ``before`` leaves merging to its caller, which shuffles anyway."""
        return self._merged(super().read())

    def totals_with(self, partials_df: DataFrame, batch_id: int) -> DataFrame:
        """Merge a batch's partial aggregates with prior state and return the running totals for its keys."""
        return merge_partials(
            union_all(partials_df, self.matching(partials_df, batch_id)),
            self.keys,
            self.measures,
        )

    def _merged(self, stored_df: DataFrame) -> DataFrame:
        return merge_partials(stored_df, self.keys, self.measures).to(self.schema)


class KeyedTable(AppendTable):
    """An upsert table that keeps the latest row per key, treating null as a regular key value.

    Each write must have one row per key and stores only those rows. Versions are merged on read and
    compacted periodically. A row matching the SQL condition ``deleted_when`` is a tombstone for its key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        compact_every: int = COMPACT_EVERY,
        deleted_when: str = "false",
    ):
        super().__init__(spark, path, schema, compact_every=compact_every)
        self.keys, self.deleted_when = keys, deleted_when

    def _stored_schema(self) -> StructType:
        return StructType([*self.schema, StructField(REVISION, LongType())])

    def _as_stored(self, df: DataFrame, version: TableVersion) -> DataFrame:
        return df.withColumn(
            REVISION, lit((version.batch_id << 20) + version.amendment).cast("bigint")
        )

    def _merged(self, stored_df: DataFrame) -> DataFrame:
        latest_values = [
            max_by(name, REVISION).alias(name)
            for name in stored_df.columns
            if name not in self.keys
        ]
        return stored_df.groupBy(*self.keys).agg(*latest_values)

    def _load(self, versions: Sequence[TableVersion]) -> DataFrame:
        stored_df = self._scan(versions)
        latest_df = (
            self._merged(stored_df) if len(versions) > 1 else stored_df
        ).select(*self.schema.names)
        return latest_df.where(f"({self.deleted_when}) IS NOT TRUE")
