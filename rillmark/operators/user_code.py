"""Run user-defined Python code on large tables.

Rows are sent to Python in Arrow batches and streamed through the user code, so memory use doesn't
depend on partition or group size. Prefer Spark's built-in functions where possible: these operators
are for logic that the built-ins can't express.
"""

from __future__ import annotations

import pickle
from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain, groupby, islice, repeat
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_millis
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rillmark.functions.times import bucket_start

ARROW_BATCH_ROWS = 10_000
MOST_OPEN_ACCUMULATORS = 100_000


def transform_partitions(
    rows: DataFrame,
    transform: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``transform`` to each partition, passed as a lazy iterator of plain tuples."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record
            for batch in batches
            for record in zip(*map(_to_python_values, batch.columns))
        )
        results = iter(transform(records))
        while chunk := list(islice(results, ARROW_BATCH_ROWS)):
            yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    return rows.mapInArrow(process_batches, schema)


def _to_python_values(column: pa.Array) -> list:
    """Convert an Arrow array to a Python list, using pandas for types where that is faster and lossless."""
    if any(
        is_type(column.type)
        for is_type in (pa.types.is_integer, pa.types.is_string, pa.types.is_decimal)
    ):
        return column.to_pandas(
            integer_object_nulls=True, deduplicate_objects=False
        ).tolist()
    return column.to_pylist()


def extend_schema(rows: DataFrame, columns: Sequence[str], added: str) -> StructType:
    """Build a schema from the named columns of ``rows``, made nullable, plus the fields in the DDL string ``added``."""
    return StructType(
        [*rows.select(*columns).schema.toNullable(), *StructType.fromDDL(added)]
    )


def flat_map_rows(
    rows: DataFrame,
    expand: Callable[..., Iterable[tuple]],
    schema: str,
    *,
    setup: Callable[[], Any] | None = None,
) -> DataFrame:
    """Map each row to the zero or more tuples returned by ``expand(row)``.

    Rows are passed as named tuples. ``setup`` runs once per task, and its result is passed to
    ``expand`` as a second argument.
    """
    column_names = rows.columns

    def transform(records: Iterator[tuple]) -> Iterator[tuple]:
        make_row = namedtuple("Row", column_names, rename=True)._make
        resources = () if setup is None else (setup(),)
        for record in records:
            yield from expand(make_row(record), *resources)

    return transform_partitions(rows, transform, schema)


def map_rows(
    rows: DataFrame,
    function: Callable[..., tuple],
    schema: str,
    *,
    keep: Callable[[tuple], bool] | None = None,
    setup: Callable[[], Any] | None = None,
) -> DataFrame:
    """Filter rows with the ``keep`` predicate and map each to a tuple with ``function``; see ``flat_map_rows``."""

    def filter_and_map(row: tuple, *resources: Any) -> tuple[tuple, ...]:
        return (function(row, *resources),) if keep is None or keep(row) else ()

    return flat_map_rows(rows, filter_and_map, schema, setup=setup)


def map_batches(
    rows: DataFrame,
    function: Callable[..., pa.RecordBatch],
    schema: str,
    *,
    setup: Callable[[], Any] | None = None,
) -> DataFrame:
    """Apply ``function`` to each Arrow batch. For vectorized code, this is much faster than mapping rows."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        resources = () if setup is None else (setup(),)
        return (function(batch, *resources) for batch in batches)

    return rows.mapInArrow(process_batches, schema)


@dataclass(frozen=True)
class UserAggregate:
    """A user-defined aggregate. ``finish`` returns a tuple matching the DDL string ``schema``."""

    start: Callable[[], Any]
    add: Callable[[Any, Any], Any]
    merge: Callable[[Any, Any], Any]
    finish: Callable[[Any], tuple]
    schema: str


def apply_user_aggregate(
    rows: DataFrame, keys: Sequence[str], value: str, aggregate: UserAggregate
) -> DataFrame:
    """Apply a user-defined aggregate to the ``value`` column per key.

    Each task pre-aggregates its own rows and only the accumulators are shuffled and merged, so the
    work for a hot key is spread across all tasks that read it.
    """
    return finalize_accumulators(
        accumulate(rows, keys, value, aggregate), keys, aggregate
    )


def accumulate(
    rows: DataFrame, keys: Sequence[str], value: str, aggregate: UserAggregate
) -> DataFrame:
    """Pre-aggregate rows into pickled accumulators, possibly several per key, without a shuffle."""

    def transform(records: Iterator[tuple]) -> Iterator[tuple]:
        accumulators: dict[tuple, Any] = {}
        for record in records:
            key = record[:-1]
            accumulator = (
                accumulators[key] if key in accumulators else aggregate.start()
            )
            accumulators[key] = aggregate.add(accumulator, record[-1])
            if len(accumulators) >= MOST_OPEN_ACCUMULATORS:
                yield from _flush_accumulators(accumulators)
        yield from _flush_accumulators(accumulators)

    return transform_partitions(
        rows.select(*keys, value),
        transform,
        extend_schema(rows, keys, "_partial binary"),
    )


def finalize_accumulators(
    partials: DataFrame, keys: Sequence[str], aggregate: UserAggregate
) -> DataFrame:
    """Merge ``accumulate`` output into one final result per key."""

    def transform(records: Iterator[tuple]) -> Iterator[tuple]:
        for key, group in groupby(records, key=lambda record: record[:-1]):
            yield *key, *aggregate.finish(
                reduce(
                    aggregate.merge, (pickle.loads(partial[-1]) for partial in group)
                )
            )

    sorted_df = (
        partials.select(*keys, "_partial")
        .repartition(*keys)
        .sortWithinPartitions(*keys)
    )
    return transform_partitions(
        sorted_df, transform, extend_schema(partials, keys, aggregate.schema)
    )


def _flush_accumulators(accumulators: dict[tuple, Any]) -> Iterator[tuple]:
    while accumulators:
        key, accumulator = accumulators.popitem()
        yield *key, pickle.dumps(accumulator)


@dataclass(frozen=True)
class WindowFunction:
    """A user-defined ``function(key, (start_ms, end_ms), rows)`` returning tuples that match the DDL string ``schema``.

    ``rows`` lazily yields every row of the window as a named tuple of ``columns``, in ascending order.
    Duplicate rows are collapsed before the shuffle, so a skewed window shuffles only its distinct rows.
    With ``merged``, the function also receives each distinct row once, with its count in ``copies``.
    """

    function: Callable[[tuple, tuple[int, int], Iterator[tuple]], Iterable[tuple]]
    columns: Sequence[str]
    schema: str
    merged: bool = False

    def apply(self, counted: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Apply the function to rows with ``copies`` and millisecond ``window_start`` and ``window_end`` columns."""
        window_keys = [*keys, "window_start", "window_end"]
        key_count = len(window_keys)

        def transform(records: Iterator[tuple]) -> Iterator[tuple]:
            make_row = namedtuple(
                "Row",
                [*self.columns, "copies"] if self.merged else self.columns,
                rename=True,
            )._make
            for (*key, start, end), group in groupby(
                records, key=lambda record: record[:key_count]
            ):
                if self.merged:
                    rows = (make_row(record[key_count:]) for record in group)
                else:
                    rows = chain.from_iterable(
                        repeat(make_row(record[key_count:-1]), record[-1])
                        for record in group
                    )
                for result in self.function(tuple(key), (start, end), rows):
                    yield *key, start, end, *result

        distinct_df = counted.groupBy(*window_keys, *self.columns).agg(F.sum("copies"))
        sorted_df = distinct_df.repartition(*window_keys).sortWithinPartitions(
            *window_keys, *self.columns
        )
        return transform_partitions(
            sorted_df, transform, extend_schema(sorted_df, window_keys, self.schema)
        )


def process_windows(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    size_ms: int,
    function: WindowFunction,
) -> DataFrame:
    """Apply a function per key and tumbling window, returning the keys, ``window_start`` and its output columns."""
    start = bucket_start(col(time), size_ms)
    windowed_df = rows.withColumns(
        {"window_start": start, "window_end": start + size_ms, "copies": lit(1)}
    )
    result_df = function.apply(windowed_df, keys).drop("window_end")
    return result_df.withColumn("window_start", timestamp_millis("window_start"))
