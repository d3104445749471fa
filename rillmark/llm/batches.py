"""Utilities for processing Arrow batches of text in Spark tasks with bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from rillmark.llm.columns import null_to_empty

BLOCK_BYTES = 4 << 20
MEMO_CACHE_BYTES = 48 << 20

Data = TypeVar("Data")
Built = TypeVar("Built")


def sanitize_text(text: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD so Python can decode the text."""
    return null_to_empty(make_valid_utf8(text))


def get_block_slices(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> list[slice]:
    """Return slices of ``texts`` of about ``block_bytes`` each. Individual texts are never split."""
    byte_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    block_starts = np.flatnonzero(np.diff(byte_offsets // block_bytes, prepend=-1))
    return [
        slice(start, end)
        for start, end in pairwise([*block_starts.tolist(), len(texts)])
    ]


def map_text_blocks(
    text: Column | str,
    result_type: str,
    function: Callable[[pa.Array], pa.Array],
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``function`` to blocks of sanitized, non-null text using an Arrow UDF."""

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for block in get_block_slices(texts, block_bytes):
                yield function(texts[block])

    return arrow_udf(map_batches, result_type)(sanitize_text(text))


def broadcast_with_worker_cache(
    spark: SparkSession, data: Data, factory: Callable[[Data], Built]
) -> Callable[[], Built]:
    """Broadcast ``data`` of bounded size and return a getter that calls ``factory(data)`` once per worker."""
    broadcast_var = spark.sparkContext.broadcast({"data": data})

    def get_or_build() -> Built:
        cache = broadcast_var.value
        if "built" not in cache:
            cache["built"] = factory(cache["data"])
        return cache["built"]

    return get_or_build


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def list_lengths(lists: pa.ListArray) -> np.ndarray:
    return np.diff(lists.offsets.to_numpy())


def owners(lists: pa.ListArray) -> np.ndarray:
    """Return the parent list index of each flattened element."""
    return np.repeat(np.arange(len(lists)), list_lengths(lists))


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def concat_inner_lists(inner: pa.ListArray, outer: pa.ListArray) -> pa.ListArray:
    """Concatenate the inner lists for each outer list, given one inner list per flattened element of ``outer``."""
    return to_list_array(
        inner.flatten(),
        lengths_to_offsets(list_lengths(inner))[
            lengths_to_offsets(list_lengths(outer))
        ],
    )


def filter_list_elements(lists: pa.ListArray, mask: pa.BooleanArray) -> pa.ListArray:
    filtered_offsets = lengths_to_offsets(mask.to_numpy(zero_copy_only=False))
    return to_list_array(
        lists.flatten().filter(mask),
        filtered_offsets[lengths_to_offsets(list_lengths(lists))],
    )


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text on ASCII whitespace, dropping empty strings."""
    parts = pc.ascii_split_whitespace(texts)
    return filter_list_elements(parts, pc.not_equal(parts.flatten(), ""))


class MemoizedFunction:
    """A vectorized string function that caches its result for each distinct string.

    Most words in a corpus are repeats, so nearly all lookups are cache hits. When the cache exceeds
    ``limit_bytes``, the newer half is evicted, because common words tend to appear first.
    """

    def __init__(
        self,
        function: Callable[[pa.Array], pa.Array],
        limit_bytes: int = MEMO_CACHE_BYTES,
    ):
        self._function = function
        self._limit_bytes = limit_bytes
        self._keys = pa.array([], pa.string())
        self._values = function(self._keys)

    def __call__(self, strings: pa.Array) -> pa.Array:
        encoded = strings.cast(pa.string()).dictionary_encode()
        distinct = encoded.dictionary
        matches = pc.index_in(self._keys, distinct).fill_null(-1).to_numpy()
        cache_indices = np.full(len(distinct), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        cache_misses = distinct.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._keys) + np.arange(
            len(cache_misses)
        )

        keys = pa.concat_arrays([self._keys, cache_misses])
        values = pa.concat_arrays([self._values, self._function(cache_misses)])
        num_retained = (
            len(keys)
            if keys.nbytes + values.nbytes <= self._limit_bytes
            else len(keys) // 2
        )
        self._keys, self._values = keys[:num_retained], values[:num_retained]
        return values.take(cache_indices).take(encoded.indices)
