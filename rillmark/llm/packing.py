"""Pack tokenized documents into training sequences with little padding.

``tokenize_and_chunk`` produces token chunks, ``pack_chunks`` assigns them to sequences, and
``assemble_sequences`` concatenates their token IDs. Packing uses only chunk lengths, so the token IDs
can be omitted when only the packing plan is needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    repeat,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from rillmark.llm import batches
from rillmark.llm.columns import unique_column_name
from rillmark.llm.differencing import pack_windows
from rillmark.llm.tables import store
from rillmark.llm.tokens import ID_TYPE, WordEncoder, encode_strings, pack_ids

SEQUENCE_TOKENS = 4096
CHUNKS_PER_POOL = 2048


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    max_length: int = SEQUENCE_TOKENS,
    key: str = "doc_id",
    text: str = "text",
    *,
    word_by_word: bool = False,
) -> DataFrame:
    """Tokenize each full text, append ``eos_id``, and split the result only if it exceeds ``max_length``.

    Returns each chunk's key, ``start``, ``length``, ``doc_tokens`` and packed ``ids``; other columns are
    dropped. A null or empty text produces only the EOS token, and rows are not deduplicated.
    Set ``word_by_word`` for a tokenizer that discards whitespace: each distinct word is then encoded once.
    """

    def build_encoder(tokenizer_json: str) -> batches.MemoizedFunction:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return batches.MemoizedFunction(
            WordEncoder(tokenizer)
            if word_by_word
            else partial(encode_strings, tokenizer)
        )

    get_encoder = batches.broadcast_with_worker_cache(
        docs.sparkSession, Path(tokenizer_path).read_text("utf-8"), build_encoder
    )

    def encode(texts: pa.Array) -> pa.ListArray:
        if not word_by_word:
            return get_encoder()(texts)
        words = pc.ascii_split_whitespace(texts)
        return batches.concat_inner_lists(get_encoder()(words.flatten()), words)

    def generate_chunks(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for block in batches.get_block_slices(batch["text"]):
                yield _build_chunk_batch(
                    batch["key"][block],
                    encode(batch["text"][block]),
                    eos_id,
                    max_length,
                )

    texts = docs.select(
        col(key).alias("key"), batches.sanitize_text(text).alias("text")
    )
    schema = f"key {texts.dtypes[0][1]}, start bigint, length bigint, doc_tokens bigint, ids binary"
    return texts.mapInArrow(generate_chunks, schema).withColumnRenamed("key", key)


def pack_chunks(
    chunks: DataFrame,
    max_length: int = SEQUENCE_TOKENS,
    key: str = "doc_id",
    pool_pieces: int = CHUNKS_PER_POOL,
) -> DataFrame:
    """Add or replace each chunk's ``sequence_id`` and ``offset``. Chunks in a sequence are contiguous from 0.

    Chunks are hash-partitioned into pools of about ``pool_pieces``, regardless of source, and each pool is
    bin-packed with the differencing method. Sequence IDs are unique but may have gaps. The plan is
    deterministic unless a key is heavily skewed, in which case the hash is salted with the stored row position.
    """
    row_id_col = unique_column_name(chunks, "_serial")
    pool_col = unique_column_name(chunks, "_pool")
    chunks = chunks.drop("sequence_id", "offset")
    stored = store(
        chunks.withColumn(row_id_col, monotonically_increasing_id()), "pieces"
    )
    num_chunks, max_duplicates = (
        stored.groupBy(key, "start")
        .agg(count("*").alias("n"))
        .agg(F.sum("n"), F.max("n"))
        .first()
    )
    num_pools = (num_chunks or 0) // pool_pieces + 1
    salt = col(row_id_col) if 16 * (max_duplicates or 0) > pool_pieces else lit(0)

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([(name, "ascending") for name in (key, "start", "length")])
        lengths = pool["length"].to_numpy()
        sequences = [[index] for index in np.flatnonzero(lengths == max_length)]
        partial_indices = np.flatnonzero(lengths != max_length)
        sequences += [
            partial_indices[indices]
            for indices in pack_windows(lengths[partial_indices].tolist(), max_length)
        ]

        order = np.concatenate(sequences)
        chunk_counts = [len(indices) for indices in sequences]
        sequence_indices = np.repeat(np.arange(len(sequences)), chunk_counts)
        pool_offsets = batches.lengths_to_offsets(lengths[order])
        offsets = (
            pool_offsets[:-1]
            - pool_offsets[batches.lengths_to_offsets(chunk_counts)[sequence_indices]]
        )
        sequence_ids = sequence_indices * num_pools + pool[pool_col][0].as_py()
        packed = pool.take(order).drop_columns(pool_col)
        return packed.append_column(
            "sequence_id", pa.array(sequence_ids)
        ).append_column("offset", pa.array(offsets))

    pooled_chunks = stored.withColumn(
        pool_col, pmod(xxhash64(key, "start", salt), num_pools)
    ).drop(row_id_col)
    schema = (
        StructType(list(pooled_chunks.drop(pool_col).schema))
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return pooled_chunks.groupBy(pool_col).applyInArrow(pack_pool, schema)


def assemble_sequences(
    packed_chunks: DataFrame, pad_id: int, max_length: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return one row per sequence with its packed ``ids``, ``n_tokens`` before padding, and chunk start offsets.

    A sequence is padded to ``max_length`` unless its length is a power of two. The offsets in
    ``boundaries`` let a trainer mask cross-document attention.
    """
    chunks = sort_array(collect_list(struct("offset", "ids")))
    sequences = packed_chunks.groupBy("sequence_id").agg(
        chunks.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    pad_length = (
        when(bit_count("n_tokens") == 1, 0)
        .otherwise(max_length - col("n_tokens"))
        .cast("int")
    )
    padding = unhex(repeat(lit(np.array(pad_id, ID_TYPE).tobytes().hex()), pad_length))
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
    )
    return sequences.select(
        "sequence_id",
        concat(ids, padding).alias("ids"),
        "n_tokens",
        col("pieces.offset").alias("boundaries"),
    )


def _build_chunk_batch(
    keys: pa.Array, ids: pa.ListArray, eos_id: int, max_length: int
) -> pa.RecordBatch:
    token_counts = batches.list_lengths(ids).astype(np.int64)
    ids_with_eos = np.insert(ids.flatten().to_numpy(), np.cumsum(token_counts), eos_id)
    chunks_per_doc = token_counts // max_length + 1
    doc_indices = np.repeat(np.arange(len(ids)), chunks_per_doc)
    starts = (
        np.arange(len(doc_indices))
        - batches.lengths_to_offsets(chunks_per_doc)[doc_indices]
    ) * max_length
    doc_tokens = token_counts[doc_indices] + 1
    lengths = np.minimum(doc_tokens - starts, max_length)
    packed_ids = pack_ids(
        batches.to_list_array(ids_with_eos, batches.lengths_to_offsets(lengths))
    )
    return pa.record_batch(
        {
            "key": keys.take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_tokens,
            "ids": packed_ids,
        }
    )
