"""Utilities for token ids and tokenizer files.

Token ids are packed into a binary value of little-endian unsigned 32-bit integers. Training data loaders
memory-map this layout, and Spark can transfer it without per-element serialization.
"""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    conv,
    lit,
    regexp_extract_all,
    substring,
    transform,
)
from tokenizers import Tokenizer

from rillmark.llm import batches

ID_TYPE = np.dtype("<u4")
# Encode in small blocks, because the tokenizer's output is hundreds of times larger than the input text.
_ENCODE_BLOCK_BYTES = 1 << 15
_WORDS_PER_STRING = 50


def get_tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return str(Path(folder) / filename)


def packed_ids_to_array(packed: Column) -> Column:
    """Convert a column of packed token ids to an array of integers."""

    def parse_little_endian(digits: Column) -> Column:
        return conv(
            concat(*[substring(digits, start, 2) for start in (7, 5, 3, 1)]), 16, 10
        ).cast("bigint")

    return transform(
        regexp_extract_all(F.hex(packed), lit(".{8}"), 0), parse_little_endian
    )


def encode_strings(tokenizer: Tokenizer, strings: pa.Array) -> pa.ListArray:
    """Encode each string as token ids, without special tokens. Tokenizer parallelism is off by default."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    list_type, chunks = pa.list_(pa.uint32()), []
    for block in batches.get_block_slices(strings, _ENCODE_BLOCK_BYTES):
        encodings = tokenizer.encode_batch_fast(
            strings[block].to_pylist(), add_special_tokens=False
        )
        chunks.append(pa.array([encoding.ids for encoding in encodings], list_type))
    return pa.chunked_array(chunks, list_type).combine_chunks()


class WordEncoder:
    """A faster ``encode_strings`` for single words, for tokenizers that drop whitespace and mark word ends.

    The tokenizer has a fixed overhead per string, so alphabetic words are concatenated, encoded together
    and split at the end-of-word tokens. Every word produces at least one such token, so if the token and
    word counts match, every word produced exactly one.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        vocabulary = tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                id_
                for token, id_ in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True

    def __call__(self, words: pa.Array) -> pa.ListArray:
        is_alpha = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
        alpha_words = words.filter(is_alpha)
        chunks = [
            self._encode_plain(alpha_words[block])
            for block in batches.get_block_slices(alpha_words, _ENCODE_BLOCK_BYTES)
        ]
        ids = pa.concat_arrays(
            [encode_strings(self._tokenizer, words.filter(~is_alpha)), *chunks]
        )
        return ids.take(np.argsort(np.argsort(is_alpha, kind="stable")))

    def _encode_plain(self, words: pa.Array) -> pa.ListArray:
        offsets = np.append(np.arange(0, len(words), _WORDS_PER_STRING), len(words))
        ids = encode_strings(
            self._tokenizer, pc.binary_join(batches.to_list_array(words, offsets), " ")
        ).flatten()
        word_ends = np.flatnonzero(self._ends_word[ids.to_numpy()]) + 1
        if len(word_ends) != len(words):
            return encode_strings(self._tokenizer, words)
        return batches.to_list_array(ids, np.append(0, word_ends))


def pack_ids(ids: pa.ListArray) -> pa.BinaryArray:
    offsets = (
        batches.lengths_to_offsets(batches.list_lengths(ids)) * ID_TYPE.itemsize
    ).astype(np.int32)
    data = ids.flatten().to_numpy().astype(ID_TYPE, copy=False)
    return pa.Array.from_buffers(
        pa.binary(), len(ids), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def unpack_ids(packed: pa.Array) -> pa.ListArray:
    counts, remainders = np.divmod(
        pc.binary_length(packed).to_numpy(), ID_TYPE.itemsize
    )
    if remainders.any():
        raise ValueError("packed ids must be four bytes each")
    return batches.to_list_array(
        np.frombuffer(b"".join(packed.to_pylist()), ID_TYPE),
        batches.lengths_to_offsets(counts),
    )
