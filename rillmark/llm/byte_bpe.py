"""Byte-level BPE encoding and decoding of Arrow batches using the tokenizers library.

The library operates on characters, so each byte is mapped to a printable character. Decoding inverts that
mapping and concatenates the bytes before reading them as UTF-8, because a token may hold a partial character.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from tokenizers import Tokenizer, models, pre_tokenizers

from rillmark.llm import batches
from rillmark.llm.columns import unique_column_name
from rillmark.llm.tokens import encode_strings, pack_ids, unpack_ids

# Printable Latin-1 bytes map to themselves; the rest map to code points starting at 256.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
BYTE_TO_CHAR = {byte: chr(byte) for byte in _PRINTABLE_BYTES} | {
    byte: chr(256 + index) for index, byte in enumerate(_UNPRINTABLE_BYTES)
}
CHAR_TO_BYTE = {char: byte for byte, char in BYTE_TO_CHAR.items()}

# The last two UTF-8 bytes of each non-ASCII whitespace character.
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]


@dataclass(frozen=True)
class ByteBpe:
    """A BPE vocabulary, serialized for the tokenizers library with the standard byte-level pre-tokenizer."""

    definition: str

    @classmethod
    def from_ranks(cls, ranks: Mapping[bytes, int]) -> ByteBpe:
        """Build a vocabulary from token ranks. Any two tokens that concatenate to a third merge at its rank."""
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        vocabulary = {
            token.decode("latin-1").translate(BYTE_TO_CHAR): rank
            for token, rank in ranks.items()
        }
        merges = [
            (token[:split_index], token[split_index:])
            for token in sorted(vocabulary, key=vocabulary.get)
            for split_index in range(1, len(token))
            if token[:split_index] in vocabulary and token[split_index:] in vocabulary
        ]
        tokenizer = Tokenizer(models.BPE(vocabulary, merges, ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
        return cls(tokenizer.to_str())

    @classmethod
    def from_rank_file(cls, path: str) -> ByteBpe:
        """Load a vocabulary with one base64 token and its rank per line. Only the driver needs the file."""
        entries = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in entries}
        )


def encode(
    df: DataFrame,
    vocabulary: ByteBpe,
    text_col: str = "text",
    *,
    offsets: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize the full text, adding or replacing ``ids`` (packed token IDs, see ``tokens``) and ``n_tokens``.

    With ``offsets``, ``starts`` and ``ends`` give each token's code point range; a character split across
    tokens is included in each of their ranges. With ``round_trip``, the same worker decodes the IDs into
    ``decoded_bytes``. Null and empty texts produce no tokens, and special token strings are treated as
    ordinary text. Rows are encoded independently, and other columns are preserved.
    """
    get_codec = batches.broadcast_with_worker_cache(
        df.sparkSession, vocabulary.definition, _Codec
    )
    fields = {"ids": "binary", "n_tokens": "bigint"}
    if offsets:
        fields |= {"starts": "array<int>", "ends": "array<int>"}
    if round_trip:
        fields |= {"decoded_bytes": "binary"}

    def encode_block(texts: pa.Array) -> pa.StructArray:
        ids = get_codec().encode(texts)
        columns = [packed_ids := pack_ids(ids), ids.value_lengths().cast(pa.int64())]
        if offsets:
            columns += get_codec().character_ranges(texts, ids)
        if round_trip:
            columns.append(get_codec().decode(unpack_ids(packed_ids)))
        return pa.StructArray.from_arrays(columns, list(fields))

    encoded_col = unique_column_name(df, "_encoded")
    schema = ", ".join(f"{name} {data_type}" for name, data_type in fields.items())
    encoded_df = df.withColumn(
        encoded_col, batches.map_text_blocks(text_col, schema, encode_block)
    )
    return encoded_df.withColumns(
        {name: col(encoded_col)[name] for name in fields}
    ).drop(encoded_col)


def decode(
    df: DataFrame, vocabulary: ByteBpe, ids_col: Column | str = "ids"
) -> DataFrame:
    """Decode packed token IDs, adding or replacing ``decoded_bytes`` (exact bytes) and ``decoded`` (text).

    If the IDs were split mid-character, the bytes keep the partial sequence and the text shows U+FFFD.
    Out-of-vocabulary IDs also decode to U+FFFD, and null input decodes to empty output.
    """
    get_codec = batches.broadcast_with_worker_cache(
        df.sparkSession, vocabulary.definition, _Codec
    )

    def decode_batches(packed_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for packed_ids in packed_batches:
            for block in batches.get_block_slices(packed_ids):
                yield get_codec().decode(unpack_ids(packed_ids[block]))

    decoded_bytes = arrow_udf(decode_batches, "binary")(coalesce(ids_col, lit(b"")))
    decoded_df = df.withColumn("decoded_bytes", decoded_bytes)
    return decoded_df.withColumn(
        "decoded", make_valid_utf8(col("decoded_bytes").cast("string"))
    )


class _Codec:
    def __init__(self, definition: str):
        tokenizer = Tokenizer.from_str(definition)
        self._chunk_ids = batches.MemoizedFunction(
            lambda chunks: encode_strings(tokenizer, chunks)
        )
        id_to_bytes = {
            id_: bytes(map(CHAR_TO_BYTE.get, token))
            for token, id_ in tokenizer.get_vocab().items()
        }
        # The extra trailing entry is the fallback for all out-of-range IDs.
        self._token_bytes = pa.array(
            [id_to_bytes.get(id_, "�".encode()) for id_ in range(max(id_to_bytes) + 2)]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        chunks = _split_into_chunks(texts)
        return batches.concat_inner_lists(self._chunk_ids(chunks.flatten()), chunks)

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        tokens = self._token_bytes.take(
            np.minimum(ids.flatten().to_numpy(), len(self._token_bytes) - 1)
        )
        return pc.binary_join(
            batches.to_list_array(
                tokens, batches.lengths_to_offsets(batches.list_lengths(ids))
            ),
            b"",
        )

    def character_ranges(
        self, texts: pa.Array, ids: pa.ListArray
    ) -> list[pa.ListArray]:
        data, text_offsets = _get_utf8_buffers(texts)
        char_offsets = batches.lengths_to_offsets((data & 0xC0) != 0x80)
        token_offsets = batches.lengths_to_offsets(
            pc.binary_length(self._token_bytes).to_numpy()[ids.flatten().to_numpy()]
        )
        base_offsets = char_offsets[text_offsets][batches.owners(ids)]
        starts = char_offsets[token_offsets[:-1] + 1] - 1 - base_offsets
        ends = char_offsets[token_offsets[1:]] - base_offsets
        return [
            batches.to_list_array(bounds.astype(np.int32), ids.offsets.to_numpy())
            for bounds in (starts, ends)
        ]


def _get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts`` and their byte offsets."""
    data = b"".join(texts.cast(pa.binary()).to_pylist())
    return np.frombuffer(data, np.uint8), batches.lengths_to_offsets(
        pc.binary_length(texts).to_numpy()
    )


def _split_into_chunks(texts: pa.Array) -> pa.ListArray:
    """Split texts wherever a space or line feed follows a visible character.

    The pre-tokenizer pattern never matches or looks ahead across these boundaries, so the chunks
    (mostly single words) can be encoded independently and cached.
    """
    data, text_offsets = _get_utf8_buffers(texts)
    splits = (
        np.flatnonzero(((data[1:] == 0x20) | (data[1:] == 0x0A)) & (data[:-1] > 0x20))
        + 1
    )
    splits = splits[
        ~np.isin(
            data[splits - 2].astype(np.int32) << 8 | data[splits - 1],
            _UNICODE_SPACE_SUFFIXES,
        )
    ]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[splits] = is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    chunks = pa.StringArray.from_buffers(
        len(chunk_offsets) - 1, pa.py_buffer(chunk_offsets), pa.py_buffer(data)
    )
    return batches.to_list_array(chunks, np.searchsorted(chunk_offsets, text_offsets))
