from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from rillmark.llm.differencing import pack_windows, partition
from rillmark.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from rillmark.llm.queries import packing_plan, plan_sequences
from rillmark.llm.tables import read_table
from rillmark.llm.tokens import get_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    create_df,
    with_conflicting_columns,
)

pytestmark = pytest.mark.side_by_side

TOKENIZER = "word_bpe_49k.json"


def reference_token_ids(texts, tokenizer_name=TOKENIZER) -> list[bytes]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [np.array([*encoding.ids, 2], "<u4").tobytes() for encoding in encodings]


def validate_bin_loads(chunks, capacity) -> Counter:
    loads = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == loads[chunk.sequence_id]
        loads[chunk.sequence_id] += chunk.length
    assert max(loads.values()) <= capacity
    return loads


def test_differencing_matches_dense_tuple_reference():
    rng = random.Random(0)
    for num_bins in range(1, 12):
        sizes = [rng.randrange(1, 10**9) for _ in range(40)]
        tuples = [[size] + [0] * (num_bins - 1) for size in sizes]
        while len(tuples) > 1:
            tuples.sort(key=lambda loads: max(loads) - min(loads))
            tuples.append(
                [
                    a + b
                    for a, b in zip(
                        sorted(tuples.pop()), sorted(tuples.pop(), reverse=True)
                    )
                ]
            )
        bins = partition(sizes, num_bins)
        assert [sum(sizes[item] for item in items) for _, items in bins] == sorted(
            tuples[0], reverse=True
        )


def test_bin_count_increases_until_all_items_fit():
    assert [load for load, _ in partition([8, 7, 6, 5, 4], 2)] == [16, 14]
    assert [
        len(pack_windows([8, 7, 6, 5, 4], capacity)) for capacity in (30, 15, 14, 10, 8)
    ] == [1, 2, 3, 4, 5]
    assert pack_windows([], 8) == []
    with pytest.raises(ValueError, match="capacity"):
        pack_windows([9], 8)


def test_random_items_are_packed_once_within_capacity():
    rng = random.Random(0)
    for capacity in [*range(1, 31)] * 50:
        sizes = [rng.randint(1, capacity) for _ in range(rng.randint(1, 14))]
        bins = pack_windows(sizes, capacity)
        assert sorted(sum(bins, [])) == list(range(len(sizes)))
        assert all(0 < sum(sizes[item] for item in items) <= capacity for items in bins)


def test_sample_tokens_are_packed_once_with_low_padding(spark, sample_tables):
    expected = reference_token_ids(
        [
            row.text
            for row in collect_sorted_by_id(
                read_table(spark, sample_tables, "documents")
            )
        ]
    )
    chunks = packing_plan(spark, sample_tables).collect()
    packed_counts = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        ids = expected[chunk.doc_id]
        assert (chunk.start, chunk.doc_tokens) == (
            packed_counts[chunk.doc_id],
            len(ids) // 4,
        )
        assert chunk.ids_crc32 == zlib.crc32(
            ids[4 * chunk.start : 4 * (chunk.start + chunk.length)]
        )
        packed_counts[chunk.doc_id] += chunk.length
    assert packed_counts == {
        doc_id: len(ids) // 4 for doc_id, ids in enumerate(expected)
    }
    assert packed_counts.total() / (4096 * len(validate_bin_loads(chunks, 4096))) > 0.99


@pytest.mark.parametrize(
    ("name", "word_by_word"), [(TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_documents_round_trip_through_sequences(spark, name, word_by_word):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS))
    packed_df = pack_chunks(
        tokenize_and_chunk(
            docs, get_tokenizer_path(name), 2, 48, word_by_word=word_by_word
        ),
        48,
    ).cache()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, 7, 48).collect()
    }
    token_ids_by_doc = defaultdict(bytes)
    for chunk in sorted(
        packed_df.collect(), key=lambda chunk: (chunk.doc_id, chunk.start)
    ):
        sequence = sequences[chunk.sequence_id]
        assert chunk.offset in sequence.boundaries
        token_ids_by_doc[chunk.doc_id] += sequence.ids[
            4 * chunk.offset : 4 * (chunk.offset + chunk.length)
        ]
    assert list(token_ids_by_doc.values()) == reference_token_ids(EDGE_CASE_TEXTS, name)
    for row in sequences.values():
        assert row.ids[4 * row.n_tokens :] == b"\7\0\0\0" * (
            0 if row.n_tokens.bit_count() == 1 else 48 - row.n_tokens
        )
    packed_df.unpersist()


def test_duplicate_rows_are_distributed_across_pools(spark):
    chunks_df = create_df(
        spark,
        [(None, 0, 1, "own")] * 600,
        "doc_id bigint, start bigint, length bigint, _pool string",
    )
    packed_rows = pack_chunks(chunks_df, 4096, pool_pieces=100).collect()
    loads = validate_bin_loads(packed_rows, 4096)
    assert (
        loads.total() == 600
        and max(loads.values()) < 150
        and {row._pool for row in packed_rows} == {"own"}
    )


def test_handles_empty_input(spark):
    assert plan_sequences(documents(spark, [])).collect() == []
