from __future__ import annotations

import base64
import hashlib
import random
from functools import cache
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from rillmark.llm.byte_bpe import ByteBpe, decode, encode
from rillmark.llm.queries import token_round_trips
from rillmark.llm.tables import read_table
from rillmark.llm.tokens import packed_ids_to_array, get_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    create_df,
    with_conflicting_columns,
)

pytestmark = pytest.mark.side_by_side

RANK_FILE = "byte_bpe_50k.tiktoken"
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@cache
def load_tokenizer(name: str = RANK_FILE) -> ByteBpe:
    return ByteBpe.from_rank_file(get_tokenizer_path(name))


@cache
def load_tiktoken_encoding(name: str = RANK_FILE) -> tiktoken.Encoding:
    lines = Path(get_tokenizer_path(name)).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        name, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def packed(token_ids) -> bytes:
    return np.array(token_ids, "<u4").tobytes()


def generate_random_texts() -> list[str]:
    rng = random.Random(0)
    fragments = [
        *" \n\t\r\x1c\x85\xa0   　",
        " ",
        "  ",
        "a",
        "à",
        "é",
        "'s",
        "'",
        "7",
        "!",
        "汉",
        "😀",
    ]
    return ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(1500)]


@pytest.mark.parametrize("name", [RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_token_ids_match_tiktoken_and_round_trip(spark, name):
    texts = EDGE_CASE_TEXTS + generate_random_texts()
    docs_df = with_conflicting_columns(documents(spark, texts, [None, 1] * len(texts)))
    decoded_df = decode(encode(docs_df, load_tokenizer(name)), load_tokenizer(name))
    rows = decoded_df.withColumn("listed", packed_ids_to_array(col("ids"))).collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected = load_tiktoken_encoding(name).encode_ordinary(row.text or "")
        assert (row.listed, row.ids, row.n_tokens) == (
            expected,
            packed(expected),
            len(expected),
        )
        assert row.decoded == (row.text or "") and row._encoded == "own"


def test_offsets_match_full_text_encoding(spark):
    reference_tokenizer = Tokenizer.from_str(load_tokenizer().definition)
    for row in encode(
        documents(spark, EDGE_CASE_TEXTS[:8] + generate_random_texts()[:200]),
        load_tokenizer(),
        offsets=True,
    ).collect():
        assert (
            list(zip(row.starts, row.ends))
            == reference_tokenizer.encode(row.text or "").offsets
        )


def test_decode_handles_partial_utf8_and_unknown_ids(spark):
    first, *rest = load_tiktoken_encoding().encode_ordinary("😀")
    cases = [
        packed([first]),
        packed(rest),
        packed([first, *rest]),
        packed([4_000_000_000]),
        None,
    ]
    rows = collect_sorted_by_id(
        decode(
            create_df(spark, list(enumerate(cases)), "doc_id int, ids binary"),
            load_tokenizer(),
        )
    )
    assert rows[0].decoded_bytes + rows[1].decoded_bytes == "😀".encode()
    assert [row.decoded for row in rows] == ["�", "�", "😀", "�", ""]


def test_sample_documents_round_trip(spark, sample_tables):
    docs_df = read_table(spark, sample_tables, "documents")
    for doc, row in zip(
        collect_sorted_by_id(docs_df),
        collect_sorted_by_id(token_round_trips(spark, sample_tables)),
        strict=True,
    ):
        assert (
            row.ids_sha256
            == hashlib.sha256(
                packed(load_tiktoken_encoding().encode_ordinary(doc.text))
            ).hexdigest()
        )
        assert row.decoded_sha256 == hashlib.sha256(doc.text.encode()).hexdigest()


def test_handles_empty_input_and_rejects_incomplete_vocabulary(spark):
    assert (
        decode(
            encode(documents(spark, []), load_tokenizer()), load_tokenizer()
        ).collect()
        == []
    )
    assert (
        decode(
            encode(documents(spark, [None]), load_tokenizer(), offsets=True),
            load_tokenizer(),
        )
        .first()
        .decoded
        == ""
    )
    with pytest.raises(ValueError, match="256 bytes"):
        ByteBpe.from_ranks({b"a": 0})
