"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rillmark.llm.tables import SCHEMAS

SYLLABLES = {
    "north": "sk ra th orn vik en gr ul fj ok".split(),
    "south": "la mi ció ña os qu ez ta bo rí".split(),
}


def generate_text(num_words: int, seed: int, language: str = "north") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "12 34 !?",
    "two  spaces \n\n  and  a wide　 one  it's they'll\x00\x1f \x85 end ",
    "汉字没有空格 👩‍👩‍👧 é İstanbul ΟΔΟΣ ﻿",
    "<|endoftext|> stays",
    "x" * 20_000,
    generate_text(30_000, seed=1),
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """_verdict _measured _encoded _found _scan _row _copy _cell _before _size _serial _pool row key node
digest count score ids shard slot at kept n_words failure_bits licenses start length value a.b""".split()


def create_df(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table, schema).repartition(3)


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    ids = range(len(texts)) if ids is None else ids
    return create_df(
        spark,
        [(id_, text, None, None, None) for id_, text in zip(ids, texts)],
        SCHEMAS["documents"],
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[lit("own").alias(name) for name in CONFLICTING_COLUMNS])


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: (row.doc_id is None, row.doc_id))
