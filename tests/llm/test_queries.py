"""Test table queries against reference SQL, where available, and on edge-case and empty tables."""

from __future__ import annotations

import math

import duckdb
import pytest

from rillmark.llm import queries, sql
from rillmark.llm.tables import SCHEMAS
from tests.comparing import to_multiset
from tests.llm.corpora import EDGE_CASE_TEXTS, create_df, with_conflicting_columns

pytestmark = pytest.mark.side_by_side

EDGE_CASE_ROWS = {
    "documents": [
        (doc_id, text, "north" if doc_id % 2 else None, None, None)
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    + [(None, "twice the same", "south", "web", 14)] * 2,
    "embeddings": [
        (0, [1.0]),
        (1, [1e38]),
        (2, [math.nan]),
        (20, None),
        (None, [1.0]),
        (40, [None]),
    ],
}


@pytest.mark.parametrize(
    ("query", "table", "statement"),
    [
        (queries.document_quality, "documents", sql.QUALITY_VERDICTS_SQL),
        (queries.nearest_embeddings, "embeddings", sql.TOP_INNER_PRODUCTS_SQL),
    ],
    ids=["quality", "neighbours"],
)
def test_query_matches_reference_sql(spark, sample_tables, query, table, statement):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{sample_tables}/{table}.parquet'"
        )
        expected = connection.sql(statement).to_arrow_table()
    result = query(spark, sample_tables).toArrow()
    assert result.column_names == expected.column_names and to_multiset(
        result
    ) == to_multiset(expected)


@pytest.mark.parametrize("is_empty", [False, True])
@pytest.mark.parametrize(
    ("query", "table", "rows"),
    [
        (queries.document_languages, "documents", 12),
        (queries.document_quality, "documents", 12),
        (queries.shard_manifest, "documents", 12),
        (queries.nearest_embeddings, "embeddings", 1),
    ],
)
def test_query_handles_edge_case_and_empty_tables(
    spark, tmp_path, query, table, rows, is_empty
):
    input_df = with_conflicting_columns(
        create_df(spark, [] if is_empty else EDGE_CASE_ROWS[table], SCHEMAS[table])
    )
    input_df.write.parquet(str(tmp_path / f"{table}.parquet"))
    result = query(spark, str(tmp_path)).collect()
    assert len(result) == (0 if is_empty else rows) and all(
        None not in row[1:] for row in result
    )
