from __future__ import annotations

import pytest

import corpus_pipeline
from rillmark.llm.tables import SCHEMAS, store
from tests.llm.corpora import (
    collect_sorted_by_id,
    create_df,
    generate_text,
    with_conflicting_columns,
)

pytestmark = pytest.mark.side_by_side

# The password is a dummy value for testing.
TEXT_WITH_SECRET = (
    generate_text(50, 4) + " password=9f3c1be07a55d2c481 " + generate_text(50, 5)
)
ROWS = [
    (0, generate_text(200, 1), "north", "web", 1),
    (0, generate_text(200, 1), "north", "web", 1),
    (1, generate_text(5000, 2, "south"), "south", None, None),
    (2, generate_text(100, 3), None, "web", 1),
    (3, TEXT_WITH_SECRET, "north", "web", len(TEXT_WITH_SECRET)),
    (4, None, "north", "web", None),
    (5, "12 34 56 " * 20, "north", "web", 180),
    (6, generate_text(100, 6).upper(), "north", "web", 1),
    (7, generate_text(200, 1) + " sk", "north", "web", 1),
]


def test_stages_filter_deduplicate_and_redact_documents(spark):
    docs = with_conflicting_columns(create_df(spark, ROWS, SCHEMAS["documents"]))
    columns, doc_ids_by_stage = docs.columns, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = store(stage(spark, docs, "unused"), name)
        assert docs.columns == columns
        doc_ids_by_stage.append([row.doc_id for row in collect_sorted_by_id(docs)])
    assert doc_ids_by_stage == [
        [0, 0, 1, 2, 3, 6, 7],
        [0, 0, 1, 2, 3, 7],
        [0, 1, 2, 3],
        [0, 1, 2, 3],
    ]
    redacted = TEXT_WITH_SECRET.replace("9f3c1be07a55d2c481", "[REDACTED]")
    assert [row[:5] for row in collect_sorted_by_id(docs)] == [
        *ROWS[1:4],
        (3, redacted, "north", "web", len(redacted)),
    ]


@pytest.mark.parametrize(("rows", "packed"), [(ROWS, {0, 1, 2, 3}), ([], set())])
def test_pipeline_packs_retained_documents(spark, tmp_path, rows, packed):
    create_df(spark, rows, SCHEMAS["documents"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert {
        chunk.doc_id for chunk in corpus_pipeline.run(spark, str(tmp_path)).collect()
    } == packed
