"""Helpers for comparing Spark results against DuckDB."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from rillmark.sources.tables import SCHEMAS, table_path


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables present in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(table_path(data_dir, name))
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return connection.sql(sql).to_arrow_table()


def to_multiset(table: pa.Table) -> Counter:
    """Return the rows as a multiset, with timestamps cast to integers and floats rounded to 12 significant digits."""

    def normalize_column(column: pa.ChunkedArray) -> list:
        if pa.types.is_timestamp(column.type):
            return column.cast(pa.int64()).to_pylist()
        values = column.to_pylist()
        if pa.types.is_floating(column.type):
            return [
                None if value is None else float(f"{value:.12g}") for value in values
            ]
        return [tuple(value) if isinstance(value, list) else value for value in values]

    return Counter(zip(*map(normalize_column, table.columns)))


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).split("[")[0].split("<")[0])
        for field in table.schema
    ]


def assert_matches_sql(result: DataFrame | pa.Table, data_dir: str, sql: str) -> None:
    """Assert that ``result`` has the same columns, types and rows as the DuckDB query, ignoring row order."""
    actual = result if isinstance(result, pa.Table) else result.toArrow()
    expected = run_sql(data_dir, sql)
    assert _column_types(actual) == _column_types(
        expected
    ), f"{actual.schema}\ninstead of\n{expected.schema}"
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    unexpected = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (
        not unexpected and not missing
    ), f"{len(unexpected)} unexpected rows, such as {unexpected[:3]}; {len(missing)} missing, such as {missing[:3]}"
