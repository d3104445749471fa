"""Distributed row numbering for groups that may be too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, struct

from rillmark.llm.columns import unique_column_name


def with_row_index(
    df: DataFrame,
    group_col: str,
    block: Column,
    order_by: Sequence[Column | str],
    output_col: str,
    cell: str | None = None,
) -> DataFrame:
    """Add ``output_col``, a struct of the row's consecutive zero-based ``index`` in its group and the group's ``size``.

    Rows are ordered by ``block``, which must not be null, and then by ``order_by``. Each block is sorted
    independently and offset by the row count of the preceding blocks, so only block counts are shuffled to
    a single task per group. Null group keys form a regular group. The result is partitioned by a struct of
    ``group_col`` and ``block``; pass a column name as ``cell`` to keep this partition key and group by it
    without another shuffle.
    """
    temp_cell_col, offset_col, size_col = (
        unique_column_name(df, name) for name in ("_cell", "_before", "_size")
    )
    cell = cell or temp_cell_col
    keyed_df = df.withColumn(
        cell, struct(col(group_col).alias("group"), block.alias("block"))
    )
    group_window = Window.partitionBy(f"{cell}.group")
    block_counts = keyed_df.groupBy(cell).count()
    block_offsets = block_counts.select(
        cell,
        (
            F.sum("count").over(group_window.orderBy(f"{cell}.block")) - col("count")
        ).alias(offset_col),
        F.sum("count").over(group_window).alias(size_col),
    )
    index = (
        col(offset_col)
        + row_number().over(Window.partitionBy(cell).orderBy(*order_by))
        - 1
    )
    position = struct(index.alias("index"), col(size_col).alias("size"))
    return (
        keyed_df.join(block_offsets, cell)
        .withColumn(output_col, position)
        .drop(temp_cell_col, offset_col, size_col)
    )
