"""Union batch or streaming DataFrames by column name, keeping duplicates."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def union_all(*dfs: DataFrame | None) -> DataFrame:
    """Union DataFrames by column name, skipping ``None`` inputs and filling missing columns with null."""
    present_dfs = [df for df in dfs if df is not None]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        present_dfs,
    )


def union_with_labels(
    label_col: str, dfs_by_name: Mapping[str, DataFrame]
) -> DataFrame:
    """Union DataFrames, prepending a ``label_col`` column with the name of each row's source."""
    return union_all(
        *[
            df.select(lit(name).alias(label_col), "*")
            for name, df in dfs_by_name.items()
        ]
    )
