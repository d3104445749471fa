"""Inspect physical plans for operators that affect scalability."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class PlanSummary:
    """Counts of expensive operators, plus the columns read and filters pushed down for each file scan."""

    shuffles: int
    single_partition_shuffles: int
    broadcasts: int
    pairwise_joins: int
    python_steps: int
    json_parses: int
    scanned_columns: list[list[str]]
    pushed_filters: list[str]


def summarize_plan(df: DataFrame) -> PlanSummary:
    """Summarize the physical plan of a batch DataFrame that hasn't been executed yet."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )

    def count_operators(name_pattern: str) -> int:
        return len(re.findall(rf"(?m)^\(\d+\) (?:{name_pattern})\b", plan))

    return PlanSummary(
        shuffles=count_operators("Exchange"),
        single_partition_shuffles=plan.count("Arguments: SinglePartition"),
        broadcasts=count_operators("BroadcastExchange"),
        pairwise_joins=count_operators("CartesianProduct|BroadcastNestedLoopJoin"),
        python_steps=count_operators(r"\w*(?:Python|InArrow|InPandas)\w*"),
        json_parses=plan.count("from_json("),
        scanned_columns=[
            re.findall(r"(\w+):", schema)
            for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
        ],
        pushed_filters=re.findall(r"PushedFilters: \[(.*)\]", plan),
    )
