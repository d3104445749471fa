"""Sums over an upsert stream, where each row replaces the previous row with the same id."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when

from rillmark.operators.measures import aggregate, max_measure, merge_partials, total
from rillmark.operators.unions import union_all
from rillmark.session import cached
from rillmark.sinks import Sink
from rillmark.sinks.tables import PartialAggregateTable
from rillmark.streaming.ordered import OrderedBatch, start_ordered
from rillmark.streaming.runs import Run, StreamJob


def start_upsert_sums(
    rows: DataFrame,
    id_col: str,
    keys: Sequence[str],
    count_col: str,
    sums: Mapping[str, Column],
    sink: Sink,
    run: Run,
) -> StreamJob:
    """Upsert the current row count (``count_col``) and integer ``sums`` for each group affected by a batch.

    A new version of a row retracts the previous one, which may belong to a different group. A group with
    no rows left is emitted with a count of 0 so the sink can delete it. A sum of only nulls is null.
    """
    spark = rows.sparkSession
    sign = col("_sign").cast("bigint")
    version = struct("seq", *keys, *[value.alias(name) for name, value in sums.items()])
    versions = PartialAggregateTable(
        spark, run.state_path("versions"), [id_col], {"version": max_measure(version)}
    )
    measures = {count_col: total(sign)}
    for name in sums:
        measures[name] = total(sign * col(name))
        measures[f"_{name}_values"] = total(when(col(name).isNotNull(), sign))
    totals = PartialAggregateTable(spark, run.state_path("totals"), keys, measures)
    sum_cols = [
        when(col(f"_{name}_values") > 0, col(name)).alias(name) for name in sums
    ]

    def process_batch(batch: OrderedBatch) -> None:
        with cached(
            aggregate(batch.rows, [id_col], versions.measures), eager=False
        ) as latest_df:
            changelog_df = latest_df.select("version.*", lit(1).alias("_sign"))
            if (previous_df := versions.matching(batch.rows, batch.id)) is not None:
                retracted_df = merge_partials(previous_df, [id_col], versions.measures)
                changelog_df = union_all(
                    changelog_df,
                    retracted_df.select("version.*", lit(-1).alias("_sign")),
                )
            with cached(aggregate(changelog_df, keys, measures)) as deltas_df:
                updated_totals_df = totals.totals_with(deltas_df, batch.id).select(
                    *keys, count_col, *sum_cols
                )
                batch.write(
                    (sink, updated_totals_df),
                    (totals, deltas_df),
                    (versions, latest_df),
                )

    return start_ordered(rows, process_batch, run)
