"""Running (cumulative) aggregates per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lit, struct

from rillmark.operators.measures import Measures, merge_partials
from rillmark.operators.unions import union_all
from rillmark.plans.spans import SPAN, Spans


def running(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    measures: Measures,
    previous_col: str | None = None,
    *,
    spans: Spans | None = None,
    carried: DataFrame | None = None,
) -> DataFrame:
    """Add the running value of each measure per key, up to and including the current row.

    ``order_cols`` must uniquely identify a row within its key, and the first must be a non-null
    integer column. ``carried`` holds partial aggregates of earlier input, any number per key.
    ``previous_col`` names an optional struct column of the measures excluding the current row.

    A plain window function would send all rows of a key to one task. Instead, hot keys are split
    into spans, each seeded with one extra row that aggregates all earlier input, so the rows are
    still shuffled only once.
    """
    spans = spans or Spans.measure(df, keys, order_cols[0])
    values_df = df.withColumns(
        {
            SPAN: spans.number,
            **{name: measure.value for name, measure in measures.items()},
        }
    )
    initial_states = []
    if carried is not None:
        initial_states.append(carried.where(~spans.is_cut).withColumn(SPAN, lit(0)))
    if spans.any_cut:
        initial_states.append(
            _hot_span_initial_states(values_df, carried, keys, measures, spans)
        )

    window_spec = Window.partitionBy(*keys, SPAN).orderBy(*order_cols)

    def build_running_columns(frame_end: int) -> dict[str, Column]:
        frame = window_spec.rowsBetween(Window.unboundedPreceding, frame_end)
        return {
            name: measure.merge(name).over(frame).alias(name)
            for name, measure in measures.items()
        }

    new_columns = build_running_columns(0) | (
        {previous_col: struct(*build_running_columns(-1).values())}
        if previous_col
        else {}
    )
    return (
        union_all(values_df, *initial_states)
        .withColumns(new_columns)
        .where(col(order_cols[0]).isNotNull())
        .drop(SPAN)
    )


def _hot_span_initial_states(
    values_df: DataFrame,
    carried: DataFrame | None,
    keys: Sequence[str],
    measures: Measures,
    spans: Spans,
) -> DataFrame:
    """Return one row per hot key and span, aggregating all input before that span."""
    partials = values_df.select(*keys, SPAN, *measures)
    if carried is not None:
        partials = union_all(partials, carried.withColumn(SPAN, lit(-1)))
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(SPAN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return merge_partials(
        partials.where(spans.is_cut), [*keys, SPAN], measures
    ).withColumns(
        {
            name: measure.merge(name).over(preceding_window)
            for name, measure in measures.items()
        }
    )
