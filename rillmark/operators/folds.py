"""Ordered folds that apply a user-defined function and emit a running result for every row."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from rillmark.operators.unions import union_all
from rillmark.operators.user_code import extend_schema, transform_partitions
from rillmark.plans.spans import SPAN, Spans


@dataclass(frozen=True)
class FoldCombiner:
    """A partial aggregation that applies a sequence of values to a fold in one step.

    ``extend(summary, value)`` adds a value to a small summary, which starts as ``empty``.
    ``apply(previous, summary)`` must give the same result as folding those values one by one.
    """

    empty: Any
    extend: Callable[[Any, Any], Any]
    apply: Callable[[Any, Any], Any]


@dataclass(frozen=True)
class Fold:
    """A per-key fold that starts from the first value and applies ``step(previous, value)`` to the rest.

    An arbitrary step function must process each key sequentially. If every fold has a combiner in
    ``shortcut``, hot keys are split into spans that are processed in parallel.
    """

    step: Callable[[Any, Any], Any]
    result_type: str
    shortcut: FoldCombiner | None = None


def running_fold(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    folds: Mapping[str, Fold],
    *,
    spans: Spans | None = None,
    carried: DataFrame | None = None,
) -> DataFrame:
    """Return the keys, ``order`` and each fold's running result for every row.

    ``carried`` holds the state from earlier input, with one row per key. Rows are sorted by Spark
    and streamed through the folds, so a key's rows are never buffered in memory.
    """
    result_schema = ", ".join(
        f"{name} {fold.result_type}" for name, fold in folds.items()
    )
    if all(fold.shortcut for fold in folds.values()):
        spans = spans or Spans.measure(df, keys, order)
    else:
        spans = Spans.uncut(keys, order)
    span_df = df.select(*keys, spans.number.alias(SPAN), order, value)
    inputs = [
        span_df.withColumns(
            {name: lit(None).cast(fold.result_type) for name, fold in folds.items()}
        )
    ]
    if carried is not None:
        inputs.append(carried.where(~spans.is_cut).withColumn(SPAN, lit(0)))
    if spans.any_cut:
        inputs.append(
            _hot_span_initial_states(
                span_df, carried, spans, list(folds.values()), result_schema
            )
        )

    num_group_cols = len(keys) + 1
    steps = [fold.step for fold in folds.values()]

    def fold_spans(records: Iterator[tuple]) -> Iterator[tuple]:
        # A span's initial state, if any, is the row with a null position, which sorts first.
        for (*key, _), group in groupby(
            records, key=lambda record: record[:num_group_cols]
        ):
            state = None
            for row in group:
                position, current_value, *initial_state = row[num_group_cols:]
                if position is None:
                    state = initial_state
                else:
                    state = _apply_fold_steps(steps, state, current_value)
                    yield *key, position, *state

    sorted_df = (
        union_all(*inputs)
        .repartition(*keys, SPAN)
        .sortWithinPartitions(*keys, SPAN, order)
    )
    return transform_partitions(
        sorted_df, fold_spans, extend_schema(df, [*keys, order], result_schema)
    )


def _apply_fold_steps(
    steps: Sequence[Callable], state: Sequence | None, value: Any
) -> list:
    if state is None:
        return [value] * len(steps)
    return [step(acc, value) for step, acc in zip(steps, state)]


def _hot_span_initial_states(
    span_df: DataFrame,
    carried: DataFrame | None,
    spans: Spans,
    folds: Sequence[Fold],
    result_schema: str,
) -> DataFrame:
    """Compute the initial state for each span of a hot key by merging the summaries of earlier spans."""
    keys = spans.hot.keys
    num_group_cols = len(spans.hot.keys) + 1
    steps = [fold.step for fold in folds]
    combiners = [fold.shortcut for fold in folds]

    def summarize_spans(records: Iterator[tuple]) -> Iterator[tuple]:
        for span_key, group in groupby(
            records, key=lambda record: record[:num_group_cols]
        ):
            # Keep the first value out of the summary, since it may be needed to initialize the fold.
            first_value = next(group)[-1]
            summaries = [combiner.empty for combiner in combiners]
            for row in group:
                summaries = [
                    combiner.extend(summary, row[-1])
                    for combiner, summary in zip(combiners, summaries)
                ]
            yield *span_key, pickle.dumps((first_value, summaries))

    def merge_summaries(records: Iterator[tuple]) -> Iterator[tuple]:
        # A key's carried-over state, if any, is the row with a null summary, which sorts before its spans.
        for _, group in groupby(
            records, key=lambda record: record[: num_group_cols - 1]
        ):
            state = None
            for row in group:
                if row[num_group_cols] is None:
                    state = row[num_group_cols + 1 :]
                    continue
                if state is not None:
                    yield *row[:num_group_cols], *state
                first_value, summaries = pickle.loads(row[num_group_cols])
                state_after_first = _apply_fold_steps(steps, state, first_value)
                state = [
                    combiner.apply(*pair)
                    for combiner, *pair in zip(combiners, state_after_first, summaries)
                ]

    hot_df = (
        span_df.where(spans.is_cut)
        .repartition(*keys, SPAN)
        .sortWithinPartitions(*keys, SPAN, spans.order)
    )
    summary_df = transform_partitions(
        hot_df,
        summarize_spans,
        extend_schema(span_df, [*keys, SPAN], "_summary binary"),
    )
    if carried is not None:
        summary_df = union_all(
            summary_df, carried.where(spans.is_cut).withColumn(SPAN, lit(-1))
        )
    sorted_df = summary_df.repartition(*keys).sortWithinPartitions(*keys, SPAN)
    return transform_partitions(
        sorted_df, merge_summaries, extend_schema(span_df, [*keys, SPAN], result_schema)
    )
