"""Running aggregates, folds and count windows on streams, with one result per input row."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, inline, lit, max_by, struct, when

from rillmark.operators.changelog import IS_ADD, to_retract_log
from rillmark.operators.folds import Fold, running_fold
from rillmark.operators.measures import (
    Measures,
    aggregate,
    to_partials,
    count,
    max_measure,
    merge_partials,
)
from rillmark.operators.running import running
from rillmark.operators.unions import union_all
from rillmark.operators.windows import (
    LAST_ROW_NO,
    ROW_NO,
    count_window_is_full,
    count_window_partials,
    merge_count_windows,
)
from rillmark.session import cached
from rillmark.sinks import Sink
from rillmark.sinks.tables import PartialAggregateTable
from rillmark.streaming.ordered import OrderedBatch, start_ordered
from rillmark.streaming.runs import Run, StreamJob


class RunningState:
    """Per-key running aggregate state, persisted across micro-batches."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        order: Sequence[str],
        measures: Measures,
    ):
        self.keys = keys
        self.order = order
        self.measures = measures
        self._table = PartialAggregateTable(spark, path, keys, measures)

    def continued(
        self,
        batch: OrderedBatch,
        rows: DataFrame | None = None,
        previous: str | None = None,
    ) -> DataFrame:
        """Add running aggregates to the batch, or to ``rows`` derived from it, resuming from the saved state."""
        rows = batch.rows if rows is None else rows
        state_df = batch.relevant(self._table)
        return running(
            rows,
            self.keys,
            self.order,
            self.measures,
            previous,
            spans=batch.spans,
            carried=state_df,
        )

    def changed_totals(self, batch: OrderedBatch) -> DataFrame:
        """Return the cumulative aggregates for each key in the batch, as of the end of the batch."""
        return self._table.totals_with(
            to_partials(batch.rows, self.keys, self.measures), batch.id
        )

    def update(self, batch: OrderedBatch) -> tuple[Sink, DataFrame]:
        """Return the (sink, DataFrame) pair that adds the batch to the state when written."""
        return self._table, aggregate(batch.rows, self.keys, self.measures)


class LatestState:
    """The latest values for each key, persisted across micro-batches."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self.keys = keys
        self._table = PartialAggregateTable(
            spark, path, keys, {"latest": max_measure(col("latest"))}
        )

    def of(self, batch: OrderedBatch) -> DataFrame | None:
        """Return the latest values for the batch's keys, or None if there is no state yet."""
        versions_df = self._table.matching(batch.rows, batch.id)
        if versions_df is None:
            return None
        return merge_partials(versions_df, self.keys, self._table.measures).select(
            *self.keys, "latest.values.*"
        )

    def write(self, rows: DataFrame, batch_id: int) -> None:
        fields = lit(batch_id).cast("bigint").alias("batch"), struct(
            rows.drop(*self.keys).columns
        ).alias("values")
        self._table.write(
            rows.select(*self.keys, struct(*fields).alias("latest")), batch_id
        )


def start_running(
    rows: DataFrame,
    keys: Sequence[str],
    measures: Measures,
    sink: Sink,
    run: Run,
    *,
    order: Sequence[str] = ("seq",),
    rejects: Sink | None = None,
) -> StreamJob:
    """Append every row to ``sink`` with the running aggregates for its key."""
    state = RunningState(
        rows.sparkSession, run.state_path("running"), keys, order, measures
    )

    def process_batch(batch: OrderedBatch) -> None:
        batch.write((sink, state.continued(batch)), state.update(batch))

    return start_ordered(
        rows, process_batch, run, order=order[0], keys=keys, rejects=rejects
    )


def start_changelog(
    rows: DataFrame, keys: Sequence[str], measures: Measures, log: Sink, run: Run
) -> StreamJob:
    """Append each row's changes to its key's aggregates as additions and retractions; see ``to_retract_log``."""
    state = RunningState(
        rows.sparkSession,
        run.state_path("running"),
        keys,
        ["seq"],
        {**measures, ROW_NO: count()},
    )

    def process_batch(batch: OrderedBatch) -> None:
        running_df = state.continued(batch, previous="_previous")
        changelog_df = to_retract_log(
            running_df, list(measures), when(col(ROW_NO) > 1, col("_previous"))
        )
        batch.write(
            (log, changelog_df.select("seq", IS_ADD, *keys, *measures)),
            state.update(batch),
        )

    return start_ordered(rows, process_batch, run, keys=keys)


def start_running_folds(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    folds: Mapping[str, Fold],
    sink: Sink,
    run: Run,
) -> StreamJob:
    """Append the keys, ``seq`` and the results of user-defined folds to ``sink`` for every input row."""
    state = LatestState(rows.sparkSession, run.state_path("fold_results"), keys)

    def process_batch(batch: OrderedBatch) -> None:
        state_df = state.of(batch)
        with cached(
            running_fold(
                batch.rows,
                keys,
                "seq",
                value,
                folds,
                spans=batch.spans,
                carried=state_df,
            )
        ) as df:
            latest_df = df.groupBy(*keys).agg(
                *[max_by(name, "seq").alias(name) for name in folds]
            )
            batch.write((sink, df), (state, latest_df))

    return start_ordered(
        rows.select("seq", *keys, value), process_batch, run, keys=keys
    )


def start_count_windows(
    rows: DataFrame,
    keys: Sequence[str],
    measures: Measures,
    sink: Sink,
    run: Run,
    *,
    size: int,
    slide: int | None = None,
    rejects: Sink | None = None,
) -> StreamJob:
    """Append each count window to ``sink`` when its last row arrives; see ``count_windows``."""
    spark = rows.sparkSession
    row_number_state = RunningState(
        spark, run.state_path("row_numbers"), keys, ["seq"], {ROW_NO: count()}
    )
    window_state = LatestState(spark, run.state_path("unfinished_by_key"), keys)

    def process_batch(batch: OrderedBatch) -> None:
        partials_df = count_window_partials(
            row_number_state.continued(batch), keys, measures, size, slide or size
        )
        if (state_df := window_state.of(batch)) is not None:
            partials_df = union_all(
                partials_df, state_df.select(*keys, inline("windows"))
            )
        open_windows = collect_list(
            when(~count_window_is_full(), struct(LAST_ROW_NO, ROW_NO, *measures))
        )
        with cached(merge_count_windows(partials_df, keys, measures)) as windows_df:
            batch.write(
                (sink, windows_df.where(count_window_is_full()).drop(LAST_ROW_NO)),
                (
                    window_state,
                    windows_df.groupBy(*keys).agg(open_windows.alias("windows")),
                ),
                row_number_state.update(batch),
            )

    return start_ordered(rows, process_batch, run, keys=keys, rejects=rejects)
