"""Streaming day-to-date totals: a cumulative one-day window that fires at every tick.

Rows may arrive in any order. Partial aggregates are stored per tick, so a late row, even from an
earlier day, triggers recomputation of its own tick and the later ticks of that day.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, lit, when

from rillmark.operators.day_to_date import DAY, TICK, compute_day_to_date_totals
from rillmark.operators.measures import Measures, aggregate, merge_partials
from rillmark.operators.unions import union_all
from rillmark.session import cached, run_in_parallel
from rillmark.sinks import Sink
from rillmark.sinks.tables import PartialAggregateTable


class DayToDateSink:
    """A sink for rows prepared by ``LocalDays.place``.

    For each day in a batch, it writes the ``compute_day_to_date_totals`` results downstream,
    starting from the batch's earliest tick in that day.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        measures: Measures,
        sink: Sink,
    ):
        self.keys = keys
        self.measures = measures
        self.sink = sink
        self._increments = PartialAggregateTable(
            spark, path, [DAY, TICK, *keys], measures
        )

    def write(self, df: DataFrame, batch_id: int) -> None:
        with cached(
            aggregate(df, self._increments.keys, self.measures)
        ) as increments_df:
            writes = [
                partial(write, increments_df, batch_id)
                for write in (self._publish, self._increments.write)
            ]
            run_in_parallel(df.sparkSession, *writes)

    def _publish(self, increments_df: DataFrame, batch_id: int) -> None:
        state_df = self._increments.before(batch_id)
        if state_df is not None and (
            first_ticks := dict(increments_df.groupBy(DAY).min(TICK).collect())
        ):
            first_tick_map = create_map(
                *[lit(ms).cast("bigint") for pair in first_ticks.items() for ms in pair]
            )
            # Null out ticks unaffected by this batch so they merge into their day's baseline row.
            affected_tick = when(col(TICK) >= first_tick_map[col(DAY)], col(TICK))
            state_df = state_df.where(col(DAY).isin(list(first_ticks))).withColumn(
                TICK, affected_tick
            )
            increments_df = merge_partials(
                union_all(increments_df, state_df), self._increments.keys, self.measures
            )
        self.sink.write(
            compute_day_to_date_totals(increments_df, self.keys, self.measures),
            batch_id,
        )
