"""Event-time timers over bounded input."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from rillmark.functions.conditions import all_not_null
from rillmark.operators.joins import join_lookup
from rillmark.operators.measures import aggregate, min_measure
from rillmark.operators.running import running
from rillmark.operators.unions import union_all
from rillmark.plans.spans import Spans

DUE = "due_ms"
FIRED_AT = "fired_seq"


def fire_timers(
    timers_df: DataFrame,
    events_df: DataFrame,
    time_col: str,
    initial_clock: int | None = None,
) -> DataFrame:
    """Add ``fired_seq``: the first ``seq``, at or after the timer's own, at which the clock has reached ``due_ms``.

    The event clock is the running maximum of ``time_col``, starting from ``initial_clock``. The result
    is null for timers still pending after the last event.

    The clock first reaches a timestamp at the earliest-arriving event with that time or a later one.
    This is computed as a running minimum of ``seq`` over distinct timestamps in descending order,
    which avoids a pairwise join between timers and events.
    """
    event_times_df = events_df.select((-col(time_col)).alias("age"), "seq")
    due_times_df = timers_df.select((-col(DUE)).alias("age"))
    min_seq = {"seq": min_measure(col("seq"))}
    distinct_times_df = aggregate(
        union_all(event_times_df, due_times_df).where(all_not_null("age")),
        ["age"],
        min_seq,
    )
    spans = Spans.measure(event_times_df, [], "age")
    triggers_df = running(distinct_times_df, [], ["age"], min_seq, spans=spans).select(
        (-col("age")).alias(DUE), col("seq").alias(FIRED_AT)
    )
    already_due = (col(DUE) <= initial_clock) | (col(FIRED_AT) < col("seq"))
    return join_lookup(timers_df, triggers_df, DUE, "left").withColumn(
        FIRED_AT, when(already_due, col("seq")).otherwise(col(FIRED_AT))
    )
