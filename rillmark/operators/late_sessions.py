"""Event-time session windows, computed without processing each key's rows sequentially.

Each row defines an interval of one gap from its event time and merges with the open sessions it
touches. A row is *on time* if its own interval is still open on arrival. Only on-time rows determine
session ends: each links to the rows up to one gap earlier whose interval was still open when it
arrived. A *late* row can only join the session that spans the watermark, and only extend its start.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    explode,
    greatest,
    lit,
    sequence,
    struct,
    timestamp_millis,
)

from rillmark.functions.times import bucket_number
from rillmark.operators.event_clock import CLOCK
from rillmark.operators.lateness import WINDOW_END, SessionWindows
from rillmark.operators.unions import union_all
from rillmark.operators.user_code import transform_partitions
from rillmark.operators.windows import FIRST, LAST, merge_spans

_KEY = "_key"


def with_nearest_sessions(clocked_df: DataFrame, windows: SessionWindows) -> DataFrame:
    """Add each row's session end. A late row gets its only candidate session, or is dropped if it has none."""
    event_time = col(windows.time)
    gap = windows.gap_ms
    earliest_open = _earliest_open_time(windows)
    keyed_df = _with_struct_key(clocked_df, windows)
    span_start = F.min(greatest(event_time - gap, earliest_open)).alias(FIRST)
    sessions_df = merge_spans(
        keyed_df.where(event_time >= earliest_open)
        .groupBy(_KEY, event_time.alias(LAST))
        .agg(span_start),
        [_KEY],
        {},
        gap,
    )

    bucket = explode(
        sequence(bucket_number(col(FIRST) - gap, gap), bucket_number(col(LAST), gap))
    )
    buckets_df = (
        sessions_df.withColumn("_slot", bucket)
        .groupBy(_KEY, "_slot")
        .agg(collect_list(LAST).alias("_lasts"))
    )
    lookup_time = greatest(event_time, earliest_open)
    session_end = array_min(F.filter("_lasts", lambda last: last >= lookup_time)) + gap
    joined_df = keyed_df.withColumn("_slot", bucket_number(lookup_time, gap)).join(
        buckets_df, [_KEY, "_slot"]
    )
    return joined_df.select(*clocked_df.columns, session_end.alias(WINDOW_END)).where(
        col(WINDOW_END).isNotNull()
    )


def assign_session_windows(
    candidates_df: DataFrame, windows: SessionWindows
) -> DataFrame:
    """Filter ``with_nearest_sessions`` output to accepted rows and add ``window_start`` and ``window_end``."""
    time_col = windows.time
    gap = windows.gap_ms
    session_keys = [_KEY, WINDOW_END]

    def accept_late_rows(records: Iterator[tuple]) -> Iterator[tuple]:
        """Yield the ``seq`` of each late row whose interval reaches its session's start as of its arrival."""
        for _, session_records in groupby(records, key=lambda record: record[:2]):
            session_start = math.inf
            for *_, event_time, seq, is_late in session_records:
                if not is_late or event_time + gap >= session_start:
                    session_start = min(session_start, event_time)
                    if is_late:
                        yield (seq,)

    flagged_df = _with_struct_key(candidates_df, windows).withColumn(
        "_late", col(time_col) < _earliest_open_time(windows)
    )
    late_df = flagged_df.where("_late")
    on_time_df = flagged_df.where("NOT _late")
    first_arrivals_df = on_time_df.groupBy(*session_keys, time_col, "_late").agg(
        F.min("seq").alias("seq")
    )
    replay_df = union_all(
        first_arrivals_df.join(
            late_df.select(*session_keys).distinct(), session_keys, "left_semi"
        ),
        late_df,
    )
    projected_df = replay_df.select(*session_keys, time_col, "seq", "_late")
    sorted_df = projected_df.repartition(*session_keys).sortWithinPartitions(
        *session_keys, "seq"
    )
    accepted_df = union_all(
        on_time_df,
        late_df.join(
            transform_partitions(sorted_df, accept_late_rows, "seq bigint"),
            "seq",
            "left_semi",
        ),
    )

    starts_df = accepted_df.groupBy(*session_keys).agg(
        timestamp_millis(F.min(time_col)).alias("window_start")
    )
    windowed_df = accepted_df.join(starts_df, session_keys).withColumn(
        "window_end", timestamp_millis(WINDOW_END)
    )
    return windowed_df.drop(*session_keys, "_late", CLOCK)


def _with_struct_key(df: DataFrame, windows: SessionWindows) -> DataFrame:
    """Wrap the key columns in a struct to get a null-safe join key."""
    return df.withColumn(_KEY, struct(lit(True).alias("_any"), *windows.keys))


def _earliest_open_time(windows: SessionWindows) -> Column:
    """Return the earliest event time whose interval was still open when the row arrived."""
    return col(CLOCK) - (windows.delay_ms + windows.gap_ms - 1)
