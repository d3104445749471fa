"""Exact late-data handling: each row is evaluated against the rows that arrived before it.

Spark's built-in watermark advances only between micro-batches, so which rows it drops depends on
batch boundaries, and dropped rows can't be recovered. Here the event clock (the maximum event time
seen so far) advances after every row. Results are therefore independent of batching, and late rows
remain available.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    lit,
    sequence,
    timestamp_millis,
    when,
)

from rillmark.functions.times import bucket_end
from rillmark.operators.event_clock import CLOCK
from rillmark.operators.measures import Measures, to_partials, merge_partials

WINDOW_END = "window_end_ms"
FIRST_END = "first_end_ms"
STATUS = "status"
ON_TIME = "on_time"
LATE = "late"
TOO_LATE = "too_late"


@dataclass(frozen=True)
class EventWindows:
    """Epoch-aligned, end-exclusive windows over the millisecond column ``time``.

    A window closes when the event clock reaches its end plus ``delay_ms``, and accepts late updates
    for another ``lateness_ms``. Set ``slide_ms``, which must divide the size, for sliding windows.
    Rows with a null event time belong to no window.
    """

    time: str
    size_ms: int
    delay_ms: int = 0
    lateness_ms: int = 0
    slide_ms: int | None = None

    def __post_init__(self):
        if self.step_ms <= 0 or self.size_ms <= 0 or self.size_ms % self.step_ms:
            raise ValueError("the window size must be a positive multiple of the slide")
        if self.delay_ms < 0 or self.lateness_ms < 0:
            raise ValueError("delay and allowed lateness can't be negative")

    @property
    def step_ms(self) -> int:
        return self.size_ms if self.slide_ms is None else self.slide_ms

    @property
    def deadlines_ms(self) -> list[int]:
        """Offsets from the end of a row's pane at which each of its windows closes or expires."""
        close_offsets = range(self.delay_ms, self.delay_ms + self.size_ms, self.step_ms)
        return sorted(
            {*close_offsets, *(offset + self.lateness_ms for offset in close_offsets)}
        )

    def require_final(self) -> None:
        if self.lateness_ms:
            raise ValueError("windows that are emitted once can't take corrections")

    def closed_at(self, clock: Column | int | None) -> Column:
        """Return whether the row's window is closed at ``clock``; false if the clock is null."""
        return (col(WINDOW_END) + self.delay_ms <= clock).eqNullSafe(True)

    def expired_at(self, clock: Column | int | None) -> Column:
        """Return whether the row's window is past its allowed lateness at ``clock``."""
        return (
            col(WINDOW_END) + (self.delay_ms + self.lateness_ms) <= clock
        ).eqNullSafe(True)

    def with_bounds(self, df: DataFrame) -> DataFrame:
        """Replace the millisecond window end with ``window_start`` and ``window_end`` timestamps."""
        end = col(WINDOW_END)
        bounds = {
            "window_start": timestamp_millis(end - self.size_ms),
            "window_end": timestamp_millis(end),
        }
        return df.withColumns(bounds).drop(WINDOW_END)


@dataclass(frozen=True)
class SessionWindows:
    """Session windows per ``keys``, where consecutive ``time`` values are at most ``gap_ms`` apart.

    A session ends ``gap_ms`` after its last row and closes when the event clock is ``delay_ms`` past its end.
    """

    keys: tuple[str, ...]
    time: str
    gap_ms: int
    delay_ms: int = 1

    def __post_init__(self):
        if self.gap_ms <= 0 or self.delay_ms <= 0:
            raise ValueError(
                "gap and delay must be positive, since a row just at a session's end still joins it"
            )


def classify_lateness(clocked_df: DataFrame, windows: EventWindows) -> DataFrame:
    """Add each row's tumbling window and its ``status``: on time, late or too late."""
    if windows.step_ms != windows.size_ms:
        raise ValueError("a row has one status only in windows that don't overlap")
    clock = col(CLOCK)
    status = (
        when(windows.expired_at(clock), TOO_LATE)
        .when(windows.closed_at(clock), LATE)
        .otherwise(ON_TIME)
    )
    return clocked_df.withColumn(
        WINDOW_END, bucket_end(col(windows.time), windows.size_ms)
    ).withColumn(STATUS, status)


def assign_open_windows(clocked_df: DataFrame, windows: EventWindows) -> DataFrame:
    """Add the ends of each row's first and last window that were open on arrival, dropping rows with none."""
    step = windows.step_ms
    pane_end = bucket_end(col(windows.time), step)
    first_end = greatest(pane_end, bucket_end(col(CLOCK) - windows.delay_ms, step))
    windowed_df = clocked_df.withColumns(
        {FIRST_END: first_end, WINDOW_END: pane_end + (windows.size_ms - step)}
    )
    return windowed_df.where(col(FIRST_END) <= col(WINDOW_END)).drop(CLOCK)


def explode_windows(placed: DataFrame, windows: EventWindows) -> DataFrame:
    """Explode each row into one row per assigned window, identified by the window end."""
    window_ends = sequence(FIRST_END, WINDOW_END, lit(windows.step_ms))
    return placed.withColumn(WINDOW_END, explode(window_ends)).drop(FIRST_END)


def open_window_partials(
    clocked_df: DataFrame,
    keys: Sequence[str],
    measures: Measures,
    windows: EventWindows,
) -> DataFrame:
    """Compute partial aggregates for the windows that were still open when each row arrived."""
    partials = to_partials(
        assign_open_windows(clocked_df, windows),
        [*keys, FIRST_END, WINDOW_END],
        measures,
    )
    if windows.step_ms < windows.size_ms:
        # Pre-aggregate rows with the same window range so that only their results are exploded.
        partials = merge_partials(
            partials, [*keys, FIRST_END, WINDOW_END], measures
        ).withColumn(
            WINDOW_END, explode(sequence(FIRST_END, WINDOW_END, lit(windows.step_ms)))
        )
    return partials.drop(FIRST_END)
