"""Time bucketing and formatting for epoch milliseconds.

All functions use integer arithmetic with an explicit UTC offset, so results are independent of the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    concat_ws,
    date_from_unix_date,
    lit,
    lpad,
    pmod,
    when,
)

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS


def bucket_start(epoch_ms: Column, size_ms: int, offset_ms: int = 0) -> Column:
    """Return the start of the bucket containing ``epoch_ms``, aligned to a time zone ``offset_ms`` ahead of UTC."""
    return epoch_ms - pmod(epoch_ms + offset_ms, size_ms)


def bucket_end(epoch_ms: Column, size_ms: int) -> Column:
    """Return the exclusive bucket end: the next multiple of ``size_ms`` strictly after ``epoch_ms``."""
    return bucket_start(epoch_ms, size_ms) + size_ms


def bucket_number(epoch_ms: Column, size_ms: int) -> Column:
    """Return the bucket index relative to the epoch, which is negative for earlier times."""
    return call_function("div", bucket_start(epoch_ms, size_ms), lit(size_ms))


def format_date(epoch_ms: Column, offset_ms: int = 0) -> Column:
    """Format the date as ``yyyy-MM-dd``."""
    return date_from_unix_date(
        bucket_number(epoch_ms + offset_ms, DAY_MS).cast("int")
    ).cast("string")


def format_time(epoch_ms: Column, offset_ms: int = 0) -> Column:
    """Format the time of day as ``HH:mm:ss``, truncating fractional seconds."""

    def format_part(unit_ms: int, cycle_ms: int) -> Column:
        units = call_function("div", pmod(epoch_ms + offset_ms, cycle_ms), lit(unit_ms))
        return lpad(units.cast("string"), 2, "0")

    parts = (
        format_part(HOUR_MS, DAY_MS),
        format_part(MINUTE_MS, HOUR_MS),
        format_part(SECOND_MS, MINUTE_MS),
    )
    return when(epoch_ms.isNotNull(), concat_ws(":", *parts))


def format_timestamp(epoch_ms: Column, offset_ms: int = 0) -> Column:
    """Format the date and time as ``yyyy-MM-dd HH:mm:ss``."""
    return concat(
        format_date(epoch_ms, offset_ms), lit(" "), format_time(epoch_ms, offset_ms)
    )
