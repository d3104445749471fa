"""Streaming per-ad metrics over one-minute sliding windows, computed by user-defined Python functions."""

from __future__ import annotations

import operator
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillmark.jobs.ads.clicks import MESSAGES, get_valid_clicks
from rillmark.jobs.ads.trend import LAST_MINUTE
from rillmark.jobs.folders import ArchiveRun
from rillmark.operators.lateness import EventWindows
from rillmark.operators.unions import union_all
from rillmark.operators.user_code import UserAggregate, WindowFunction
from rillmark.sinks import Sink
from rillmark.streaming.runs import Run, StreamJob
from rillmark.streaming.window_queries import (
    aggregate_task,
    function_task,
    start_window_tasks,
)


def count_total_and_top_user_clicks(
    ad: tuple, window: tuple[int, int], clicks: Iterator[tuple]
) -> Iterator[tuple[int, int]]:
    """Yield a window's total click count and the highest count for any non-null user.

    Clicks arrive sorted by user, so they do not need to be buffered.
    """
    total_clicks = max_user_clicks = user_clicks = 0
    previous_uid = None
    for click in clicks:
        total_clicks += 1
        user_clicks = user_clicks + 1 if click.uid == previous_uid else 1
        previous_uid = click.uid
        if user_clicks > max_user_clicks and previous_uid is not None:
            max_user_clicks = user_clicks
    yield total_clicks, max_user_clicks


CLICK_COUNT = UserAggregate(
    int,
    lambda clicks, _: clicks + 1,
    operator.add,
    lambda clicks: (clicks,),
    "click_count bigint",
)
BUSIEST_USER = WindowFunction(
    count_total_and_top_user_clicks, ["uid"], "rows_seen bigint, top_user_clicks bigint"
)


def start_ad_windows(
    messages: DataFrame,
    aggregated: Sink,
    processed: Sink,
    run: Run,
    *,
    aggregate: UserAggregate = CLICK_COUNT,
    value: str = "uid",
    function: WindowFunction = BUSIEST_USER,
    windows: EventWindows = LAST_MINUTE,
) -> StreamJob:
    """When an ad's window closes, append the results of ``aggregate`` on ``value`` and ``function`` on its clicks."""
    clicks = get_valid_clicks(messages).select(
        *dict.fromkeys(["seq", "ad_id", windows.time, value, *function.columns])
    )
    tasks = [
        aggregate_task(["ad_id"], value, aggregate, aggregated),
        function_task(["ad_id"], function, processed),
    ]
    return start_window_tasks(clicks, windows, tasks, run)


def ad_sliding_user_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ad's total and top-user click counts in one-minute windows sliding every 10 seconds."""
    archive_run = ArchiveRun(spark, data_dir, "ad-windows")
    key_schema = "ad_id string, window_end timestamp"
    aggregated = archive_run.append_table(
        "aggregated", f"{key_schema}, {CLICK_COUNT.schema}"
    )
    processed = archive_run.append_table(
        "processed", f"{key_schema}, {BUSIEST_USER.schema}"
    )
    archive_run.replay(MESSAGES, ["payload"], start_ad_windows, aggregated, processed)
    # A window's two rows come from different tables, so map-side aggregation would not reduce the shuffle.
    combined = union_all(aggregated.read(), processed.read()).repartition(
        "ad_id", "window_end"
    )
    return combined.groupBy("ad_id", "window_end").agg(
        *[F.max(name).alias(name) for name in combined.columns[2:]]
    )
