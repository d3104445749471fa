"""Spark session creation and configuration."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column costs more than planning a micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Allow micro-batches and restarted queries to reuse Spark's generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    app_name: str = "rillmark",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with this library's default settings.

    Any other session also works, since no result depends on the session time zone.
    """
    builder = SparkSession.builder.appName(app_name).config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM."""
    return spark.sparkContext.master.split("[")[0] == "local"


@contextmanager
def using_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def cached(rows: DataFrame, *, eager: bool = True) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse across actions. Lineage is preserved, so lost blocks are recomputed.

    The cache is materialized up front, because concurrent actions could otherwise compute the same
    partition on different executors. Set ``eager=False`` if the first action runs on its own.
    """
    rows.persist()
    try:
        if eager:
            rows.select().write.format("noop").mode("append").save()
        yield rows
    finally:
        rows.unpersist()


def run_in_parallel(spark: SparkSession, *actions: Callable[[], object]) -> None:
    """Run independent Spark actions concurrently, wait for all to finish, and raise the first error."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action))
            for action in actions[1:]
        ]
        actions[0]()
    for future in futures:
        future.result()
