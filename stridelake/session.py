"""Recommended Spark configuration for the lake's jobs, and helpers for running in an existing session."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_CONCURRENT_JOBS = 16

# Builds, updates and streams run many short jobs with similar plans. These settings let them reuse generated code and
# compile it without resolving every class name through the session's remote class loader.
SHORT_JOB_SETTINGS = {
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# These settings only affect performance and memory usage, not results.
RECOMMENDED_SETTINGS = {
    **SHORT_JOB_SETTINGS,
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "stridelake", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings, overridden by `settings`."""
    merged_settings = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply `settings` to the session, restoring the previous values on exit."""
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


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run the Spark `job` on independent items in a thread pool, so one job's stragglers do not block the others."""
    with ThreadPoolExecutor(max_workers=_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
