"""Arithmetic on instants stored as bigint epoch milliseconds, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    date_from_unix_date,
    lit,
    trunc,
    try_subtract,
    when,
)

SECOND = 1_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

_LEAST, _GREATEST = -(2**63), 2**63 - 1


def period_index(instant: Column | str, period_ms: int) -> Column:
    """Floor-divide `instant` by `period_ms`. The result is exact, including for instants before 1970."""
    value = col(instant) if isinstance(instant, str) else instant
    return call_function("div", value, lit(period_ms)) - (value % period_ms < 0).cast(
        "long"
    )


def period_start(instant: Column | str, period_ms: int) -> Column:
    """Round `instant` down to a multiple of `period_ms`, clamping to the minimum bigint on underflow."""
    index = period_index(instant, period_ms)
    return when(index <= _LEAST // period_ms, _LEAST).otherwise(index * period_ms)


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of `instant`, or null if it is outside the supported date range."""
    return date_from_unix_date(period_index(instant, DAY).try_cast("int"))


def utc_month(instant: Column | str) -> Column:
    """Return the first day of the UTC month containing `instant`."""
    return trunc(utc_day(instant), "month")


def elapsed_millis(end: Column, start: Column) -> Column:
    """Return `end - start`, clamped to the bigint range if corrupt timestamps overflow it; null if either is null."""
    return coalesce(
        try_subtract(end, start), when(end > start, _GREATEST).when(end < start, _LEAST)
    )


def is_elapsed_within(end: Column, start: Column, limit_ms: int) -> Column:
    """Check whether `elapsed_millis` is at most `limit_ms`; null if either instant is null."""
    return elapsed_millis(end, start) <= limit_ms
