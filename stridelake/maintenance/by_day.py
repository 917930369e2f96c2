"""Trusted phone readings partitioned by UTC day. Readings without a timestamp go to the null partition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DateType, StructType

from stridelake.functions.instants import utc_day
from stridelake.operators.rows import count_row_occurrences
from stridelake.plans.zones import trusted_motion
from stridelake.schemas import TRUSTED_MOTION, extend_schema
from stridelake.sources.catalog import read_table
from stridelake.sources.lake import Lake

TABLE = "accelerometer_trusted_by_day"


def _daily_schema(day_column: str) -> StructType:
    return extend_schema(TRUSTED_MOTION, **{day_column: DateType()})


def _trusted_motion_with_day(
    motion: DataFrame, customers: DataFrame, day_column: str
) -> DataFrame:
    return trusted_motion(motion, customers).withColumn(
        day_column, utc_day("timestamp_")
    )


def write_daily_partitions(
    lake: Lake, motion: DataFrame, customers: DataFrame, day_column: str = "reading_day"
) -> list[str]:
    """Overwrite the table with the trusted readings, partitioned by day, and register the partitions.

    Returns the superseded folders that `StoredTable.vacuum` left in place.
    """
    table = lake.plain(TABLE, _daily_schema(day_column), [day_column])
    table.replace(_trusted_motion_with_day(motion, customers, day_column))
    return table.vacuum()


def append_delivery(
    lake: Lake,
    motion: DataFrame,
    customers: DataFrame,
    load: str,
    day_column: str = "reading_day",
) -> None:
    """Append a batch's trusted readings to their daily partitions, however late they arrive.

    Existing files are unchanged, new partitions are registered, and an already committed `load` is skipped.
    """
    lake.plain(TABLE, _daily_schema(day_column), [day_column]).append(
        _trusted_motion_with_day(motion, customers, day_column), load
    )


def read_daily_partitions(
    lake: Lake, day_filter: Column | str = "", day_column: str = "reading_day"
) -> DataFrame:
    """Read the table with its pinned schema. A filter on the day column enables partition pruning."""
    return read_table(
        lake.spark, lake.database, TABLE, _daily_schema(day_column), day_filter
    )


def delivery_report(
    lake: Lake, load: str, day_column: str = "reading_day"
) -> DataFrame:
    """Count each day's rows before, added by and after `load`, which must be the latest load."""
    table = lake.open(TABLE)
    counts = count_row_occurrences(
        rows_before=table.read(before=load).select(day_column),
        rows_after=table.read().select(day_column),
    )
    rows_added = col("rows_after") - col("rows_before")
    return counts.select(
        day_column, "rows_before", rows_added.alias("rows_added"), "rows_after"
    )
