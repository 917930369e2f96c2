"""Time-tolerance joins, implemented as equi-joins on short time buckets to spread hot keys across partitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lag, lead, lit, pmod, when

from stridelake.functions.instants import period_index
from stridelake.operators.joins import TIME_BUCKET_MS, join_readings
from stridelake.operators.stretches import estimate_partition_count


def _bucket_length(tolerance: int) -> int:
    # Longer buckets replicate fewer rows to adjacent buckets and compress better, but compare more out-of-range pairs.
    return max(8 * tolerance, TIME_BUCKET_MS)


def _with_time_bucket(df: DataFrame, time_col: str, tolerance: int) -> DataFrame:
    return df.withColumn("_cell", period_index(time_col, _bucket_length(tolerance)))


def _explode_nearby_buckets(df: DataFrame, time_col: str, tolerance: int) -> DataFrame:
    length = _bucket_length(tolerance)
    bucket = period_index(time_col, length)
    offset = pmod(time_col, lit(length))
    buckets = (
        when(offset < tolerance, array(bucket - 1, bucket))
        .when(offset >= length - tolerance, array(bucket, bucket + 1))
        .otherwise(array(bucket))
    )
    return df.withColumn("_cell", explode(buckets))


def _abs_difference(left: str, right: str) -> Column:
    return F.abs(col(left) - col(right))


def _repartition_by_bucket(
    left: DataFrame, right: DataFrame, key: str
) -> list[DataFrame]:
    """Co-partition both sides so that per-bucket operations and the join share one shuffle, sized to the input."""
    num_partitions = estimate_partition_count(left, right)
    return [df.repartition(num_partitions, "_cell", key) for df in (left, right)]


def join_within_tolerance(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    tolerance: int,
    distinct: bool = False,
) -> DataFrame:
    """Join rows that have the same key and timestamps at most `tolerance` apart.

    If `distinct` is set, both sides are deduplicated before the join.
    """
    sides = _explode_nearby_buckets(left, left_time, tolerance), _with_time_bucket(
        right, right_time, tolerance
    )
    if distinct:
        sides = (df.distinct() for df in _repartition_by_bucket(*sides, key))
    joined_df = join_readings(*sides, ["_cell", key])
    return joined_df.filter(_abs_difference(left_time, right_time) <= tolerance).drop(
        "_cell"
    )


def join_nearest(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    tolerance: int,
    series: str,
    ties: Sequence[str] = (),
) -> DataFrame:
    """Join each left row to the nearest right row within `tolerance` in every `series` with the same key.

    Equidistant matches resolve to the earlier row. Rows of a series with the same timestamp are deduplicated by
    keeping the first in `ties` order, nulls first. Each right row carries its previous and next timestamps, so the
    join condition identifies the nearest row without emitting other candidates.
    """
    left, right = _repartition_by_bucket(
        _with_time_bucket(left, left_time, tolerance),
        _explode_nearby_buckets(right, right_time, tolerance),
        key,
    )
    bucket_window = Window.partitionBy("_cell", key, series)
    ordered_window = bucket_window.orderBy(right_time)
    right = right.withColumn(
        "_previous", lag(right_time).over(bucket_window.orderBy(right_time, *ties))
    )
    candidates = right.filter(
        ~col("_previous").eqNullSafe(col(right_time))
    ).withColumns(
        {
            "_previous": lag(right_time).over(ordered_window),
            "_next": lead(right_time).over(ordered_window),
        }
    )
    distance = _abs_difference(left_time, right_time)
    is_nearest = (
        (distance <= tolerance)
        & (
            col("_previous").isNull()
            | (distance < _abs_difference(left_time, "_previous"))
        )
        & (col("_next").isNull() | (distance <= _abs_difference(left_time, "_next")))
    )
    joined_df = join_readings(left, candidates, ["_cell", key])
    return joined_df.filter(is_nearest).drop("_cell", "_previous", "_next")
