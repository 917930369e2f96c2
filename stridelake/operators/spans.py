"""Sessionization: merge nearby time spans into sessions or runs of any length."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lag, lit, sequence, when

from stridelake.functions.instants import HOUR, is_elapsed_within, period_index

BLOCK_LENGTH = HOUR

# Maps each measure column to the aggregate function that merges its values, such as F.sum or F.max.
Measures = Mapping[str, Callable[[str], Column]]


def preaggregate_spans(
    df: DataFrame, key: str, time_col: str, max_gap: int, aggregates: Sequence[Column]
) -> DataFrame:
    """Pre-aggregate timestamped rows into spans no longer than `max_gap` to reduce shuffle and sort volume."""
    bucket = period_index(time_col, math.gcd(max(max_gap, 1), BLOCK_LENGTH))
    bounds = [F.min(time_col).alias("start"), F.max(time_col).alias("end")]
    return (
        df.groupBy(key, bucket.alias("_cell")).agg(*bounds, *aggregates).drop("_cell")
    )


def _merge_spans_in_partition(
    spans: DataFrame,
    partition_keys: list[str],
    max_gap: int,
    measures: Measures,
    same: str | None,
    across_blocks: bool,
) -> DataFrame:
    ordered_window = Window.partitionBy(*partition_keys).orderBy("start")
    max_previous_end = F.max("end").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_session = is_elapsed_within(col("start"), max_previous_end, max_gap)
    if same:
        continues_session &= lag(same).over(ordered_window) == col(same)
    if across_blocks:
        continues_session &= lag("_block").over(ordered_window) != col("_block")
    return (
        spans.withColumn("_opens", when(continues_session, 0).otherwise(1))
        .withColumn("_number", F.sum("_opens").over(ordered_window))
        .groupBy(*partition_keys, "_number", *([same] if same else []))
        .agg(
            *(
                agg_fn(name).alias(name)
                for name, agg_fn in {"start": F.min, "end": F.max, **measures}.items()
            )
        )
    )


def merge_spans(
    spans: DataFrame,
    key: str,
    max_gap: int,
    measures: Measures,
    same: str | None = None,
    keep: Column | None = None,
) -> DataFrame:
    """Merge each key's spans, defined by `start` and `end`, that overlap or are at most `max_gap` apart.

    If `same` is set, adjacent spans merge only when that column is equal. `keep` filters the merged spans.
    Input spans must not cross an hour boundary; `preaggregate_spans` and `split_at_blocks` guarantee this.

    Spans are first merged within each hour. Only an hour's first and last merged spans can extend into another
    hour, so only those two are merged at key level, which keeps a hot key from overloading one task.
    """
    keep = lit(True) if keep is None else keep
    blocked_df = spans.withColumn("_block", period_index("start", BLOCK_LENGTH))
    hourly_df = _merge_spans_in_partition(
        blocked_df, [key, "_block"], max_gap, measures, same, across_blocks=False
    )

    span_number = col("_number")
    is_interior = (span_number > 1) & (
        span_number < F.max(span_number).over(Window.partitionBy(key, "_block"))
    )
    tagged_df = hourly_df.withColumn("_lane", when(is_interior, col("_block"))).filter(
        col("_lane").isNull() | keep
    )
    merged_df = _merge_spans_in_partition(
        tagged_df, [key, "_lane"], max_gap, measures, same, across_blocks=True
    )
    return merged_df.filter(keep).drop("_lane", "_number")


def split_at_blocks(spans: DataFrame, measures: Measures) -> DataFrame:
    """Split spans at hour boundaries. Only the first segment keeps the measures, so merging restores the span."""
    first_block = period_index("start", BLOCK_LENGTH)
    last_block = period_index("end", BLOCK_LENGTH)
    block = col("_block")
    segment = {
        "start": when(block == first_block, col("start")).otherwise(
            block * BLOCK_LENGTH
        ),
        "end": when(block == last_block, col("end")).otherwise(
            (block + 1) * BLOCK_LENGTH - 1
        ),
        **{name: when(block == first_block, col(name)) for name in measures},
    }
    return (
        spans.withColumn("_block", explode(sequence(first_block, last_block)))
        .withColumns(segment)
        .drop("_block")
    )
