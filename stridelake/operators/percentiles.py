"""Exact percentiles of groups that are too large to sort in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when

from stridelake.functions.instants import period_index
from stridelake.operators.joins import lookup_join
from stridelake.sources.scratch import materialize


def _find_percentile_buckets(
    bucketed_df: DataFrame, keys: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """For each group and `_percent`, find the bucket containing the percentile and its `_rank` in that bucket."""
    count = col("count")
    group_window = Window.partitionBy(*keys)
    return (
        bucketed_df.groupBy(*keys, "_bucket")
        .count()
        .withColumn(
            "_below", F.sum(count).over(group_window.orderBy("_bucket")) - count
        )
        .withColumn("row_count", F.sum(count).over(group_window))
        .withColumn("_percent", explode(lit(list(percentiles))))
        .withColumn(
            "_rank",
            period_index(col("row_count") * col("_percent") + 99, 100) - col("_below"),
        )
        .filter(col("_rank").between(1, count))
        .select(*keys, "row_count", "_bucket", "_percent", "_rank")
    )


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    bucket_width: int = 1 << 14,
) -> DataFrame:
    """Return each group's `row_count` n and, for each named percentile p, the value at rank ceil(p * n / 100).

    `value_col` must hold integers, and neither it nor the keys may be null. The first pass builds a histogram to
    find the bucket containing each rank; the second counts the occurrences of each value in those buckets only.
    Both passes aggregate before shuffling.
    """
    bucketed_df = df.select(
        *keys, value_col, period_index(value_col, bucket_width).alias("_bucket")
    )
    target_buckets = materialize(
        _find_percentile_buckets(bucketed_df, keys, sorted(set(percentiles.values())))
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*keys, "_percent").orderBy(value_col)
    )
    agg_exprs = [
        F.min(when(col("_percent") == p, col(value_col))).alias(name)
        for name, p in percentiles.items()
    ]
    return (
        lookup_join(bucketed_df, target_buckets, [*keys, "_bucket"])
        .groupBy(*keys, "row_count", "_percent", "_rank", value_col)
        .count()
        .withColumn("_reached", cumulative_count)
        .filter(col("_reached") >= col("_rank"))
        .groupBy(*keys, "row_count")
        .agg(*agg_exprs)
    )
