"""Running aggregates and as-of joins that avoid sorting all rows of a key in a single task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    last,
    least,
    lit,
    pmod,
    struct,
    when,
    zeroifnull,
)

from stridelake.functions.instants import HOUR, period_index
from stridelake.operators.joins import salt_hot_keys
from stridelake.operators.rows import union_all


def _null_safe_add(left: Column, right: Column) -> Column:
    return zeroifnull(left) + zeroifnull(right)


def _preceding_rows_window(
    keys: Sequence[str], order_by: Sequence[str], descending: bool = False
) -> WindowSpec:
    window = Window.partitionBy(*keys).orderBy(
        *(desc(name) if descending else name for name in order_by)
    )
    return window.rowsBetween(Window.unboundedPreceding, -1)


@dataclass(frozen=True, eq=False)
class BlockedWindow:
    """A window partitioned by non-null `keys`, sorted by `order` and evaluated per block.

    `block` must be non-decreasing along `order`, and `order` must have no ties. Each block is aggregated
    independently. A second window, over one summary row per block, propagates the aggregate across blocks.
    """

    keys: Sequence[str]
    order: Sequence[str]
    block: Column

    @classmethod
    def in_time(
        cls, keys: Sequence[str], time_col: str, block_length: int = HOUR
    ) -> BlockedWindow:
        """Create a window ordered by `time_col`. Each block holds at most one row per millisecond."""
        return cls(keys, [time_col], period_index(time_col, block_length))

    def row_number(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the 1-based row number within each key."""
        return self.sum_before(df, lit(1), output_col).withColumn(
            output_col, col(output_col) + 1
        )

    def sum_before(self, df: DataFrame, value: Column, output_col: str) -> DataFrame:
        """Add the sum of `value` over the key's preceding rows (0 for the first row)."""
        return self._running(df, F.sum(value), F.sum, _null_safe_add, output_col)

    def max_before(self, df: DataFrame, value: Column, output_col: str) -> DataFrame:
        """Add the maximum of `value` over the key's preceding rows (null for the first row)."""
        return self._running(df, F.max(value), F.max, greatest, output_col)

    def min_after(self, df: DataFrame, value: Column, output_col: str) -> DataFrame:
        """Add the minimum of `value` over the key's following rows (null for the last row)."""
        return self._running(
            df, F.min(value), F.min, least, output_col, descending=True
        )

    def _running(
        self,
        df: DataFrame,
        row_agg: Column,
        block_agg: Callable[[str], Column],
        combine: Callable[[Column, Column], Column],
        output_col: str,
        descending: bool = False,
    ) -> DataFrame:
        block_keys = [*self.keys, "_block"]
        blocked_df = df.withColumn("_block", self.block)
        prefix_agg = block_agg("_summary").over(
            _preceding_rows_window(self.keys, ["_block"], descending)
        )
        prefix_df = (
            blocked_df.groupBy(*block_keys)
            .agg(row_agg.alias("_summary"))
            .withColumn("_carried", prefix_agg)
        )
        local_df = blocked_df.withColumn(
            "_local",
            row_agg.over(_preceding_rows_window(block_keys, self.order, descending)),
        )
        total = combine(col("_carried"), col("_local"))
        return local_df.join(prefix_df, block_keys).select(
            *df.columns, total.alias(output_col)
        )


def lag_within(
    df: DataFrame, key: str, time_col: str, value: Column, max_age: int, output_col: str
) -> DataFrame:
    """Add the latest non-null `value` from the key's preceding rows, or null if it is older than `max_age`.

    Timestamps must be unique per key. The window is partitioned into time blocks, and rows near the end of a
    block are replicated into the next one so that the lookback works across block boundaries.
    """
    length = max(HOUR, max_age)
    block = period_index(time_col, length)
    blocks = when(
        pmod(time_col, lit(length)) >= length - max_age, array(block, block + 1)
    ).otherwise(array(block))
    preceding_window = _preceding_rows_window([key, "_block"], [time_col])
    age = col(time_col) - F.max(when(value.isNotNull(), col(time_col))).over(
        preceding_window
    )
    return (
        df.withColumn("_block", explode(blocks))
        .withColumn(
            output_col,
            when(age <= max_age, last(value, ignorenulls=True).over(preceding_window)),
        )
        .filter(col("_block") == block)
        .drop("_block")
    )


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    event_time: str,
    version_time: str,
    block_length: int = HOUR,
) -> DataFrame:
    """Left-join each event to the latest version of its key at or before the event time.

    Keys and timestamps must be non-null, and version timestamps must be unique per key. Events and versions are
    sorted together within time blocks, each seeded with the version in effect at its start, so one sort is enough
    however many events and versions a key has. Skewed blocks are also salted.
    """
    block_keys = [key, "_block"]
    payload = struct(
        version_time,
        *(name for name in versions.columns if name not in (key, version_time)),
    )
    block_events = events.withColumn("_block", period_index(event_time, block_length))
    changes = versions.select(
        key,
        period_index(version_time, block_length).alias("_block"),
        payload.alias("_version"),
    )

    seed_versions = (
        union_all([block_events.select(*block_keys).distinct(), changes])
        .groupBy(*block_keys)
        .agg(F.max("_version").alias("_version"))
        .withColumn(
            "_version",
            F.max("_version").over(_preceding_rows_window([key], ["_block"])),
        )
        .filter(col("_version").isNotNull())
    )
    block_events, block_versions, partition_keys = salt_hot_keys(
        block_events, changes.unionByName(seed_versions), block_keys
    )

    is_event = col("_version").isNull()
    preceding_window = _preceding_rows_window(partition_keys, ["_time", "_is_event"])
    return (
        union_all([block_events, block_versions])
        .withColumns(
            {
                "_time": coalesce(col("_version")[version_time], event_time),
                "_is_event": is_event,
            }
        )
        .withColumn(
            "_in_force", last("_version", ignorenulls=True).over(preceding_window)
        )
        .filter("_is_event")
        .select(*events.columns, "_in_force.*")
    )
