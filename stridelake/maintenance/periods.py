"""Partition pruning and data skipping, to read only the time periods affected by a change."""

from __future__ import annotations

from collections.abc import Set
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnull, lit

from stridelake.operators.joins import lookup_join
from stridelake.schemas import BIGINT, STRING, make_schema
from stridelake.sources.lake import Lake
from stridelake.sources.tables import StoredTable, partition_by_period, isin_null_safe

Periods = Set[int | None]

# Above this limit, ranges are merged across the smallest gaps. This scans more data but does not affect results.
_MAX_RANGES = 32
_MAX_LONG = 2**63 - 1


def period_of(instant: str, length: int) -> Column:
    """Return the `period` of the timestamp column `instant`, numbered as in `partition_by_period`."""
    return expr(partition_by_period(instant, length)["period"]).alias("period")


def collect_periods(df: DataFrame) -> Periods:
    """Collect the distinct values of the `period` column."""
    return {row.period for row in df.select("period").distinct().collect()}


def build_period_filter(instant: str, length: int, periods: Periods) -> Column:
    """Build a filter covering all rows in `periods`, as range predicates that can be pushed down to Parquet."""
    sorted_periods = sorted(periods - {None})
    gaps = sorted(
        (gap for gap in pairwise(sorted_periods) if gap[1] - gap[0] > 1),
        key=lambda gap: gap[0] - gap[1],
    )
    bounds = [
        *sorted_periods[:1],
        *(bound for gap in sorted(gaps[: _MAX_RANGES - 1]) for bound in gap),
        *sorted_periods[-1:],
    ]
    conditions = [isnull(instant)] if None in periods else []
    for first, last in zip(bounds[::2], bounds[1::2]):
        # Period numbers come from integer division that truncates towards zero.
        start = first * length if first > 0 else (first - 1) * length + 1
        end = last * length if last < 0 else (last + 1) * length - 1
        conditions.append(
            col(instant).between(max(start, -_MAX_LONG - 1), min(end, _MAX_LONG))
        )
    return reduce(or_, conditions, lit(False))


def read_periods(
    table: StoredTable,
    instant: str,
    length: int,
    periods: Periods,
    before: str | None = None,
) -> DataFrame:
    """Read a superset of the rows in `periods`, pruning partitions if the table is partitioned by that period."""
    predicate = build_period_filter(instant, length, periods)
    if table.partition_by == partition_by_period(instant, length):
        predicate &= isin_null_safe("period", periods)
    return table.read(predicate, before)


class PeriodIndex:
    """A small index table that maps each owner to the periods in which they have readings."""

    def __init__(
        self, lake: Lake, name: str, owner: str, instant: str, length: int
    ) -> None:
        self.table = lake.growing(name, make_schema(**{owner: STRING}, period=BIGINT))
        self._owner = owner
        self._period = period_of(instant, length)

    def note(self, readings: DataFrame, load: str) -> None:
        self.table.append(readings.select(self._owner, self._period).distinct(), load)

    def of(self, owners: DataFrame) -> DataFrame:
        """Look up the (owner, `period`) pairs for `owners`. The result may contain duplicates."""
        return lookup_join(
            self.table.read(), owners.select(self._owner), [self._owner], "left_semi"
        )
