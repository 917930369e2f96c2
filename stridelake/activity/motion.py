"""Aggregations of phone readings for consenting customers.

Each job takes landing or trusted readings and the customer records. It aggregates per user first and applies
the consent filter to the much smaller result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    date_add,
    explode,
    get,
    grouping_id,
    lit,
    stddev_pop,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    try_divide,
    when,
    xxhash64,
)

from stridelake.functions.instants import MINUTE, period_index, utc_day
from stridelake.functions.sensors import has_finite_axes, is_finite, magnitude
from stridelake.operators.joins import lookup_join
from stridelake.operators.ordered import BlockedWindow
from stridelake.operators.rows import present
from stridelake.operators.spans import merge_spans, preaggregate_spans
from stridelake.plans.zones import consenting_users, filter_by_consent
from stridelake.schemas import TRUSTED_MOTION
from stridelake.sources.scratch import materialize

# Merge function for each partial aggregate produced by `intensity_aggregates`.
INTENSITY_MERGE_FUNCTIONS = {
    "reading_count": F.sum,
    "magnitude_count": F.sum,
    "magnitude_sum": F.sum,
    "peak_magnitude": F.max,
}

# A sketch retains 2 ** 14 hashes: it is exact up to that many users, with a standard error of 0.8% above that.
_SKETCH_LG_NOM_ENTRIES = 14


def intensity_aggregates() -> list[Column]:
    """Return mergeable partial aggregates for a group of phone readings."""
    return [
        count("*").alias("reading_count"),
        count(magnitude()).alias("magnitude_count"),
        F.sum(magnitude()).alias("magnitude_sum"),
        F.max(magnitude()).alias("peak_magnitude"),
    ]


def intensity_merge_aggregates() -> list[Column]:
    """Return expressions that merge the `intensity_aggregates` of several groups."""
    return [
        merge_fn(name).alias(name)
        for name, merge_fn in INTENSITY_MERGE_FUNCTIONS.items()
    ]


def mean_magnitude() -> Column:
    """Compute the mean magnitude from `intensity_aggregates`, or null if no reading had a magnitude."""
    return try_divide("magnitude_sum", "magnitude_count").alias("mean_magnitude")


def sessions(
    motion: DataFrame, customers: DataFrame, max_gap: int = MINUTE
) -> DataFrame:
    """Sessionize each user's readings, starting a new numbered session after a gap over `max_gap` milliseconds."""
    spans = preaggregate_spans(
        motion.filter(present("user_", "timestamp_")),
        "user_",
        "timestamp_",
        max_gap,
        intensity_aggregates(),
    )
    all_sessions = materialize(
        merge_spans(spans, "user_", max_gap, INTENSITY_MERGE_FUNCTIONS)
    )
    user_window = BlockedWindow.in_time(["user_"], "start")
    return user_window.row_number(
        filter_by_consent(all_sessions, customers, like=all_sessions), "session_number"
    ).select(
        "user_",
        col("start").alias("session_start"),
        col("end").alias("session_end"),
        "session_number",
        "reading_count",
        mean_magnitude(),
        "peak_magnitude",
    )


def daily_rollup(motion: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate readings, users, active minutes and mean magnitude at the user_day, user, day and total grains."""
    user_days = (
        motion.filter(present("timestamp_"))
        .groupBy("user_", utc_day("timestamp_").alias("reading_day"))
        .agg(
            *intensity_aggregates(),
            count_distinct(period_index("timestamp_", MINUTE)).alias("active_minutes"),
        )
        .join(consenting_users(customers), "user_", "left_semi")
    )
    grain = get(lit(["user_day", "user", "day", "total"]), grouping_id().cast("int"))
    return (
        user_days.withColumn("member", col("user_"))
        .cube("user_", "reading_day")
        .agg(
            grain.alias("grain"),
            *intensity_merge_aggregates(),
            count_distinct("member").alias("user_count"),
            F.sum("active_minutes").alias("active_minutes"),
        )
        .select(
            "grain",
            "user_",
            "reading_day",
            "reading_count",
            "user_count",
            "active_minutes",
            mean_magnitude(),
        )
    )


def find_outliers(
    motion: DataFrame, customers: DataFrame, threshold: float = 3.5
) -> DataFrame:
    """Return readings whose magnitude is more than `threshold` standard deviations from the user's mean."""
    valid_readings = motion.filter(has_finite_axes()).select(
        *TRUSTED_MOTION.names, magnitude().alias("magnitude")
    )
    user_stats = materialize(
        valid_readings.groupBy("user_")
        .agg(avg("magnitude").alias("mean"), stddev_pop("magnitude").alias("deviation"))
        .filter(F.min("magnitude") < F.max("magnitude"))
        .join(consenting_users(customers), "user_", "left_semi")
    )
    z_score = try_divide(col("magnitude") - col("mean"), "deviation")
    scored = lookup_join(valid_readings, user_stats, ["user_"], like=motion).select(
        *valid_readings.columns, z_score.alias("z_score")
    )
    return scored.filter(is_finite("z_score") & (F.abs("z_score") > threshold))


def estimate_active_users(
    motion: DataFrame, customers: DataFrame, trailing_days: int = 7
) -> DataFrame:
    """Return the reading count and approximate daily and trailing-week active users for each day with readings.

    Each day has one fixed-size theta sketch. The weekly estimate comes from the union of the daily sketches.
    """
    daily_sketches = (
        motion.filter(present("timestamp_"))
        .groupBy("user_", utc_day("timestamp_").alias("day"))
        .count()
        .join(consenting_users(customers), "user_", "left_semi")
        .groupBy("day")
        # Hash the user first: sketches ignore empty strings, which are valid user keys here.
        .agg(
            F.sum("count").alias("count"),
            theta_sketch_agg(xxhash64("user_"), _SKETCH_LG_NOM_ENTRIES).alias("users"),
        )
    )

    def estimate_distinct_count(sketches: Column) -> Column:
        return theta_sketch_estimate(theta_union_agg(sketches, _SKETCH_LG_NOM_ENTRIES))

    is_same_day = col("age") == 0
    return (
        daily_sketches.withColumn("age", explode(lit(list(range(trailing_days)))))
        .groupBy(date_add("day", "age").alias("reading_day"))
        .agg(
            F.sum(when(is_same_day, col("count"))).alias("reading_count"),
            estimate_distinct_count(when(is_same_day, col("users"))).alias(
                "daily_users"
            ),
            estimate_distinct_count(col("users")).alias("weekly_users"),
        )
        .filter(present("reading_count"))
    )
