"""Detect training sessions that deviate from a customer's usual stepping pattern.

Each session has two features, force and pace, and a customer's profile holds their means. The within-customer
variance is pooled across all customers, since each has few sessions. Scoring is leave-one-out: a session is compared
with the customer's *other* sessions, so an outlier cannot bias its own baseline. The fewer other sessions there are,
the more the baseline shrinks towards the population mean.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    floor,
    greatest,
    lit,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from stridelake.functions.instants import MINUTE, SECOND
from stridelake.models.distance import filter_valid_matches
from stridelake.operators.joins import lookup_join
from stridelake.operators.ordered import BlockedWindow, lag_within
from stridelake.operators.rows import present, union_all
from stridelake.operators.spans import merge_spans, preaggregate_spans
from stridelake.sources.lake import Lake
from stridelake.sources.scratch import materialize

FEATURES = ("force", "pace")

# In m/s^2. Stepping stays well below this, so a larger magnitude indicates an impact or a corrupt value.
_MAX_MAGNITUDE = 25.0

# In milliseconds. Readings further apart than this give an unreliable slope estimate.
_MAX_INTERVAL = 300
_EPSILON = 1e-9


def _instants(matches: DataFrame) -> DataFrame:
    """Aggregate to one row per user and timestamp, with the magnitude's `slope` since the previous timestamp."""
    is_valid = col("magnitude") <= _MAX_MAGNITUDE
    time = col("sensorreadingtime")
    per_timestamp = (
        filter_valid_matches(matches)
        .groupBy(col("accelerometer_user").alias("user_"), time)
        .agg(
            F.count("*").alias("readings"),
            count_if(~is_valid).alias("faulty"),
            avg(when(is_valid, col("magnitude"))).alias("magnitude"),
        )
    )
    sample = when(present("magnitude"), struct(time.alias("time"), "magnitude"))
    with_previous = lag_within(
        per_timestamp, "user_", "sensorreadingtime", sample, _MAX_INTERVAL, "last"
    )
    slope = (
        (col("magnitude") - col("last.magnitude")) / (time - col("last.time")) * SECOND
    )
    return with_previous.withColumn("slope", slope)


def compute_session_features(matches: DataFrame, gap: int = MINUTE) -> DataFrame:
    """Sessionize matched readings and compute `FEATURES`. `faulty_readings` are counted but excluded from the features.

    `force` is the standard deviation of the acceleration magnitude. `pace` is the frequency, in hertz, of a sine wave
    with the same standard deviation and mean square slope. Either is null if there is too little data to compute it.
    """
    magnitude = col("magnitude")
    slope = col("slope")
    totals = {
        "reading_count": F.sum("readings"),
        "faulty_readings": F.sum("faulty"),
        "magnitudes": F.count(magnitude),
        "magnitude_sum": F.sum(magnitude),
        "magnitude_squares": F.sum(magnitude * magnitude),
        "slopes": F.count(slope),
        "slope_squares": F.sum(slope * slope),
    }
    agg_exprs = [total.alias(name) for name, total in totals.items()]
    spans = preaggregate_spans(
        _instants(matches), "user_", "sensorreadingtime", gap, agg_exprs
    )
    mean, mean_square = (
        try_divide(name, "magnitudes")
        for name in ("magnitude_sum", "magnitude_squares")
    )
    variance = F.abs(mean_square - mean * mean)
    pace = sqrt(try_divide("slope_squares", "slopes") / (variance + _EPSILON)) / (
        2 * math.pi
    )
    return merge_spans(spans, "user_", gap, dict.fromkeys(totals, F.sum)).select(
        "user_",
        col("start").alias("session_start"),
        col("end").alias("session_end"),
        "reading_count",
        "faulty_readings",
        sqrt(variance).alias("force"),
        pace.alias("pace"),
    )


def _moment_aggregates() -> list[Column]:
    return [
        aggregate(name).alias(f"{name}_{moment}")
        for name in FEATURES
        for moment, aggregate in (("usual", avg), ("variance", var_pop))
    ]


def build_user_profiles(sessions: DataFrame) -> DataFrame:
    """Return each user's number of `sessions` and the mean and variance of each feature."""
    return sessions.groupBy("user_").agg(
        F.count("*").alias("sessions"), *_moment_aggregates()
    )


def _pooled_variance(profiles: DataFrame) -> Row:
    count = col("sessions")
    pooled = (
        try_divide(F.sum(count * col(f"{name}_variance")), F.sum(count - 1)).alias(name)
        for name in FEATURES
    )
    return profiles.agg(*pooled).first()


def _feature_z_score(
    feature: str, population: Row, within_variance: float | None
) -> Column:
    """Return the z-score of a session's feature against the value expected from the user's other sessions."""
    if within_variance is None or within_variance < _EPSILON:
        return lit(0.0)
    prior_sessions = within_variance / max(
        population[f"{feature}_variance"] - within_variance, _EPSILON
    )
    value, count = col(feature), col("sessions")
    weight = count - 1 + prior_sessions
    expected = (
        count * col(f"{feature}_usual")
        - value
        + prior_sessions * population[f"{feature}_usual"]
    ) / weight
    return (value - expected) / sqrt(within_variance * (1 + 1 / weight))


def rank_sessions(
    lake: Lake, matches: DataFrame, threshold: float = 1.4, min_readings: int = 10
) -> DataFrame:
    """Score each session against its customer's profile and rank sessions per customer, most anomalous first.

    `anomaly_score` is the root mean square of the feature z-scores, `main_departure` names the feature that deviates
    most, and `is_anomaly` flags scores above `threshold`. Profiles are saved as stepping_profiles. Sessions with a null
    pace or fewer than `min_readings` valid readings are excluded from profiles and get nulls for these and the rank.
    """
    session_features = materialize(compute_session_features(matches))
    is_scorable = present("pace") & (
        col("reading_count") - col("faulty_readings") >= min_readings
    )
    sessions = session_features.filter(is_scorable)
    profiles = lake.save("stepping_profiles", build_user_profiles(sessions))
    population = sessions.agg(*_moment_aggregates()).first()
    within_variances = _pooled_variance(profiles)
    squared_z = {
        f"_{name}": F.pow(_feature_z_score(name, population, within_variances[name]), 2)
        for name in FEATURES
    }
    score = F.round(sqrt(sum(map(col, squared_z)) / len(FEATURES)), 6)
    top_feature = greatest(
        *(
            struct(col(f"_{name}").alias("size"), lit(name).alias("name"))
            for name in FEATURES
        )
    )
    scored = materialize(
        lookup_join(sessions, profiles, ["user_"])
        .withColumns(squared_z)
        .select(
            *sessions.columns,
            score.alias("anomaly_score"),
            top_feature["name"].alias("main_departure"),
        )
        .withColumns(
            {
                "is_anomaly": col("anomaly_score") > threshold,
                "_calm": -col("anomaly_score"),
            }
        )
    )
    rank_window = BlockedWindow(
        ["user_"], ["_calm", "session_start"], floor(col("_calm") * 100)
    )
    return union_all(
        [
            rank_window.row_number(scored, "anomaly_rank").drop("_calm"),
            session_features.filter(~is_scorable),
        ]
    )
