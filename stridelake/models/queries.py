"""Entry points that train the models on a directory of landing tables and save them to a scratch lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stridelake.models import anomalies, distance, positions, steps
from stridelake.plans.zones import matched_readings, trusted_serials
from stridelake.sources.lake import Lake
from stridelake.sources.landing import CUTOFF, LandingData


def _load_matched_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    data = LandingData(spark, data_dir)
    return matched_readings(data.trainer, data.motion, trusted_serials(data.customers))


def training_column_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between trainer distance and phone motion in the matched readings."""
    return distance.correlations(_load_matched_readings(spark, data_dir))


def distance_regression(
    spark: SparkSession, data_dir: str, cutoff: int = CUTOFF
) -> DataFrame:
    """Fit a linear model of trainer distance from phone motion and evaluate it on readings at or after `cutoff`."""
    return distance.fit_distance_model(
        Lake.scratch(spark), _load_matched_readings(spark, data_dir), cutoff
    )


def step_classifier(
    spark: SparkSession, data_dir: str, cutoff: int = CUTOFF
) -> DataFrame:
    """Train a step classifier on the matched readings before `cutoff` and score the rest."""
    labels = LandingData(spark, data_dir).labels
    return steps.classify_later_steps(
        Lake.scratch(spark), _load_matched_readings(spark, data_dir), labels, cutoff
    )


def phone_position_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each ten-second window of a consenting customer's readings to one of four phone position clusters."""
    data = LandingData(spark, data_dir)
    return positions.cluster_phone_positions(data.motion, data.customers)


def motion_anomaly_model(
    spark: SparkSession, data_dir: str, min_readings: int = 10
) -> DataFrame:
    """Rank each consenting customer's sessions by their deviation from that customer's usual pattern."""
    return anomalies.rank_sessions(
        Lake.scratch(spark),
        _load_matched_readings(spark, data_dir),
        min_readings=min_readings,
    )
