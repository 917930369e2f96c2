"""Entry points that run the activity summaries on a directory of landing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stridelake.activity import motion, trainer
from stridelake.plans.zones import curated_serials
from stridelake.sources.lake import Lake
from stridelake.sources.landing import LandingData


def motion_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each consenting customer's phone activity sessions, with length and intensity."""
    data = LandingData(spark, data_dir)
    return motion.sessions(data.motion, data.customers)


def daily_activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate activity by customer and day, with totals, and save it as a curated table in a scratch lake."""
    data = LandingData(spark, data_dir)
    return Lake.scratch(spark).save(
        "daily_activity_curated", motion.daily_rollup(data.motion, data.customers)
    )


def motion_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trusted phone readings that are outliers for their user, such as spikes caused by impacts."""
    data = LandingData(spark, data_dir)
    return motion.find_outliers(data.motion, data.customers)


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of consenting customers with motion readings, per day and trailing week."""
    data = LandingData(spark, data_dir)
    return motion.estimate_active_users(data.motion, data.customers)


def trainer_step_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily steps on each trusted trainer, detected from drops in the measured distance."""
    data = LandingData(spark, data_dir)
    return trainer.daily_steps(
        data.trainer, curated_serials(data.customers, data.motion)
    )


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive readings in which a trainer reported the same distance."""
    return trainer.stuck_runs(LandingData(spark, data_dir).trainer)
