"""Entry points that run the audits on a directory of landing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stridelake.audits import joins, keys, readings, tables
from stridelake.plans.build import LANDING_TABLES
from stridelake.plans.queries import build_scratch_lake
from stridelake.plans.zones import plan_zones
from stridelake.sources.landing import LandingData


def zone_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each column of the written zone tables against the expected schema and report its nulls."""
    return tables.check_zone_schemas(build_scratch_lake(spark, data_dir))


def zone_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, distinct rows and distinct keys in every landing, trusted and curated table."""
    data = LandingData(spark, data_dir)
    landing_tables = {name: data.read(name) for name in LANDING_TABLES}
    return tables.row_counts(
        landing_tables | plan_zones(data.customers, data.motion, data.trainer)
    )


def landing_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, distinct values and range for every source column of the three landing tables."""
    data = LandingData(spark, data_dir)
    return tables.column_profiles({name: data.read(name) for name in LANDING_TABLES})


def duplicate_email_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report emails with multiple customer records and whether a tie-breaker determines the trusted record."""
    return keys.duplicate_emails(LandingData(spark, data_dir).customers)


def shared_serial_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report serials shared by several customers and the number of extra trusted rows each causes."""
    data = LandingData(spark, data_dir)
    return keys.shared_serials(data.customers, data.motion, data.trainer)


def near_miss_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report reading keys that fail to match a customer only because of case or surrounding spaces."""
    data = LandingData(spark, data_dir)
    return keys.near_misses(data.customers, data.motion, data.trainer)


def approx_hot_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report emails and serials that account for at least 1% of their feed and will skew its joins."""
    data = LandingData(spark, data_dir)
    return keys.hot_join_keys(data.motion, data.trainer)


def join_multiplicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report input, output and unmatched row counts for each of the lake's five joins."""
    data = LandingData(spark, data_dir)
    return joins.join_multiplicities(data.customers, data.motion, data.trainer)


def reading_drop_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why trainer readings are included in or dropped from the training table, by arrival day."""
    data = LandingData(spark, data_dir)
    return readings.drop_reasons(data.customers, data.motion, data.trainer)


def repeated_reading_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report timestamps with repeated readings, either exact duplicates or conflicting values."""
    data = LandingData(spark, data_dir)
    return readings.repeated_readings(data.motion, data.trainer)


def landing_lateness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late and how far out of order readings arrive, by feed and day."""
    data = LandingData(spark, data_dir)
    return readings.lateness(data.motion, data.trainer)


def approx_sensor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of each sensor value in the landing zone."""
    data = LandingData(spark, data_dir)
    return readings.estimate_sensor_quantiles(data.motion, data.trainer)
