"""Consent jobs that read a directory of landing tables and write any output tables to a scratch lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stridelake.consent import changes, erasure, exposure, funnel, history, reconcile
from stridelake.operators.joins import lookup_join
from stridelake.plans import zones
from stridelake.plans.build import LANDING_TABLES, build_zones
from stridelake.plans.queries import build_scratch_lake, machine_learning_curated_direct
from stridelake.schemas import TRUSTED_MOTION
from stridelake.session import run_concurrently
from stridelake.sources.lake import Lake
from stridelake.sources.landing import LandingData
from stridelake.sources.tables import SHARDS


def consent_leak_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each zone table for rows not covered by consent, both at build time and after the later export."""
    data = LandingData(spark, data_dir)
    consent_sources = {
        "customer_landing": data.customers,
        "customer_refresh": data.export,
    }
    return exposure.audit_leaks(build_scratch_lake(spark, data_dir), consent_sources)


def customer_trusted_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer_trusted rows added, removed or changed when the later export replaces the landing records."""
    data = LandingData(spark, data_dir)
    return changes.trusted_diff(data.customers, data.export)


def consent_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile accelerometer_trusted with the later export; `backfilled` flags readings of newly consenting users."""
    lake = Lake.scratch(spark)
    data = LandingData(spark, data_dir)
    table = lake.growing("accelerometer_trusted", TRUSTED_MOTION, SHARDS)
    table.append(zones.trusted_motion(data.motion, data.customers))
    reconcile.reconcile_motion(table, data.motion, data.export)
    previous_users = zones.consenting_users(data.customers).withColumn(
        "backfilled", lit(False)
    )
    return lookup_join(table.read(), previous_users, ["user_"], "left").fillna(
        {"backfilled": True}
    )


def closed_account_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase closed accounts from a copy of the lake and report the before, deleted and after row counts per table."""
    lake = Lake.scratch(spark)
    data = LandingData(spark, data_dir)
    run_concurrently(
        spark,
        lambda name: lake.save(name, data.read(name)),
        [*LANDING_TABLES, "step_labels"],
    )
    build_zones(lake)
    return erasure.erase_closed_accounts(lake, data.export, "later export").report


def consent_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's periods with and without research consent, after merging in the later export."""
    lake = Lake.scratch(spark)
    data = LandingData(spark, data_dir)
    history.merge_into_history(lake, data.customers)
    return history.merge_into_history(lake, data.export)


def accelerometer_since_consent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a stricter trusted motion table that excludes readings taken before the user consented to research."""
    data = LandingData(spark, data_dir)
    readings = history.motion_since_consent(data.motion, data.customers)
    return Lake.scratch(spark).save("accelerometer_since_consent", readings)


def accelerometer_consent_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate consent for each phone reading using the customer record in effect at the time of the reading."""
    data = LandingData(spark, data_dir)
    return history.consent_at_reading_time(data.motion, data.customers)


def stale_trusted_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trusted customers whose latest record withdraws consent or has a different serial number."""
    data = LandingData(spark, data_dir)
    return changes.stale_customers(data.customers, data.motion)


def machine_learning_curated_pseudonymized(
    spark: SparkSession, data_dir: str, salt: str = "research-export-1"
) -> DataFrame:
    """Build the research training table with emails replaced by salted hashes. Use a secret salt in production."""
    pseudonymized = exposure.pseudonymize(
        machine_learning_curated_direct(spark, data_dir), salt
    )
    return Lake.scratch(spark).save(
        "machine_learning_curated_pseudonymized", pseudonymized
    )


def shared_serial_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers who never consented to research but whose trainer readings are trusted via a shared serial."""
    data = LandingData(spark, data_dir)
    return exposure.exposed_decliners(data.customers, data.motion, data.trainer)


def consent_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per registration month, count customers who give each consent type, send motion and reach the training table."""
    data = LandingData(spark, data_dir)
    return funnel.funnel_by_month(data.customers, data.motion, data.trainer)
