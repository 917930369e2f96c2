"""Entry points that run the alignment jobs on a directory of landing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stridelake.alignment import clocks, identities, owners
from stridelake.plans.zones import curated_serials, trusted_serials
from stridelake.sources.lake import Lake
from stridelake.sources.landing import LandingData


def nearest_reading_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each trainer reading to its owner's nearest phone reading, which an exact timestamp join may miss."""
    data = LandingData(spark, data_dir)
    return clocks.nearest_matches(
        data.trainer, data.motion, trusted_serials(data.customers)
    )


def device_clock_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the clock offset between each trainer and its owner's phone."""
    data = LandingData(spark, data_dir)
    return clocks.clock_offsets(
        data.trainer, data.motion, trusted_serials(data.customers)
    )


def machine_learning_curated_clock_corrected(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Build the training table with trainer clock offsets corrected, recovering customers lost to clock skew."""
    data = LandingData(spark, data_dir)
    training_rows = clocks.corrected_matches(
        data.trainer, data.motion, trusted_serials(data.customers)
    )
    return Lake.scratch(spark).save(
        "machine_learning_curated_clock_corrected", training_rows
    )


def customer_match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report match coverage between phone and trainer readings for each curated customer."""
    data = LandingData(spark, data_dir)
    return clocks.match_coverage(
        data.trainer, data.motion, curated_serials(data.customers, data.motion)
    )


def step_trainer_reading_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve which holder of a shared serial used the trainer at each timestamp, where possible."""
    data = LandingData(spark, data_dir)
    return owners.reading_owners(
        data.trainer, data.motion, curated_serials(data.customers, data.motion)
    )


def orphan_serial_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the likely owner of each trainer whose serial has no customer record."""
    data = LandingData(spark, data_dir)
    return owners.orphan_owners(data.trainer, data.motion, data.customers)


def device_owner_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign trainers one-to-one to consenting customers and save the result as a table in a scratch lake."""
    data = LandingData(spark, data_dir)
    assignment = owners.assign_owners(data.trainer, data.motion, data.customers)
    return Lake.scratch(spark).save("device_owner_assignment", assignment)


def machine_learning_curated_reassigned(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Build the training table using both recorded trainer owners and those inferred from the readings."""
    lake = Lake.scratch(spark)
    data = LandingData(spark, data_dir)
    assignment = lake.save(
        "device_owner_assignment",
        owners.assign_owners(data.trainer, data.motion, data.customers),
    )
    training_rows = owners.build_reassigned_matches(
        data.trainer, data.motion, trusted_serials(data.customers), assignment
    )
    return lake.save("machine_learning_curated_reassigned", training_rows)


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts linked by normalized email or phone number and flag clusters with mixed consent."""
    return identities.identity_clusters(LandingData(spark, data_dir).customers)
