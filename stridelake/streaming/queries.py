"""Run the streaming jobs by replaying a directory of landing tables in several deliveries, restarting after each.

Every function returns the job's final output table from a scratch lake.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stridelake.landing.ingest import write_landing_folder
from stridelake.models import steps
from stridelake.plans.zones import (
    curated_serials,
    trusted_customers,
    with_holder_counts,
)
from stridelake.schemas import CUSTOMER, FEEDS, TRAINER, TRAINING, TRUSTED_MOTION
from stridelake.sources import files
from stridelake.sources.lake import Lake
from stridelake.sources.landing import CUTOFF, LandingData, split_into_two_loads
from stridelake.sources.scratch import materialize
from stridelake.streaming import consent, landing, matching, readings, zones
from stridelake.streaming.runner import replay_landing_tables


def stream_landing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all three feeds as a stream and return the ledger of good, bad and blank line counts per file."""
    lake = Lake.scratch(spark)
    replay_landing_tables(
        lake,
        [LandingData(spark, data_dir).lines],
        lambda lines: landing.ingest_lines(lake, lines),
    )
    return landing.read_ledger(lake)


def lake_update_from_json(
    spark: SparkSession, data_dir: str, cutoff: int = CUTOFF
) -> DataFrame:
    """Ingest the JSON files in two incremental loads, split at `cutoff`, and return the training table."""
    lake = Lake.scratch(spark)
    inbox_dir = lake.path("inbox")
    for load_name, lines in split_into_two_loads(
        LandingData(spark, data_dir).lines, cutoff
    ).items():
        staging_dir = write_landing_folder(lines, lake.root)
        for feed in FEEDS:
            files.make_folder(spark, files.join(inbox_dir, feed))
            files.move(
                spark,
                files.join(staging_dir, feed),
                files.join(inbox_dir, feed, load_name),
            )
        landing.ingest_deliveries(lake, inbox_dir)
    return lake.growing("machine_learning_curated", TRAINING).read()


def stream_customer_trusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build customer_trusted by upserting customer records as they arrive."""
    lake = Lake.scratch(spark)
    replay_landing_tables(
        lake,
        [LandingData(spark, data_dir).customers],
        lambda customers: zones.trust_customers(lake, customers),
    )
    return lake.growing("customer_trusted", CUSTOMER).read()


def stream_accelerometer_trusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build accelerometer_trusted by filtering incoming phone readings on customer consent."""
    lake = Lake.scratch(spark)
    data = LandingData(spark, data_dir)
    replay_landing_tables(
        lake,
        [data.motion],
        lambda motion: zones.trust_motion(lake, motion, data.customers),
    )
    return lake.growing("accelerometer_trusted", TRUSTED_MOTION).read()


def stream_customers_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build customers_curated by promoting each trusted customer when their first phone reading arrives."""
    lake = Lake.scratch(spark)
    data = LandingData(spark, data_dir)
    trusted_df = materialize(trusted_customers(data.customers))
    replay_landing_tables(
        lake,
        [data.motion],
        lambda motion: zones.promote_customers(lake, motion, trusted_df),
    )
    return lake.growing("customers_curated", zones.PROMOTED_CUSTOMER).read()


def stream_step_trainer_trusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """step_trainer_trusted, fed with the curated customers' trainer readings as they land."""
    lake = Lake.scratch(spark)
    data = LandingData(spark, data_dir)
    curated_df = curated_serials(data.customers, data.motion)
    replay_landing_tables(
        lake,
        [data.trainer],
        lambda trainer: zones.trust_trainer_readings(lake, trainer, curated_df),
    )
    return lake.growing("step_trainer_trusted", TRAINER).read()


def stream_machine_learning_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table by joining trainer and phone readings that arrive within a day of each other."""
    lake = Lake.scratch(spark)
    data = LandingData(spark, data_dir)
    owners_df = materialize(
        with_holder_counts(curated_serials(data.customers, data.motion))
    )
    replay_landing_tables(
        lake,
        [data.trainer, data.motion],
        lambda *streams: matching.match_readings(lake, *streams, owners_df),
    )
    return lake.growing("machine_learning_curated", TRAINING).read()


def stream_consent_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return phone readings filtered on final consent status, with late consent backfilled and withdrawals purged."""
    lake = Lake.scratch(spark)
    data = LandingData(spark, data_dir)
    replay_landing_tables(
        lake,
        [data.customers.unionByName(data.export), data.motion],
        lambda customers, motion: consent.follow_consent(
            lake, customers, motion, purge=False
        ),
    )
    trusted_table = lake.growing("accelerometer_trusted", TRUSTED_MOTION)
    trusted_table.purge()
    trusted_table.vacuum()
    return trusted_table.read()


def stream_reading_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the trusted phone readings, keeping the earliest arrival of each."""
    lake = Lake.scratch(spark)
    data = LandingData(spark, data_dir)
    replay_landing_tables(
        lake,
        [data.motion],
        lambda motion: readings.drop_resends(lake, motion, data.customers),
    )
    return lake.growing("accelerometer_deduplicated", readings.DELIVERED_MOTION).read()


def stream_hourly_motion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly activity per consenting customer from readings that arrive at most a day late."""
    lake = Lake.scratch(spark)
    data = LandingData(spark, data_dir)
    replay_landing_tables(
        lake,
        [data.motion],
        lambda motion: readings.total_by_hour(lake, motion, data.customers),
    )
    return readings.read_hourly_motion(lake)


def stream_trainer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each trainer's readings as they arrive out of order."""
    lake = Lake.scratch(spark)
    replay_landing_tables(
        lake,
        [LandingData(spark, data_dir).trainer],
        lambda trainer: readings.track_sessions(lake, trainer),
    )
    return lake.growing("trainer_sessions", readings.TRAINER_SESSIONS).read()


def stream_step_scoring(
    spark: SparkSession, data_dir: str, cutoff: int = CUTOFF
) -> DataFrame:
    """Score incoming trusted phone readings with a model trained on the labels before `cutoff`."""
    lake = Lake.scratch(spark)
    data = LandingData(spark, data_dir)
    scorable_df = steps.filter_scorable_motion(data.motion, data.customers)
    model_path = steps.train_step_model(
        lake, scorable_df, data.labels, steps.PHONE_FEATURES, cutoff
    )
    replay_landing_tables(
        lake,
        [data.motion],
        lambda motion: readings.detect_steps(lake, motion, data.customers, model_path),
    )
    return lake.growing("accelerometer_scored", readings.SCORED_MOTION).read()
