"""Queries that run the zone jobs on a folder of landing tables and write to a scratch lake."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from stridelake.landing.ingest import write_landing_folder
from stridelake.plans import build, crawl, jobs, zones
from stridelake.sources.lake import Lake
from stridelake.sources.landing import LandingData
from stridelake.sources.scratch import materialize

# Post-build reconciliation: row counts and distinct key counts for each job's input and output.
STAGE_VERIFICATION_SQL = """
WITH stage_keys AS (
    SELECT 'customer_trusted' AS table_name, false AS is_output, email AS owner FROM customer_landing
    UNION ALL SELECT 'customer_trusted', true, email FROM customer_trusted
    UNION ALL SELECT 'accelerometer_trusted', false, user_ FROM accelerometer_landing
    UNION ALL SELECT 'accelerometer_trusted', true, user_ FROM accelerometer_trusted
    UNION ALL SELECT 'customers_curated', false, email FROM customer_trusted
    UNION ALL SELECT 'customers_curated', true, email FROM customers_curated
    UNION ALL SELECT 'step_trainer_trusted', false, serialnumber FROM step_trainer_landing
    UNION ALL SELECT 'step_trainer_trusted', true, serialnumber FROM step_trainer_trusted
    UNION ALL SELECT 'machine_learning_curated', false, serialnumber FROM step_trainer_trusted
    UNION ALL SELECT 'machine_learning_curated', true, step_trainer_serialnumber FROM machine_learning_curated
), per_owner AS (
    SELECT table_name, is_output, owner, count(*) AS row_count FROM stage_keys GROUP BY ALL
)
SELECT
    table_name,
    CAST(sum(CASE WHEN is_output THEN 0 ELSE row_count END) AS BIGINT) AS rows_in,
    CAST(sum(CASE WHEN is_output THEN row_count ELSE 0 END) AS BIGINT) AS rows_out,
    count(owner) FILTER (WHERE NOT is_output) AS keys_in,
    count(owner) FILTER (WHERE is_output) AS keys_out
FROM per_owner
GROUP BY table_name
"""


class BuildInterrupted(RuntimeError):
    """Simulated failure used to test that a build can resume."""


def create_scratch_lake(spark: SparkSession, data_dir: str) -> Lake:
    """Create a scratch lake and register the three landing tables from `data_dir` in its database."""
    return LandingData(spark, data_dir).attach(
        Lake.scratch(spark), *build.LANDING_TABLES
    )


def build_scratch_lake(
    spark: SparkSession, data_dir: str, through: str = "machine_learning_curated"
) -> Lake:
    """Create a scratch lake and build the zone tables up to `through` from the landing tables in `data_dir`."""
    lake = create_scratch_lake(spark, data_dir)
    build.build_zones(lake, through=through)
    return lake


def _build_zone_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return build_scratch_lake(spark, data_dir, through=table_name).table(table_name)


def customer_landing_to_trusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build customer_trusted: the earliest registration with research consent for each email."""
    return _build_zone_table(spark, data_dir, "customer_trusted")


def accelerometer_landing_to_trusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build accelerometer_trusted: accelerometer readings from customers who consented to research."""
    return _build_zone_table(spark, data_dir, "accelerometer_trusted")


def customer_trusted_to_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build customers_curated: trusted customers with at least one accelerometer reading."""
    return _build_zone_table(spark, data_dir, "customers_curated")


def step_trainer_landing_to_trusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """step_trainer_trusted: each trainer reading once per curated customer who holds its serial."""
    return _build_zone_table(spark, data_dir, "step_trainer_trusted")


def machine_learning_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table: trusted step trainer and accelerometer readings joined by customer and timestamp."""
    return _build_zone_table(spark, data_dir, "machine_learning_curated")


def step_trainer_trusted_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """step_trainer_trusted without the copies that shared serials cause. True repeats stay."""
    lake = build_scratch_lake(spark, data_dir, through="customers_curated")
    return jobs.build_step_trainer_trusted(
        spark, lake.database, lake.path("step_trainer_trusted"), once=True
    )


def machine_learning_curated_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table with one row per match, so customers sharing a serial number are not overrepresented."""
    lake = build_scratch_lake(spark, data_dir, through="customers_curated")
    return jobs.build_machine_learning_curated(
        spark, lake.database, lake.path("machine_learning_curated"), once=True
    )


def machine_learning_curated_direct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the training data directly from the landing tables, skipping the intermediate zones."""
    data = LandingData(spark, data_dir)
    owners = materialize(
        zones.with_holder_counts(zones.curated_serials(data.customers, data.motion))
    )
    return zones.matches_per_holder(data.trainer, data.motion, owners)


def lake_build_from_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full build from the archived JSON lines and return the training table."""
    lake = Lake.scratch(spark)
    landing_folder = write_landing_folder(LandingData(spark, data_dir).lines, lake.root)
    return build.build_lake(spark, lake.database, landing_folder, lake.root)


def lake_build_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a build after its fourth job writes, resume it, and return the per-table build report."""

    def interrupt(_: DataFrame) -> None:
        raise BuildInterrupted

    lake = create_scratch_lake(spark, data_dir)
    with suppress(BuildInterrupted):
        build.build_zones(lake, "drill", checks={"step_trainer_trusted": interrupt})
    build.build_zones(lake, "drill")
    return build.build_report(lake, "drill")


def zone_folder_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lake, rerun the jobs with the refreshed customer export, and crawl the five output folders."""
    lake = LandingData(spark, data_dir).attach(
        build_scratch_lake(spark, data_dir), "customer_refresh"
    )
    folders = {name: lake.path(name) for name in jobs.ZONE_JOBS}
    for name, job in jobs.ZONE_JOBS.items():
        inputs = (
            {"customer_landing": "customer_refresh"}
            if name == "customer_trusted"
            else {}
        )
        job(spark, lake.database, folders[name], **inputs)
    return crawl.crawl_folders(spark, Lake.scratch(spark).database, folders)


def zone_adhoc_sql(
    spark: SparkSession, data_dir: str, statement: str = STAGE_VERIFICATION_SQL
) -> DataFrame:
    """Run `statement` with all landing, trusted and curated tables registered by name."""
    return build_scratch_lake(spark, data_dir).sql(statement)
