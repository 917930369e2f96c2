"""The five zone jobs. Each reads its inputs by catalog name, and writes and registers one Parquet table.

Each job returns a DataFrame read back from its table. The output path is a plain Parquet folder that is overwritten
on rerun. Superseded files are deleted if this run wrote them; otherwise they are hidden and reported.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stridelake.plans import zones
from stridelake.schemas import TRUSTED_MOTION, ZONE_SCHEMAS
from stridelake.sources.catalog import read_table
from stridelake.sources.plain import PlainTable
from stridelake.sources.tables import Check

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class WriteOptions:
    """Write options for a job: partition columns, a load ID for idempotent writes, and a pre-publish check."""

    partition_by: Sequence[str] = ()
    load: str | None = None
    check: Check | None = None


def _publish(
    df: DataFrame, database: str, table_name: str, path: str, options: WriteOptions
) -> DataFrame:
    spark = df.sparkSession
    schema = ZONE_SCHEMAS[table_name]
    table = PlainTable(spark, database, table_name, path, schema, options.partition_by)
    table.replace(df, options.load, options.check)
    table.vacuum()
    return read_table(spark, database, table_name, schema)


def build_customer_trusted(
    spark: SparkSession,
    database: str,
    output_path: str,
    customer_landing: str = "customer_landing",
    options: WriteOptions = WriteOptions(),
) -> DataFrame:
    """Write customer_trusted: customers who consented to research, deduplicated by email."""
    df = zones.trusted_customers(read_table(spark, database, customer_landing))
    return _publish(df, database, "customer_trusted", output_path, options)


def build_accelerometer_trusted(
    spark: SparkSession,
    database: str,
    output_path: str,
    accelerometer_landing: str = "accelerometer_landing",
    customer_trusted: str = "customer_trusted",
    options: WriteOptions = WriteOptions(),
) -> DataFrame:
    """Write accelerometer_trusted: accelerometer readings from trusted customers."""
    df = zones.trusted_motion(
        read_table(spark, database, accelerometer_landing),
        read_table(spark, database, customer_trusted),
    )
    return _publish(df, database, "accelerometer_trusted", output_path, options)


def build_customers_curated(
    spark: SparkSession,
    database: str,
    output_path: str,
    customer_trusted: str = "customer_trusted",
    accelerometer_trusted: str = "accelerometer_trusted",
    options: WriteOptions = WriteOptions(),
) -> DataFrame:
    """Write customers_curated: trusted customers with at least one accelerometer reading."""
    df = zones.curated_customers(
        read_table(spark, database, customer_trusted),
        read_table(spark, database, accelerometer_trusted),
    )
    # Deduplicate in case another tool appended to the trusted table twice, which would double the customers per serial.
    return _publish(df.distinct(), database, "customers_curated", output_path, options)


def build_step_trainer_trusted(
    spark: SparkSession,
    database: str,
    output_path: str,
    step_trainer_landing: str = "step_trainer_landing",
    customers_curated: str = "customers_curated",
    once: bool = False,
    options: WriteOptions = WriteOptions(),
) -> DataFrame:
    """Write step_trainer_trusted: the trainer readings of the curated customers.

    A reading appears once per curated holder of its serial. With `once`, a shared serial makes no copies.
    """
    df = zones.trusted_trainer_readings(
        read_table(spark, database, step_trainer_landing),
        read_table(spark, database, customers_curated),
        once,
    )
    return _publish(df, database, "step_trainer_trusted", output_path, options)


def build_machine_learning_curated(
    spark: SparkSession,
    database: str,
    output_path: str,
    step_trainer_trusted: str = "step_trainer_trusted",
    accelerometer_trusted: str = "accelerometer_trusted",
    customers_curated: str = "customers_curated",
    once: bool = False,
    step_trainer_landing: str = "step_trainer_landing",
    options: WriteOptions = WriteOptions(),
) -> DataFrame:
    """Write machine_learning_curated: each trainer reading beside its owner's phone reading of that instant.

    The copies in step_trainer_trusted carry over, so a customer who shares a serial weighs more. With `once`
    every match gives one row: the trainer readings then come from the landing table, and the match with a
    curated customer's phone is what admits them.
    """
    trainer_table = step_trainer_landing if once else step_trainer_trusted
    trainer_df = read_table(spark, database, trainer_table)
    motion_df = read_table(spark, database, accelerometer_trusted, TRUSTED_MOTION)
    curated_df = read_table(spark, database, customers_curated)
    for name, df in (
        (trainer_table, trainer_df),
        (accelerometer_trusted, motion_df),
        (customers_curated, curated_df),
    ):
        log.info("schema of %s.%s: %s", database, name, df.schema.simpleString())
    matched_df = zones.matched_readings(trainer_df, motion_df, curated_df)
    return _publish(
        matched_df, database, "machine_learning_curated", output_path, options
    )


# Each zone table's job, in dependency order.
ZONE_JOBS = {
    "customer_trusted": build_customer_trusted,
    "accelerometer_trusted": build_accelerometer_trusted,
    "customers_curated": build_customers_curated,
    "step_trainer_trusted": build_step_trainer_trusted,
    "machine_learning_curated": build_machine_learning_curated,
}
