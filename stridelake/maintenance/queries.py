"""Maintenance jobs that read a folder of landing tables and write to a scratch lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from stridelake.functions.instants import WEEK, period_index
from stridelake.maintenance import by_day, zone_updates
from stridelake.maintenance.compaction import TARGET_FILE_BYTES, compact
from stridelake.maintenance.upsert import merge_customers, get_merge_actions
from stridelake.operators.joins import lookup_join
from stridelake.plans.queries import build_scratch_lake, create_scratch_lake
from stridelake.plans.zones import consenting_users
from stridelake.schemas import CUSTOMER, TRUSTED_MOTION
from stridelake.sources.lake import Lake
from stridelake.sources.landing import CUTOFF, LandingData, split_into_two_loads
from stridelake.sources.scratch import materialize


def customer_trusted_upsert(
    spark: SparkSession, data_dir: str, cutoff: int = CUTOFF
) -> DataFrame:
    """Return customer_trusted with each row's merge action, after upserting records landed at or after `cutoff`."""
    table = Lake.scratch(spark).growing("customer_trusted", CUSTOMER)
    for load, batch in split_into_two_loads(
        LandingData(spark, data_dir).customers, cutoff
    ).items():
        merge_customers(table, batch, load)
    return get_merge_actions(table, "second")


def accelerometer_trusted_by_day(
    spark: SparkSession, data_dir: str, days: str = "", day_column: str = "reading_day"
) -> DataFrame:
    """Write the trusted phone readings partitioned by day and read them back. `days` is an optional filter."""
    lake = Lake.scratch(spark)
    data = LandingData(spark, data_dir)
    by_day.write_daily_partitions(lake, data.motion, data.customers, day_column)
    return by_day.read_daily_partitions(lake, days, day_column)


def accelerometer_day_backfill(
    spark: SparkSession, data_dir: str, cutoff: int = CUTOFF
) -> DataFrame:
    """Count trusted readings per day, before and after backfilling those landed at or after `cutoff`."""
    lake = Lake.scratch(spark)
    data = LandingData(spark, data_dir)
    for load, batch in split_into_two_loads(data.motion, cutoff).items():
        by_day.append_delivery(lake, batch, data.customers, load)
    return by_day.delivery_report(lake, "second")


def zone_compaction(
    spark: SparkSession, data_dir: str, target_file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Summarize accelerometer_trusted per user, after one append per landing week and a compaction."""
    data = LandingData(spark, data_dir)
    motion = data.motion
    users = materialize(consenting_users(data.customers))
    table = Lake.scratch(spark).growing("accelerometer_trusted", TRUSTED_MOTION)
    for (week,) in sorted(
        motion.select(period_index("landedat", WEEK)).distinct().collect()
    ):
        batch = motion.filter(
            col("landedat").between(week * WEEK, (week + 1) * WEEK - 1)
        )
        table.append(
            lookup_join(
                batch.select(*TRUSTED_MOTION.names), users, ["user_"], "left_semi"
            ),
            f"week {week}",
        )
    compact(table, target_file_bytes)
    table.vacuum()
    return (
        table.read()
        .groupBy("user_")
        .agg(
            count("*").alias("reading_count"),
            F.min("timestamp_").alias("first_timestamp"),
            F.max("timestamp_").alias("last_timestamp"),
        )
    )


def machine_learning_curated_incremental(
    spark: SparkSession, data_dir: str, cutoff: int = CUTOFF
) -> DataFrame:
    """Count each training row before and after incrementally loading the data landed at or after `cutoff`."""
    lake = create_scratch_lake(spark, data_dir)
    zone_updates.update_zones(lake, landed_before=cutoff)
    return zone_updates.compare_training_row_counts(
        lake, zone_updates.update_zones(lake)
    )


def machine_learning_curated_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training rows whose counts change when the zones are refreshed from the later customer export."""
    return zone_updates.refresh_zones(
        build_scratch_lake(spark, data_dir),
        LandingData(spark, data_dir).export,
        "later",
    )
