"""Cardinality audit of the lake's five joins: input rows, unmatched rows and fan-out.

The audited joins are not executed. Each key contributes partial statistics derived from its row counts, so a
large fan-out adds no cost to the report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, zeroifnull

from stridelake.operators.joins import join_readings
from stridelake.operators.rows import (
    explode_records,
    count_row_occurrences,
    present,
    union_all,
)
from stridelake.operators.stretches import copartition_by_time
from stridelake.plans.zones import (
    MATCH_KEYS,
    BUCKETED_MATCH_KEYS,
    holder_counts,
    add_match_keys,
    trusted_serials,
)
from stridelake.sources.scratch import materialize

JOIN_NAMES = (
    "motion_customer",
    "customer_motion",
    "device_customer",
    "device_owner",
    "owner_motion",
)

_Count = Column | int


def _build_join_stats(
    join_name: str,
    left: _Count = 0,
    right: _Count = 0,
    matched: _Count = 0,
    partners: _Count = 0,
) -> dict:
    """Build partial join stats: `left` and `right` row counts, and `matched` left rows with `partners` matches each."""
    counts = {"left": left, "right": right, "matched": matched, "partners": partners}
    return {"join_name": join_name} | {
        name: lit(count).cast("long") for name, count in counts.items()
    }


def _build_join_key_stats(
    join_name: str, join_key: str, left: Column, right: Column
) -> dict:
    """Build partial join stats for one value of `join_key`, where every left row matches every right row."""
    return _build_join_stats(
        join_name,
        left,
        right,
        matched=when(present(join_key) & (right > 0), left),
        partners=right,
    )


def _join_stats_by_email(accounts: DataFrame) -> DataFrame:
    reading_count = col("readings")
    trusted_count = col("trusted")
    partial_stats = [
        _build_join_key_stats("motion_customer", "email", reading_count, trusted_count),
        _build_join_key_stats(
            "customer_motion", "email", trusted_count, reading_count * trusted_count
        ),
        _build_join_stats("owner_motion", right=reading_count * trusted_count),
    ]
    return accounts.select(explode_records(partial_stats))


def _join_stats_by_serial(trainer: DataFrame, curated: DataFrame) -> DataFrame:
    serial_counts = count_row_occurrences(
        readings=trainer.select("serialnumber"), holders=curated.select("serialnumber")
    )
    reading_count = col("readings")
    holder_count = col("holders")
    trusted_reading_count = when(present("serialnumber"), reading_count * holder_count)
    partial_stats = [
        _build_join_key_stats(
            "device_customer", "serialnumber", reading_count, holder_count
        ),
        _build_join_key_stats(
            "device_owner", "serialnumber", trusted_reading_count, holder_count
        ),
        _build_join_stats("owner_motion", left=trusted_reading_count * holder_count),
    ]
    return serial_counts.select(explode_records(partial_stats))


def _join_stats_by_timestamp(
    trainer: DataFrame, motion: DataFrame, curated: DataFrame
) -> DataFrame:
    phone = add_match_keys(motion.select("user_", "timestamp_"), curated)
    phone, device = copartition_by_time([phone, trainer], *MATCH_KEYS)
    matched_timestamps = join_readings(
        phone.groupBy("user_", *BUCKETED_MATCH_KEYS).agg(
            F.count("*").alias("partners")
        ),
        device.groupBy(*BUCKETED_MATCH_KEYS).agg(F.count("*").alias("readings")),
        BUCKETED_MATCH_KEYS,
    )
    partial_stats = _build_join_stats(
        "owner_motion",
        matched=col("readings") * col("holders"),
        partners=col("partners"),
    )
    return (
        matched_timestamps.groupBy("serialnumber", "partners")
        .agg(F.sum("readings").alias("readings"))
        .join(holder_counts(curated), "serialnumber")
        .select(explode_records([partial_stats]))
    )


def join_multiplicities(
    customers: DataFrame, motion: DataFrame, trainer: DataFrame
) -> DataFrame:
    """Report input rows, output rows, unmatched left rows and max fan-out for each inner join defining the zones.

    motion_customer and customer_motion join phone readings with trusted customers. device_customer and
    device_owner join landing and trusted trainer readings with curated customers. owner_motion joins the output
    of device_owner with the trusted phone readings.
    """
    reading_counts = motion.groupBy(col("user_").alias("email")).agg(
        F.count("*").alias("readings")
    )
    trusted = trusted_serials(customers).withColumn("trusted", lit(1))
    accounts = materialize(trusted.join(reading_counts, "email", "full").fillna(0))
    curated = accounts.filter("trusted > 0 AND readings > 0").select(
        "email", "serialnumber"
    )
    default_stats = customers.sparkSession.range(0, 1, numPartitions=1).select(
        explode_records(map(_build_join_stats, JOIN_NAMES))
    )
    partial_stats = [
        default_stats,
        _join_stats_by_email(accounts),
        _join_stats_by_serial(trainer, curated),
        _join_stats_by_timestamp(trainer, motion, curated),
    ]
    matched_count = col("matched")
    fanout = col("partners")
    return (
        union_all(partial_stats)
        .groupBy("join_name")
        .agg(
            F.sum("left").alias("left_rows"),
            F.sum("right").alias("right_rows"),
            F.sum(matched_count * fanout).alias("output_rows"),
            (F.sum("left") - F.sum(matched_count)).alias("unmatched_left_rows"),
            zeroifnull(F.max(when(matched_count > 0, fanout))).alias("max_fanout"),
        )
    )
