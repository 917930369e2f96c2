"""Clock offset estimation, match coverage and approximate time joins for trainer and phone readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    struct,
    try_add,
    try_divide,
    when,
)

from stridelake.functions.instants import SECOND
from stridelake.functions.sensors import AXES
from stridelake.operators.joins import (
    is_hot_key,
    join_readings,
    join_on_time_and_sender,
    lookup_join,
)
from stridelake.operators.proximity import join_nearest, join_within_tolerance
from stridelake.operators.rows import present
from stridelake.operators.stretches import copartition_by_time, estimate_partition_count
from stridelake.plans import zones
from stridelake.schemas import TRUSTED_MOTION
from stridelake.sources.scratch import materialize


def _get_timestamped_trainer_readings(
    trainer: DataFrame, owners: DataFrame
) -> DataFrame:
    return zones.trusted_trainer_readings(
        trainer.filter(present("sensorreadingtime")), owners, once=True
    )


def nearest_matches(
    trainer: DataFrame, motion: DataFrame, owners: DataFrame, tolerance: int = 100
) -> DataFrame:
    """Join each trainer row to the nearest phone reading within `tolerance` for every owner of its serial.

    `owners` has `email` and `serialnumber`. Ties are broken by earliest timestamp, then by smallest axis values.
    The result has the training table's columns plus `gap_ms`, the phone timestamp minus the trainer timestamp.
    """
    phone = zones.add_match_keys(motion.select(*TRUSTED_MOTION.names), owners).drop(
        "sensorreadingtime"
    )
    pairs = join_nearest(
        _get_timestamped_trainer_readings(trainer, owners),
        phone,
        key="serialnumber",
        left_time="sensorreadingtime",
        right_time="timestamp_",
        tolerance=tolerance,
        series="user_",
        ties=AXES,
    )
    gap = col("timestamp_") - col("sensorreadingtime")
    return zones.to_training_rows(pairs.withColumn("gap_ms", gap), "gap_ms")


def clock_offsets(
    trainer: DataFrame, motion: DataFrame, owners: DataFrame, max_offset: int = SECOND
) -> DataFrame:
    """Estimate each owner's clock offset (trainer time minus phone time).

    `offset_ms` is the most frequent difference among pairs of distinct timestamps within `max_offset`, seen in
    `support` of the `pair_count` pairs. Ties prefer the difference closest to zero, then the negative one.
    """
    phone = zones.add_match_keys(
        motion.select("user_", "timestamp_"), owners, like=motion
    ).drop("sensorreadingtime")
    device = _get_timestamped_trainer_readings(trainer, owners).select(
        *zones.MATCH_KEYS
    )
    pairs = join_within_tolerance(
        device,
        phone,
        "serialnumber",
        "sensorreadingtime",
        "timestamp_",
        max_offset,
        distinct=True,
    )
    difference = col("sensorreadingtime") - col("timestamp_")
    # Partition by owner so the email compresses well in the shuffle. Salt hot keys with the time difference.
    salt = when(is_hot_key(motion, "user_"), difference).otherwise(0)
    offset_counts = (
        pairs.select(
            col("user_").alias("email"),
            salt.alias("_lane"),
            difference.alias("difference"),
        )
        .repartition(estimate_partition_count(trainer, motion), "email", "_lane")
        .groupBy("email", "_lane", "difference")
        .count()
    )
    best_offset = F.min(struct(-col("count"), F.abs("difference"), "difference"))
    offsets = offset_counts.groupBy("email").agg(
        F.sum("count").alias("pair_count"),
        best_offset["difference"].alias("offset_ms"),
        F.max("count").alias("support"),
    )
    return owners.select("email", "serialnumber").join(offsets, "email")


def corrected_matches(
    trainer: DataFrame,
    motion: DataFrame,
    owners: DataFrame,
    min_support: int = 10,
    min_percent: int = 2,
) -> DataFrame:
    """Return one training row per match, correcting for the `offset_ms` between each trainer and its owner's phone.

    An offset from `clock_offsets` is applied if it is supported by at least `min_support` pairs and `min_percent`
    of all pairs, since chance matches grow in number with more readings, but not in proportion. Otherwise the
    offset defaults to zero. Shared serials do not produce duplicate rows here.
    """
    is_reliable = (col("support") >= min_support) & (
        100 * col("support") >= min_percent * col("pair_count")
    )
    offsets = clock_offsets(trainer, motion, owners).filter(is_reliable)
    owner_offsets = materialize(
        owners.join(offsets.select("email", "offset_ms"), "email", "left").fillna(
            {"offset_ms": 0}
        )
    )
    phone = zones.add_match_keys(motion.select(*TRUSTED_MOTION.names), owner_offsets)
    corrected_phone = phone.withColumn(
        "sensorreadingtime", try_add("timestamp_", "offset_ms")
    )
    return zones.to_training_rows(
        join_on_time_and_sender(trainer, corrected_phone, *zones.MATCH_KEYS),
        "offset_ms",
    )


def match_coverage(
    trainer: DataFrame, motion: DataFrame, curated: DataFrame
) -> DataFrame:
    """Report distinct phone, trainer and shared timestamp counts and share of training rows per curated customer."""
    owners = curated.select("email", "serialnumber")
    phone = zones.add_match_keys(motion.select("user_", "timestamp_"), owners)
    phone, device = copartition_by_time(
        [phone, trainer.filter(present(*zones.MATCH_KEYS))], *zones.MATCH_KEYS
    )
    phone = phone.groupBy("user_", *zones.BUCKETED_MATCH_KEYS).agg(
        count("*").alias("phone_rows")
    )
    device = device.groupBy(*zones.BUCKETED_MATCH_KEYS).agg(
        count("*").alias("trainer_rows")
    )
    customer_counts = (
        join_readings(phone, device, zones.BUCKETED_MATCH_KEYS, "left")
        .groupBy(col("user_").alias("email"))
        .agg(
            count("*").alias("motion_times"),
            count("trainer_rows").alias("shared_times"),
            F.sum(col("phone_rows") * col("trainer_rows")).alias("matches"),
        )
    )
    serial_counts = device.groupBy("serialnumber").agg(
        count_if(col("trainer_rows") > 0).alias("device_times")
    )
    coverage = materialize(
        lookup_join(
            zones.with_holder_counts(owners),
            serial_counts,
            ["serialnumber"],
            "left",
            like=owners,
        )
        .join(customer_counts, "email", "left")
        .fillna(0)
        .withColumn("training_rows", col("matches") * col("holders"))
    )
    return coverage.select(
        "email",
        "serialnumber",
        "motion_times",
        "device_times",
        "shared_times",
        try_divide("shared_times", "device_times").alias("match_rate"),
        "training_rows",
        try_divide(
            "training_rows", coverage.agg(F.sum("training_rows")).scalar()
        ).alias("training_share"),
    )
