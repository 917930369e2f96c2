"""Infer who used a trainer from phone readings with matching timestamps when the recorded serial is inconclusive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when, zeroifnull

from stridelake.operators.coincidence import best_partners, frequent_partners
from stridelake.operators.graphs import greedy_matching
from stridelake.operators.joins import join_readings, lookup_join
from stridelake.operators.rows import present, union_all
from stridelake.plans.zones import (
    MATCH_KEYS,
    holder_counts,
    matched_readings,
    filter_by_consent,
    add_match_keys,
)
from stridelake.sources.scratch import materialize


def _get_phone_timestamps(motion: DataFrame, customers: DataFrame) -> DataFrame:
    trusted = filter_by_consent(
        motion.filter(present("timestamp_")).select("user_", "timestamp_"), customers
    )
    return trusted.toDF("email", "instant")


def _get_trainer_timestamps(trainer: DataFrame) -> DataFrame:
    return trainer.filter(present("serialnumber")).select(
        "serialnumber", col("sensorreadingtime").alias("instant")
    )


def reading_owners(
    trainer: DataFrame, motion: DataFrame, curated: DataFrame
) -> DataFrame:
    """For serials with several curated holders, count the holders with a phone reading at each trainer timestamp.

    `owner_status` is none, resolved or ambiguous; `owner_email` is set when it is resolved.
    """
    shared_serials = holder_counts(curated).filter(col("holders") > 1)
    shared_serial_holders = lookup_join(
        curated.select("email", "serialnumber"),
        shared_serials,
        ["serialnumber"],
        "left_semi",
    )
    timestamped_readings = trainer.filter(present("sensorreadingtime")).select(
        *MATCH_KEYS
    )
    shared_serial_readings = lookup_join(
        timestamped_readings, shared_serials, ["serialnumber"]
    )
    trainer_timestamps = shared_serial_readings.groupBy(*MATCH_KEYS).agg(
        F.max("holders").alias("holder_count")
    )
    candidates = (
        add_match_keys(motion.select("user_", "timestamp_"), shared_serial_holders)
        .distinct()
        .groupBy(*MATCH_KEYS)
        .agg(count("*").alias("candidates"), F.min("user_").alias("candidate"))
    )
    candidate_count = zeroifnull("candidates")
    return join_readings(trainer_timestamps, candidates, MATCH_KEYS, "left").select(
        "serialnumber",
        "sensorreadingtime",
        "holder_count",
        candidate_count.alias("candidate_count"),
        when(candidate_count == 0, "none")
        .when(candidate_count == 1, "resolved")
        .otherwise("ambiguous")
        .alias("owner_status"),
        when(candidate_count == 1, col("candidate")).alias("owner_email"),
    )


def orphan_owners(
    trainer: DataFrame, motion: DataFrame, customers: DataFrame
) -> DataFrame:
    """For each serial with no customer record, find the consenting email with the most matching timestamps.

    `runner_up_times`, the match count of the second-best email, indicates how confident the result is.
    """
    known_serials = customers.select("serialnumber").distinct()
    orphans = materialize(
        lookup_join(
            _get_trainer_timestamps(trainer),
            known_serials,
            ["serialnumber"],
            "left_anti",
        ).distinct()
    )
    timestamped_orphans = orphans.filter(present("instant"))
    orphan_timestamps = timestamped_orphans.select("instant").distinct()
    phone_matches = lookup_join(
        _get_phone_timestamps(motion, customers),
        orphan_timestamps,
        ["instant"],
        "left_semi",
    )
    is_best = col("place") == 1
    best_matches = (
        best_partners(
            timestamped_orphans, materialize(phone_matches.distinct()), count=2
        )
        .groupBy("serialnumber")
        .agg(
            F.max(when(is_best, col("email"))).alias("likely_email"),
            F.max("shared").alias("shared_times"),
            F.max(when(~is_best, col("shared"))).alias("runner_up_times"),
        )
    )
    timestamp_counts = orphans.groupBy("serialnumber").agg(
        count("instant").alias("device_times")
    )
    return timestamp_counts.join(best_matches, "serialnumber", "left").fillna(0)


def assign_owners(
    trainer: DataFrame,
    motion: DataFrame,
    customers: DataFrame,
    min_shared_times: int = 3,
) -> DataFrame:
    """Greedily match serials one-to-one with consenting owners, highest score first.

    The score is the number of distinct shared timestamps. `on_record` flags pairs that match the fulfilment records.
    """
    trainer_timestamps = _get_trainer_timestamps(trainer).filter(present("instant"))
    # The search scans its inputs three times, so materialize to avoid rerunning the consent filter on all readings.
    candidates = frequent_partners(
        trainer_timestamps,
        materialize(_get_phone_timestamps(motion, customers)),
        min_shared_times,
    )
    recorded_owners = (
        customers.select("serialnumber", "email")
        .distinct()
        .withColumn("on_record", lit(True))
    )
    return (
        greedy_matching(candidates, "serialnumber", "email", "shared")
        .withColumnRenamed("shared", "shared_times")
        .join(recorded_owners, ["serialnumber", "email"], "left")
        .fillna({"on_record": False})
    )


def build_reassigned_matches(
    trainer: DataFrame,
    motion: DataFrame,
    recorded_owners: DataFrame,
    assigned_owners: DataFrame,
) -> DataFrame:
    """Return one training row per match between a customer and their recorded or assigned serial.

    A shared serial is legitimately used by several holders, so every recorded pair with matching readings is kept.
    `assigned_owners` adds the trainers whose recorded ownership is wrong.
    """
    owners = union_all(
        pairs.select("email", "serialnumber")
        for pairs in (recorded_owners, assigned_owners)
    )
    return matched_readings(trainer, motion, materialize(owners.distinct()))
