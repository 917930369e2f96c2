"""Customer funnel metrics from registration to the training table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from stridelake.functions.instants import utc_month
from stridelake.operators.joins import join_readings
from stridelake.operators.rows import present
from stridelake.operators.stretches import copartition_by_time
from stridelake.plans.zones import (
    MATCH_KEYS,
    BUCKETED_MATCH_KEYS,
    curated_serials,
    add_match_keys,
)

SHARING_KINDS = ("research", "public", "friends")


def funnel_by_month(
    customers: DataFrame, motion: DataFrame, trainer: DataFrame
) -> DataFrame:
    """Count customers by month of first registration: total, per sharing type, curated and with matched readings."""
    accounts = (
        customers.filter(present("email"))
        .groupBy("email")
        .agg(
            utc_month(F.min("registrationdate")).alias("registration_month"),
            *(F.max(f"sharewith{kind}asofdate").alias(kind) for kind in SHARING_KINDS),
        )
    )
    curated = curated_serials(customers, motion)
    motion_keys = add_match_keys(motion.select("user_", "timestamp_"), curated).select(
        "user_", *MATCH_KEYS
    )
    motion_keys, trainer_keys = copartition_by_time(
        [motion_keys, trainer.select(*MATCH_KEYS)], *MATCH_KEYS
    )
    matched = join_readings(
        motion_keys.distinct(), trainer_keys.distinct(), BUCKETED_MATCH_KEYS
    )
    training_emails = matched.select(col("user_").alias("email")).distinct()
    return (
        accounts.join(
            curated.select("email", lit(True).alias("curated")), "email", "left"
        )
        .join(training_emails.withColumn("training", lit(True)), "email", "left")
        .groupBy("registration_month")
        .agg(
            count("*").alias("customers"),
            *(
                count(stage).alias(f"{stage}_customers")
                for stage in (*SHARING_KINDS, "curated", "training")
            ),
        )
    )
