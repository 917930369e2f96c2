"""Audits of the email and serial join keys for duplicate, shared, mistyped and hot values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    greatest,
    lit,
    struct,
    when,
    zeroifnull,
)

from stridelake.functions.text import normalize_key
from stridelake.operators.rows import present, union_all
from stridelake.plans.zones import (
    has_research_consent,
    distinct_motion_emails,
    trusted_serials,
)
from stridelake.schemas import CUSTOMER, MOTION_FEED, TRAINER_FEED


def duplicate_emails(customers: DataFrame) -> DataFrame:
    """Report duplicate emails with their total, distinct and consenting record counts and distinct serial count.

    `tied_winners` counts the distinct consenting records with the earliest registration date. If it exceeds 1,
    the trusted record is chosen by the tie-breaker alone.
    """
    customers_with_email = customers.filter(present("email"))
    registration_counts = (
        customers_with_email.groupBy(*CUSTOMER.names)
        .count()
        .groupBy(
            "email", "registrationdate", has_research_consent().alias("consenting")
        )
        .agg(F.sum("count").alias("rows"), count("*").alias("records"))
    )
    earliest_consenting = F.min(
        when(col("consenting"), struct("registrationdate", "records"))
    )
    email_counts = registration_counts.groupBy("email").agg(
        F.sum("rows").alias("record_count"),
        F.sum("records").alias("distinct_records"),
        F.sum(when(col("consenting"), col("rows")).otherwise(0)).alias(
            "consenting_records"
        ),
        zeroifnull(earliest_consenting["records"]).alias("tied_winners"),
    )
    serial_counts = customers_with_email.groupBy("email").agg(
        count_distinct("serialnumber").alias("distinct_serials")
    )
    return (
        email_counts.filter(col("record_count") > 1)
        .join(serial_counts, "email")
        .select(
            "email",
            "record_count",
            "distinct_records",
            "consenting_records",
            "distinct_serials",
            "tied_winners",
        )
    )


def shared_serials(
    customers: DataFrame, motion: DataFrame, trainer: DataFrame
) -> DataFrame:
    """Report serials shared by several emails, with holder counts per zone and the extra trusted rows they cause."""
    customers_with_email = customers.filter(present("email"))
    multi_email_serials = (
        customers_with_email.filter(present("serialnumber"))
        .groupBy("serialnumber")
        .agg(count_distinct("email").alias("landing_emails"))
        .filter(col("landing_emails") > 1)
    )
    holder_counts = (
        trusted_serials(customers_with_email)
        .join(
            distinct_motion_emails(motion).withColumn("sends", lit(True)),
            "email",
            "left",
        )
        .groupBy("serialnumber")
        .agg(
            count("*").alias("trusted_holders"), count("sends").alias("curated_holders")
        )
    )
    reading_counts = trainer.groupBy("serialnumber").agg(
        count("*").alias("device_rows")
    )
    surplus_rows = col("device_rows") * greatest(col("curated_holders") - 1, lit(0))
    serial_stats = (
        multi_email_serials.join(holder_counts, "serialnumber", "left")
        .join(reading_counts, "serialnumber", "left")
        .fillna(0)
    )
    return serial_stats.withColumn("surplus_rows", surplus_rows)


def _find_near_miss_keys(
    feed: str,
    readings: DataFrame,
    reading_key: str,
    customers: DataFrame,
    customer_key: str,
) -> DataFrame:
    known_keys = (
        customers.filter(present(customer_key))
        .groupBy(col(customer_key).alias("customer_key"))
        .agg(bool_or(has_research_consent()).alias("consenting"))
    )
    unmatched_keys = (
        readings.filter(present(reading_key))
        .groupBy(col(reading_key).alias("reading_key"))
        .agg(count("*").alias("reading_count"))
        .join(known_keys, col("reading_key") == col("customer_key"), "left_anti")
    )
    normalized_matches = unmatched_keys.join(
        known_keys, normalize_key("reading_key") == normalize_key("customer_key")
    )
    return normalized_matches.select(
        lit(feed).alias("feed"),
        "reading_key",
        "customer_key",
        "reading_count",
        "consenting",
    )


def near_misses(
    customers: DataFrame, motion: DataFrame, trainer: DataFrame
) -> DataFrame:
    """Pair unmatched reading keys with customer keys that differ only in case or surrounding spaces."""
    return _find_near_miss_keys(
        MOTION_FEED.name, motion, "user_", customers, "email"
    ).unionByName(
        _find_near_miss_keys(
            TRAINER_FEED.name, trainer, "serialnumber", customers, "serialnumber"
        )
    )


def hot_join_keys(
    motion: DataFrame, trainer: DataFrame, min_percent: float = 1
) -> DataFrame:
    """Find users and serials that account for at least `min_percent` of their feed's rows with a non-null key.

    Map-side aggregation makes exact counts as cheap as an estimate.
    """

    def count_rows_by_key(feed: str, readings: DataFrame, join_key: str) -> DataFrame:
        counts = (
            readings.filter(present(join_key))
            .groupBy(col(join_key).alias("key_value"))
            .count()
        )
        total = counts.agg(F.sum("count")).scalar()
        return counts.select(
            lit(feed).alias("feed"),
            "key_value",
            total.alias("feed_rows"),
            col("count").alias("estimated_rows"),
        )

    key_counts = union_all(
        [
            count_rows_by_key(MOTION_FEED.name, motion, "user_"),
            count_rows_by_key(TRAINER_FEED.name, trainer, "serialnumber"),
        ]
    )
    return key_counts.filter(
        col("estimated_rows") * 100 >= col("feed_rows") * min_percent
    )
