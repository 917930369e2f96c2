"""Detect differences between customer_trusted and newer customer records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    desc_nulls_last,
    lit,
    struct,
    when,
    zeroifnull,
)

from stridelake.operators.rows import keep_first_per_key, present
from stridelake.plans.zones import RECORD_ORDER, has_research_consent, trusted_serials
from stridelake.schemas import CUSTOMER


def _build_account_snapshot(customers: DataFrame, side: str) -> DataFrame:
    """Return one row per email with an `in_<side>` flag and its trusted record, if any, as the struct `<side>`."""
    records = customers.filter(present("email")).select(*CUSTOMER.names)
    deduplicated = keep_first_per_key(
        records, ["email"], [~has_research_consent(), *RECORD_ORDER]
    )
    trusted_record = when(has_research_consent(), struct(*CUSTOMER.names))
    return deduplicated.select(
        "email", lit(True).alias(f"in_{side}"), trusted_record.alias(side)
    )


def trusted_diff(old_customers: DataFrame, new_customers: DataFrame) -> DataFrame:
    """Return the emails whose trusted record differs between two sets of customer records.

    `change_type` is `added` or `closed` if the email was added or removed, and `granted` or `withdrawn` if only
    its consent was. Otherwise it is `updated`, and `changed_columns` lists the columns that differ.
    """
    old, new = col("old"), col("new")
    change_type = (
        when(col("in_old").isNull(), "added")
        .when(old.isNull(), "granted")
        .when(col("in_new").isNull(), "closed")
        .when(new.isNull(), "withdrawn")
        .otherwise("updated")
    )
    changed_columns = concat_ws(
        ",",
        *(
            when(~old[name].eqNullSafe(new[name]), name)
            for name in sorted(CUSTOMER.names)
        ),
    )
    joined = _build_account_snapshot(old_customers, "old").join(
        _build_account_snapshot(new_customers, "new"), "email", "full"
    )
    return joined.filter(~old.eqNullSafe(new)).select(
        "email",
        change_type.alias("change_type"),
        old["serialnumber"].alias("old_serialnumber"),
        new["serialnumber"].alias("new_serialnumber"),
        when(present("old", "new"), changed_columns).alias("changed_columns"),
    )


def stale_customers(customers: DataFrame, motion: DataFrame) -> DataFrame:
    """Return trusted customers whose latest record withdraws consent or changes the serial, with reading counts.

    Ties on `lastupdatedate` prefer a record without consent, then the lowest serial number.
    """
    valid_customers = customers.filter(present("email"))
    latest_records = keep_first_per_key(
        valid_customers,
        ["email"],
        [desc_nulls_last("lastupdatedate"), has_research_consent(), "serialnumber"],
    ).select(
        "email",
        col("serialnumber").alias("newest_serialnumber"),
        (~has_research_consent()).alias("consent_withdrawn"),
    )
    reading_counts = motion.groupBy(col("user_").alias("email")).count()
    return (
        trusted_serials(valid_customers)
        .join(latest_records, "email")
        .withColumn(
            "serial_changed",
            ~col("serialnumber").eqNullSafe(col("newest_serialnumber")),
        )
        .filter(col("consent_withdrawn") | col("serial_changed"))
        .join(reading_counts, "email", "left")
        .select(
            "email",
            col("serialnumber").alias("trusted_serialnumber"),
            "newest_serialnumber",
            "consent_withdrawn",
            "serial_changed",
            zeroifnull("count").alias("trusted_readings"),
        )
    )
