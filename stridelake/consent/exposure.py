"""Audit the zone tables for data stored without consent, and pseudonymize the training table for sharing."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    when,
    zeroifnull,
)

from stridelake.functions.text import pseudonymize_email
from stridelake.operators.joins import join_readings, lookup_join
from stridelake.operators.rows import explode_records, present, union_all
from stridelake.plans.zones import (
    MATCH_KEYS,
    has_research_consent,
    curated_serials,
    holder_counts,
    add_match_keys,
)
from stridelake.schemas import ZONE_SCHEMAS, find_owner_column
from stridelake.sources.lake import Lake
from stridelake.sources.scratch import materialize


def _count_rows_per_key(lake: Lake, table_name: str) -> DataFrame:
    key = find_owner_column(ZONE_SCHEMAS[table_name])
    counts = (
        lake.table(table_name)
        .groupBy(col(key).alias("key_value"))
        .agg(count("*").alias("row_count"))
    )
    return counts.withColumns(
        {"table_name": lit(table_name), "is_serial": lit(key == "serialnumber")}
    )


def _get_consented_keys(customers: DataFrame, basis: str) -> DataFrame:
    keys = explode_records(
        {"is_serial": key == "serialnumber", "key_value": col(key)}
        for key in ("email", "serialnumber")
    )
    return customers.filter(has_research_consent()).select(
        keys, lit(basis).alias("basis")
    )


def audit_leaks(lake: Lake, customers_by_basis: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows with no matching consent record, per stored zone table and set of customer records.

    Rows are matched by email, or by serial in the trainer table. Null keys never count as leaks.
    The leaked keys are saved to the consent_leaks table.
    """
    consented_keys = (
        union_all(
            _get_consented_keys(customers, basis)
            for basis, customers in customers_by_basis.items()
        )
        .groupBy("is_serial", "key_value")
        .agg(collect_set("basis").alias("covered_by"))
    )
    exploded_bases = explode(lit(list(customers_by_basis)))
    has_consent = array_contains("covered_by", col("basis")).eqNullSafe(True)
    audited_keys = materialize(
        union_all(_count_rows_per_key(lake, name) for name in ZONE_SCHEMAS)
        .join(consented_keys, ["is_serial", "key_value"], "left")
        .withColumn("basis", exploded_bases)
        .select(
            "table_name",
            "basis",
            "key_value",
            "row_count",
            (present("key_value") & ~has_consent).alias("leaks"),
        )
    )
    lake.save("consent_leaks", audited_keys.filter("leaks").drop("leaks"))

    table_placeholders = lake.spark.range(1).select(
        explode(lit(list(ZONE_SCHEMAS))).alias("table_name")
    )
    return (
        union_all(
            [audited_keys, table_placeholders.withColumn("basis", exploded_bases)]
        )
        .groupBy("table_name", "basis")
        .agg(
            zeroifnull(F.sum("row_count")).alias("total_rows"),
            zeroifnull(F.sum(when(col("leaks"), col("row_count")))).alias(
                "leaked_rows"
            ),
            count_if("leaks").alias("leaked_keys"),
        )
    )


def exposed_decliners(
    customers: DataFrame, motion: DataFrame, trainer: DataFrame
) -> DataFrame:
    """Find customers who never consented but share a serial with a curated customer, per email and serial.

    `exposed_readings` counts the serial's trainer rows whose timestamp matches one of that customer's phone
    readings. Those rows belong to a non-consenting customer but still reach the trusted zone.
    """
    customer_serials = customers.filter(present("email", "serialnumber")).select(
        "serialnumber", "email"
    )
    non_consenting = lookup_join(
        customer_serials,
        customers.filter(has_research_consent()).select("email").distinct(),
        ["email"],
        "left_anti",
    )
    holders = holder_counts(curated_serials(customers, motion))
    exposed_accounts = materialize(
        lookup_join(
            non_consenting, holders, ["serialnumber"], like=customer_serials
        ).distinct()
    )

    motion_keys = add_match_keys(
        motion.select("user_", "timestamp_"), exposed_accounts.drop("holders")
    ).distinct()
    serials = exposed_accounts.select("serialnumber").distinct()
    trainer_keys = lookup_join(
        trainer.select(*MATCH_KEYS), serials, ["serialnumber"], "left_semi"
    )
    exposure = (
        join_readings(
            motion_keys, trainer_keys.groupBy(*MATCH_KEYS).count(), MATCH_KEYS
        )
        .groupBy("serialnumber", col("user_").alias("email"))
        .agg(
            F.sum("count").alias("count"),
            F.min("timestamp_").alias("first_exposed"),
            F.max("timestamp_").alias("last_exposed"),
        )
    )
    return exposed_accounts.join(exposure, ["serialnumber", "email"], "left").select(
        "serialnumber",
        "email",
        col("holders").alias("curated_holders"),
        zeroifnull("count").alias("exposed_readings"),
        "first_exposed",
        "last_exposed",
    )


def pseudonymize(training: DataFrame, salt: str) -> DataFrame:
    """Replace the email in training rows with `user_pseudonym`. Anyone who knows `salt` can verify a guessed email."""
    if not salt:
        raise ValueError("without a salt, anyone can look up an email's pseudonym")
    pseudonymized = training.withColumn(
        "accelerometer_user", pseudonymize_email("accelerometer_user", salt)
    )
    return pseudonymized.withColumnRenamed("accelerometer_user", "user_pseudonym")
