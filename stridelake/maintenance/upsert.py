"""Upserts into stored tables that hold one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lead, lit, row_number, struct, when

from stridelake.operators.rows import keep_first_per_key
from stridelake.operators.sieve import split_by_bloom_filter
from stridelake.plans.zones import RECORD_ORDER, has_research_consent
from stridelake.schemas import CUSTOMER
from stridelake.sources.scratch import working_tables
from stridelake.sources.tables import StoredTable


def _select_rows_to_upsert(
    incoming: DataFrame,
    existing: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Return incoming rows that have a new key or sort before the existing row; `_displaces` flags the updates."""
    window = Window.partitionBy(*keys).orderBy(*order_by, "_new")
    return (
        existing.withColumn("_new", lit(False))
        .unionByName(incoming.withColumn("_new", lit(True)))
        .withColumns(
            {
                "_place": row_number().over(window),
                "_displaces": lead("_new").over(window).isNotNull(),
            }
        )
        .filter(col("_new") & (col("_place") == 1))
    )


def upsert_first_per_key(
    table: StoredTable,
    incoming: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    load: str | None = None,
    existing: DataFrame | None = None,
) -> None:
    """Upsert `incoming` into `table`, keeping each key's first row by `order_by` across both.

    The selected incoming rows are appended, and the rows they replace are superseded. Only the partitions that
    the incoming rows belong to are read, so the keys must determine the partition values. To narrow the scan
    further, pass `existing`: stored rows that include every row matching an incoming key.
    """
    columns = table.schema.names
    incoming = incoming.select(*columns)
    deduplicated = keep_first_per_key(incoming, keys, order_by)
    if table.has_load(load) or not table.version().folders:
        table.append(deduplicated, load)
        return

    with working_tables() as store:
        if existing is None:
            existing, _ = split_by_bloom_filter(
                table.read(table.partitions_of(incoming)), incoming, keys, store
            )
        upserts = store(_select_rows_to_upsert(deduplicated, existing, keys, order_by))
        if upserts.isEmpty():
            table.patch(load=load)
        else:
            table.supersede(
                upserts.filter("_displaces").select(*keys),
                upserts.select(*columns),
                load,
            )


def merge_customers(
    table: StoredTable, batch: DataFrame, load: str | None = None
) -> None:
    """Merge newly landed customer records into customer_trusted, with the same result as a full rebuild.

    A record without consent never deletes an existing customer, and the merge is idempotent.
    """
    upsert_first_per_key(
        table, batch.filter(has_research_consent()), ["email"], RECORD_ORDER, load
    )


def get_merge_actions(table: StoredTable, load: str) -> DataFrame:
    """Return the trusted records with their `merge_action` in the latest load: inserted, updated or unchanged."""
    record = struct(*CUSTOMER.names)
    previous = table.read(before=load).select(record.alias("earlier"))
    action = (
        when(col("earlier").isNull(), "inserted")
        .when(col("earlier") == record, "unchanged")
        .otherwise("updated")
    )
    joined = table.read().join(
        previous, col("email").eqNullSafe(col("earlier.email")), "left"
    )
    return joined.select(*CUSTOMER.names, action.alias("merge_action"))
