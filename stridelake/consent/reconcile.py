"""Update the stored trusted phone readings when consent is granted or withdrawn."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stridelake.operators.joins import join_customers
from stridelake.operators.rows import count_row_occurrences
from stridelake.plans.zones import consenting_users
from stridelake.schemas import TRUSTED_MOTION
from stridelake.sources.scratch import materialized
from stridelake.sources.tables import StoredTable


def detect_consent_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two sets of consenting users and return each `user_` found in only one, with a `granted` flag."""
    changed_users = count_row_occurrences(was=before, now=after).filter(
        col("was") != col("now")
    )
    return changed_users.select("user_", (col("now") > 0).alias("granted"))


def get_backfill_readings(history: DataFrame, changes: DataFrame) -> DataFrame:
    """Return all readings in `history`, regardless of age, for users who have just granted consent."""
    granted = changes.filter("granted").select("user_")
    return join_customers(
        history.select(*TRUSTED_MOTION.names), granted, "user_", "left_semi"
    )


def apply_consent_changes(
    table: StoredTable,
    changes: DataFrame,
    history: DataFrame,
    new_readings: DataFrame | None = None,
    load_id: str | None = None,
    purge: bool = True,
) -> None:
    """In one step, delete withdrawn users' readings, backfill newly consenting users and append `new_readings`.

    If `purge` is false, readings are soft-deleted: hidden immediately, but kept on disk until `StoredTable.purge`.
    """
    backfill = get_backfill_readings(history, changes)
    withdrawn = changes.filter(~col("granted")).select("user_")
    update_table = table.patch if purge else table.supersede
    update_table(
        withdrawn,
        backfill if new_readings is None else backfill.unionByName(new_readings),
        load_id,
    )


def reconcile_motion(
    table: StoredTable, motion: DataFrame, customers: DataFrame
) -> list[str]:
    """Reconcile a trusted table built from the landing readings `motion` with the consent in `customers`.

    Changes are derived from the users in the table, so the job is idempotent and safe to rerun after an interruption.
    Returns the superseded folders that `StoredTable.vacuum` left in place.
    """
    stored_users = table.read().select("user_").distinct()
    with materialized(
        detect_consent_changes(stored_users, consenting_users(customers))
    ) as changes:
        apply_consent_changes(table, changes, motion)
    return table.vacuum()
