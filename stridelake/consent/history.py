"""Consent history: validity periods and point-in-time consent checks for readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, struct, when
from pyspark.sql.types import BooleanType

from stridelake.operators.joins import lookup_join
from stridelake.operators.ordered import BlockedWindow, as_of_join
from stridelake.operators.rows import present
from stridelake.plans.zones import has_research_consent
from stridelake.schemas import BIGINT, STRING, TRUSTED_MOTION, make_schema
from stridelake.sources.lake import Lake
from stridelake.sources.scratch import materialized

CONSENT_EVENT_SCHEMA = make_schema(
    email=STRING, lastupdatedate=BIGINT, consenting=BooleanType()
)
CONSENT_PERIOD_SCHEMA = make_schema(
    email=STRING, valid_from=BIGINT, valid_to=BIGINT, consenting=BooleanType()
)


def _find_state_changes(events: DataFrame) -> DataFrame:
    """Return each email's initial consent state and every later change, with its `valid_from` timestamp."""
    states = events.groupBy("email", "lastupdatedate").agg(
        bool_and("consenting").alias("consenting")
    )
    window = BlockedWindow.in_time(["email"], "lastupdatedate")
    with_previous = window.max_before(
        states, struct("lastupdatedate", "consenting"), "previous"
    )
    state_changes = with_previous.filter(
        ~col("consenting").eqNullSafe(col("previous.consenting"))
    )
    return state_changes.select(
        "email", col("lastupdatedate").alias("valid_from"), "consenting"
    )


def _build_validity_periods(state_changes: DataFrame) -> DataFrame:
    window = BlockedWindow.in_time(["email"], "valid_from")
    return window.min_after(state_changes, col("valid_from"), "valid_to").select(
        *CONSENT_PERIOD_SCHEMA.names
    )


def merge_into_history(lake: Lake, customers: DataFrame) -> DataFrame:
    """Merge customer records into consent_history (SCD Type 2, one row per email and period) and return the table.

    An email has consent at a given `lastupdatedate` only if all its records with that timestamp do. A period ends
    when the state changes; `valid_to` is exclusive, and null for the current period. A late-arriving record may split
    an existing period, which cannot be resolved from periods alone, so the underlying events are also stored in
    consent_statements. Only emails with new events are recomputed, which makes the merge idempotent.
    """
    history = lake.growing("consent_history", CONSENT_PERIOD_SCHEMA)
    event_log = lake.growing("consent_statements", CONSENT_EVENT_SCHEMA)
    incoming_events = customers.filter(present("email", "lastupdatedate")).withColumn(
        "consenting", has_research_consent()
    )
    unprocessed_events = (
        incoming_events.select(*CONSENT_EVENT_SCHEMA.names)
        .distinct()
        .join(event_log.read(), CONSENT_EVENT_SCHEMA.names, "left_anti")
    )
    with materialized(unprocessed_events) as new_events:
        if not new_events.isEmpty():
            affected_emails = new_events.select("email").distinct()
            existing_events = lookup_join(
                event_log.read(), affected_emails, ["email"], "left_semi"
            )
            with materialized(
                _find_state_changes(existing_events.unionByName(new_events))
            ) as state_changes:
                history.patch(affected_emails, _build_validity_periods(state_changes))
            # Append the events last so that they are reprocessed if the run is interrupted.
            event_log.append(new_events)
    return history.read()


def motion_since_consent(motion: DataFrame, customers: DataFrame) -> DataFrame:
    """Return readings taken at or after the user's earliest consent date, adding that date as `consent_from`."""
    earliest_consent = (
        customers.filter(has_research_consent())
        .groupBy(col("email").alias("user_"))
        .agg(F.min("sharewithresearchasofdate").alias("consent_from"))
    )
    joined = lookup_join(
        motion.select(*TRUSTED_MOTION.names), earliest_consent, ["user_"]
    )
    return joined.filter(col("timestamp_") >= col("consent_from"))


def consent_at_reading_time(motion: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the point-in-time consent state of each reading with a non-null user and timestamp.

    `record_time` is the `lastupdatedate` of the customer records then in effect. `consent_state` is `no_record` if
    there are none, `allowed` if all have a consent date at or before the reading, and `refused` otherwise.
    """
    customer_versions = (
        customers.filter(present("email", "lastupdatedate"))
        .groupBy(
            col("email").alias("user_"), col("lastupdatedate").alias("record_time")
        )
        .agg(
            when(
                bool_and(has_research_consent()), F.max("sharewithresearchasofdate")
            ).alias("allowed_from")
        )
    )
    readings = motion.filter(present("user_", "timestamp_")).select(
        "user_", "timestamp_"
    )
    consent_state = (
        when(col("record_time").isNull(), "no_record")
        .when(col("allowed_from") <= col("timestamp_"), "allowed")
        .otherwise("refused")
    )
    joined = as_of_join(
        readings, customer_versions, "user_", "timestamp_", "record_time"
    )
    return joined.select(
        "user_", "timestamp_", "record_time", consent_state.alias("consent_state")
    )
