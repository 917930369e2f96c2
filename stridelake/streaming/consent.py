"""Keep trusted accelerometer readings in sync with consent as readings and customer records stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc_nulls_last
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType

from stridelake.consent.reconcile import apply_consent_changes, detect_consent_changes
from stridelake.functions.instants import WEEK
from stridelake.maintenance.periods import PeriodIndex, collect_periods, read_periods
from stridelake.maintenance.upsert import upsert_first_per_key
from stridelake.operators.joins import lookup_join
from stridelake.operators.rows import present, union_all
from stridelake.plans.zones import has_research_consent
from stridelake.schemas import BIGINT, STRING, TRUSTED_MOTION, make_schema
from stridelake.session import run_concurrently
from stridelake.sources.lake import Lake
from stridelake.sources.scratch import materialized
from stridelake.sources.tables import SHARDS, partition_by_period
from stridelake.streaming.runner import start_foreach_batch

CURRENT_CONSENT = make_schema(
    user_=STRING, lastupdatedate=BIGINT, consenting=BooleanType()
)


def follow_consent(
    lake: Lake,
    customers: DataFrame,
    motion: DataFrame,
    every: str | None = None,
    purge: bool | None = None,
) -> StreamingQuery:
    """Maintain accelerometer_trusted with exactly the readings of users whose latest record grants consent.

    current_consent holds each user's latest consent status; ties resolve to no consent. Every reading is also stored
    in accelerometer_received to backfill users who consent later; the backfill scans only the weekly partitions with
    their readings. Withdrawing consent immediately soft-deletes the user's trusted readings. With `purge` they are
    physically deleted in the same batch, which is the default for a run that processes the backlog and stops. A
    continuously running stream purges during maintenance instead, so that each batch writes only new rows.
    """
    purge = every is None if purge is None else purge
    consent_table = lake.growing("current_consent", CURRENT_CONSENT)
    received_table = lake.growing(
        "accelerometer_received",
        TRUSTED_MOTION,
        partition_by_period("timestamp_", WEEK),
    )
    week_index = PeriodIndex(
        lake, "accelerometer_received_weeks", "user_", "timestamp_", WEEK
    )
    trusted_table = lake.growing("accelerometer_trusted", TRUSTED_MOTION, SHARDS)

    def append_readings(batch_df: DataFrame, load: str) -> None:
        received_table.append(
            batch_df.filter(~present("consenting")).select(*TRUSTED_MOTION.names), load
        )

    def update_week_index(batch_df: DataFrame, load: str) -> None:
        week_index.note(batch_df.filter(~present("consenting")), load)

    def upsert_consent(batch_df: DataFrame, load: str) -> None:
        newest_first = [desc_nulls_last("lastupdatedate"), "consenting"]
        upsert_first_per_key(
            consent_table,
            batch_df.filter(present("consenting")),
            ["user_"],
            newest_first,
            load,
        )

    def read_consenting_users(before: str | None = None) -> DataFrame:
        return consent_table.read(col("consenting"), before).select("user_")

    def process_batch(batch_df: DataFrame, load: str) -> None:
        run_concurrently(
            lake.spark,
            lambda step: step(batch_df, load),
            [append_readings, update_week_index, upsert_consent],
        )
        new_trusted_df = lookup_join(
            received_table.written_by(load),
            read_consenting_users(),
            ["user_"],
            "left_semi",
        )
        with materialized(
            detect_consent_changes(
                read_consenting_users(before=load), read_consenting_users()
            )
        ) as changes_df:
            history_df = read_periods(
                received_table,
                "timestamp_",
                WEEK,
                collect_periods(week_index.of(changes_df.filter("granted"))),
                load,
            )
            apply_consent_changes(
                trusted_table, changes_df, history_df, new_trusted_df, load, purge
            )
        if purge:
            trusted_table.vacuum()

    consent_df = customers.filter(present("email")).select(
        col("email").alias("user_"),
        "lastupdatedate",
        has_research_consent().alias("consenting"),
    )
    combined_df = union_all([motion.select(*TRUSTED_MOTION.names), consent_df])
    return start_foreach_batch(
        combined_df,
        process_batch,
        [consent_table, received_table, week_index.table, trusted_table],
        every,
    )
