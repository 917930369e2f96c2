"""Streaming versions of the zone jobs. Each function starts its job and returns the running query.

Output is independent of micro-batch boundaries and restarts. See `start_foreach_batch` for the `every` parameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from stridelake.maintenance.upsert import merge_customers, upsert_first_per_key
from stridelake.operators.joins import lookup_join
from stridelake.plans import zones
from stridelake.schemas import (
    BIGINT,
    CURATED_CUSTOMER,
    CUSTOMER,
    TRAINER,
    TRUSTED_MOTION,
    extend_schema,
)
from stridelake.sources.lake import Lake
from stridelake.sources.scratch import materialize
from stridelake.sources.tables import SHARDS
from stridelake.streaming.runner import start_foreach_batch

PROMOTED_CUSTOMER = extend_schema(CURATED_CUSTOMER, first_landedat=BIGINT)


def trust_customers(
    lake: Lake, customers: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert customer records into customer_trusted, keeping the earliest registration regardless of arrival order."""
    table = lake.growing("customer_trusted", CUSTOMER, SHARDS)
    return start_foreach_batch(
        customers,
        lambda batch_df, load_name: merge_customers(table, batch_df, load_name),
        [table],
        every,
    )


def trust_motion(
    lake: Lake, motion: DataFrame, customers: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append phone readings to accelerometer_trusted, filtered on consent in the static `customers` DataFrame."""
    table = lake.growing("accelerometer_trusted", TRUSTED_MOTION)
    users_df = materialize(zones.consenting_users(customers))

    def process_batch(batch_df: DataFrame, load_name: str) -> None:
        table.append(lookup_join(batch_df, users_df, ["user_"], "left_semi"), load_name)

    return start_foreach_batch(
        motion.select(*TRUSTED_MOTION.names), process_batch, [table], every
    )


def promote_customers(
    lake: Lake, motion: DataFrame, trusted: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert one row per `trusted` customer with readings into customers_curated, with their first arrival time."""
    table = lake.growing("customers_curated", PROMOTED_CUSTOMER)

    def process_batch(batch_df: DataFrame, load_name: str) -> None:
        first_arrivals_df = batch_df.groupBy(col("user_").alias("email")).agg(
            F.min("landedat").alias("first_landedat")
        )
        upsert_first_per_key(
            table,
            trusted.join(first_arrivals_df, "email"),
            ["email"],
            ["first_landedat"],
            load_name,
        )

    return start_foreach_batch(
        motion.select("user_", "landedat"), process_batch, [table], every
    )


def trust_trainer_readings(
    lake: Lake,
    trainer: DataFrame,
    curated: DataFrame,
    once: bool = False,
    every: str | None = None,
) -> StreamingQuery:
    """Append trainer readings to step_trainer_trusted, once per `curated` holder or, with `once`, just once."""
    table = lake.growing("step_trainer_trusted", TRAINER)

    def process_batch(batch_df: DataFrame, load_name: str) -> None:
        table.append(zones.trusted_trainer_readings(batch_df, curated, once), load_name)

    return start_foreach_batch(
        trainer.select(*TRAINER.names), process_batch, [table], every
    )
