"""DataFrame transformations for the trusted and curated zones.

Join keys use exact equality, and null keys never match. Readings are never deduplicated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, shiftright

from stridelake.operators.joins import (
    fits_broadcast,
    join_customers,
    join_on_time_and_sender,
    semi_join_readings,
    lookup_join,
)
from stridelake.operators.rows import (
    keep_first_per_key,
    present,
    repeat_rows,
    repeat_rows_distributed,
)
from stridelake.operators.sieve import split_by_bloom_filter
from stridelake.operators.stretches import PARTITION_BUCKET
from stridelake.schemas import (
    CURATED_CUSTOMER,
    CUSTOMER,
    TRAINER,
    TRAINING,
    TRUSTED_MOTION,
)
from stridelake.sources.scratch import materialize

# Deduplication order: earliest registration first, with null dates first. The remaining columns are tiebreakers.
_PRIMARY_SORT_COLUMNS = ["registrationdate", "serialnumber"]
RECORD_ORDER = _PRIMARY_SORT_COLUMNS + [
    name for name in CUSTOMER.names if name not in (*_PRIMARY_SORT_COLUMNS, "email")
]

# Join keys between trainer and accelerometer readings. The timestamp comes first because it sorts faster.
MATCH_KEYS = ["sensorreadingtime", "serialnumber"]

# Join keys for readings that have been repartitioned on `MATCH_KEYS` by `copartition_by_time`.
BUCKETED_MATCH_KEYS = [*MATCH_KEYS, PARTITION_BUCKET]

# Maximum number of copies of a reading to generate without a shuffle. This only affects task skew.
COPIES_IN_PLACE = 64

# A trainer is considered active for every 2^16 ms time bucket in which it has a reading. This does not affect results.
_ACTIVE_PERIOD_BITS = 16


def has_research_consent() -> Column:
    """Return a predicate for customer records with research consent. Any non-null date counts, including 0."""
    return col("sharewithresearchasofdate").isNotNull()


def consenting_users(customers: DataFrame) -> DataFrame:
    """Return the distinct emails that have a record with research consent, as `user_`."""
    return (
        customers.filter(has_research_consent() & present("email"))
        .select(col("email").alias("user_"))
        .distinct()
    )


def distinct_motion_emails(motion: DataFrame) -> DataFrame:
    """Return the distinct users in the accelerometer readings, as `email`."""
    return motion.select(col("user_").alias("email")).distinct()


def trusted_customers(customers: DataFrame) -> DataFrame:
    """Deduplicate consenting records by email, keeping the earliest registration. Null emails form one group."""
    return keep_first_per_key(
        customers.filter(has_research_consent()).select(*CUSTOMER.names),
        ["email"],
        RECORD_ORDER,
    )


def trusted_serials(customers: DataFrame) -> DataFrame:
    """Return `email` and `serialnumber` of `trusted_customers`, reading only the columns needed to compute them."""
    records = customers.filter(has_research_consent()).select(
        "email", *_PRIMARY_SORT_COLUMNS
    )
    return keep_first_per_key(records, ["email"], _PRIMARY_SORT_COLUMNS).select(
        "email", "serialnumber"
    )


def filter_by_consent(
    df: DataFrame, customers: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Keep the rows whose `user_` has a record with research consent, regardless of the consent date.

    Pass `like`, as in `lookup_join`, to evaluate an expensive `df` only once.
    """
    users = consenting_users(customers)
    return (
        semi_join_readings(df, users, "user_")
        if like is None
        else lookup_join(df, users, ["user_"], "left_semi", like)
    )


def trusted_motion(motion: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the accelerometer readings of consenting customers. `customers` may be landing or trusted records."""
    return filter_by_consent(motion.select(*TRUSTED_MOTION.names), customers)


def curated_customers(trusted: DataFrame, motion: DataFrame) -> DataFrame:
    """Return the trusted customers with accelerometer readings. `motion` is reduced to distinct users before the join."""
    return trusted.join(distinct_motion_emails(motion), "email").select(
        *CURATED_CUSTOMER.names
    )


def holder_counts(curated: DataFrame) -> DataFrame:
    """Count the curated customers per `serialnumber`, as `holders`."""
    return (
        curated.filter(present("serialnumber"))
        .groupBy("serialnumber")
        .agg(count("*").alias("holders"))
    )


def with_holder_counts(curated: DataFrame) -> DataFrame:
    """Return `email`, `serialnumber` and its `holders` count, which is null if the serial number is missing."""
    owners = curated.select("email", "serialnumber")
    return lookup_join(owners, holder_counts(owners), ["serialnumber"], "left")


def curated_serials(customers: DataFrame, motion: DataFrame) -> DataFrame:
    """Eagerly materialize `email` and `serialnumber` of the curated customers from landing data."""
    return materialize(
        trusted_serials(customers).join(distinct_motion_emails(motion), "email")
    )


def repeat_per_holder(
    df: DataFrame, curated: DataFrame, serial_col: str = "serialnumber"
) -> DataFrame:
    """Replicate each row once per curated customer with its serial number.

    Rows with a skewed serial number (one with many holders, such as a placeholder value) are shuffled to spread
    the replication across tasks. Other rows are replicated without a shuffle.
    """
    counts = holder_counts(curated).withColumnRenamed("serialnumber", serial_col)
    is_skewed = col("holders") > COPIES_IN_PLACE
    replicated_df = repeat_rows(
        join_customers(df, counts.filter(~is_skewed), serial_col), "holders"
    )
    if counts.filter(is_skewed).isEmpty():
        return replicated_df
    skewed_df = join_customers(df, counts.filter(is_skewed), serial_col)
    return replicated_df.unionByName(
        repeat_rows_distributed(skewed_df, "holders", COPIES_IN_PLACE)
    )


def trusted_trainer_readings(
    trainer: DataFrame, curated: DataFrame, once: bool = False
) -> DataFrame:
    """Return trainer readings with a curated customer's serial number, once per holder or only once if `once` is set."""
    readings = trainer.select(*TRAINER.names)
    if once:
        return semi_join_readings(
            readings, curated.select("serialnumber").distinct(), "serialnumber"
        )
    return repeat_per_holder(readings, curated)


def add_match_keys(
    motion: DataFrame, owners: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Join timestamped accelerometer readings to `owners` to add the `MATCH_KEYS` for the trainer join.

    Each user has one serial number, but a serial number may have many holders. Adding the serial number to the
    accelerometer readings, rather than the holders to the trainer readings, therefore avoids join fan-out.
    """
    timestamped_df = motion.filter(present("timestamp_"))
    joined_df = join_customers(
        timestamped_df, owners.withColumnRenamed("email", "user_"), "user_", like=like
    )
    return joined_df.withColumn("sensorreadingtime", col("timestamp_"))


def to_training_rows(joined_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Project joined trainer and accelerometer readings to the training table's columns, plus `extra_cols`."""
    column_mapping = {
        "serialnumber": "step_trainer_serialnumber",
        "timestamp_": "accelerometer_timestamp",
        "user_": "accelerometer_user",
    }
    return joined_df.withColumnsRenamed(column_mapping).select(
        *TRAINING.names, *extra_cols
    )


def _period(time_col: str) -> Column:
    return shiftright(col(time_col).cast("long"), _ACTIVE_PERIOD_BITS).alias("_period")


def _filter_to_active_periods(
    motion: DataFrame, trainer: DataFrame, owners: DataFrame
) -> DataFrame:
    """Drop accelerometer readings taken while the user's trainer was definitely idle, without shuffling readings.

    Active periods are not expanded per holder for skewed serial numbers; those users keep all their readings.
    """
    holders = materialize(
        with_holder_counts(owners).withColumnRenamed("email", "user_")
    )
    is_skewed = col("holders") > COPIES_IN_PLACE
    trainer_periods = materialize(
        trainer.select("serialnumber", _period("sensorreadingtime")).distinct()
    )
    user_periods = lookup_join(
        trainer_periods, holders.filter(~is_skewed), ["serialnumber"]
    )
    candidates, unmatched = split_by_bloom_filter(
        motion.select("*", _period("timestamp_")), user_periods, ["user_", "_period"]
    )
    if not holders.filter(is_skewed).isEmpty():
        candidates = candidates.unionByName(
            split_by_bloom_filter(unmatched, holders.filter(is_skewed), ["user_"])[0]
        )
    return candidates.drop("_period")


def _join_trainer_and_motion(
    trainer: DataFrame, motion: DataFrame, owners: DataFrame
) -> DataFrame:
    """Join trainer and accelerometer readings on timestamp and the user's serial number, keeping the `owners` columns."""
    trainer = trainer.select(*TRAINER.names)
    motion = motion.select(*TRUSTED_MOTION.names)
    # Prefilter above the broadcast threshold, where `motion` is shuffled twice: to join `owners`, then `trainer`.
    candidates = (
        motion
        if fits_broadcast(owners)
        else _filter_to_active_periods(motion, trainer, owners)
    )
    keyed_motion = add_match_keys(candidates, owners, like=motion).drop("timestamp_")
    return join_on_time_and_sender(trainer, keyed_motion, *MATCH_KEYS).withColumn(
        "timestamp_", col("sensorreadingtime")
    )


def matched_readings(
    trainer: DataFrame, motion: DataFrame, owners: DataFrame
) -> DataFrame:
    """Return one training row per pair of trainer and accelerometer readings that match on timestamp and serial number.

    `owners` may be the trusted or the curated customers, since they differ only in users with no accelerometer readings.
    """
    return to_training_rows(
        _join_trainer_and_motion(
            trainer, motion, owners.select("email", "serialnumber")
        )
    )


def matches_per_holder(
    trainer: DataFrame, motion: DataFrame, owners: DataFrame
) -> DataFrame:
    """Build the training table directly from landing readings. `owners` is the output of `with_holder_counts`.

    Equivalent to `matched_readings` on the trusted trainer table, but rows for shared serial numbers are
    replicated after the join to avoid shuffling the copies.
    """
    return repeat_rows(
        to_training_rows(_join_trainer_and_motion(trainer, motion, owners), "holders"),
        "holders",
    )


def plan_zones(
    customers: DataFrame, motion: DataFrame, trainer: DataFrame
) -> dict[str, DataFrame]:
    """Return the five zone tables by name as DataFrames over landing data, for inspection without running a build."""
    curated = materialize(curated_customers(trusted_customers(customers), motion))
    return {
        "customer_trusted": trusted_customers(customers),
        "accelerometer_trusted": trusted_motion(motion, customers),
        "customers_curated": curated,
        "step_trainer_trusted": trusted_trainer_readings(trainer, curated),
        "machine_learning_curated": matches_per_holder(
            trainer, motion, materialize(with_holder_counts(curated))
        ),
    }
