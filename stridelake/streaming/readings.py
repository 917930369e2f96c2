"""Streaming jobs that deduplicate, aggregate and score readings. Each job function returns its running query.

Device clocks can reset or run ahead, so an event-time watermark would drop valid readings. Instead, lateness is
evaluated per row against `landedat`, and the time-partitioned output table serves as the state store. Each
micro-batch reads and rewrites only the affected partitions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from stridelake.activity.motion import (
    intensity_aggregates,
    mean_magnitude,
    intensity_merge_aggregates,
)
from stridelake.functions.instants import (
    DAY,
    HOUR,
    MINUTE,
    WEEK,
    is_elapsed_within,
    period_start,
)
from stridelake.functions.sensors import AXES
from stridelake.maintenance.periods import (
    build_period_filter,
    collect_periods,
    period_of,
)
from stridelake.maintenance.upsert import upsert_first_per_key
from stridelake.models import steps
from stridelake.operators.joins import semi_join_null_safe, lookup_join
from stridelake.operators.rows import present
from stridelake.operators.sieve import split_by_bloom_filter
from stridelake.operators.spans import merge_spans, preaggregate_spans, split_at_blocks
from stridelake.plans.zones import consenting_users, filter_by_consent
from stridelake.schemas import (
    BIGINT,
    DOUBLE,
    INT,
    MOTION,
    STRING,
    TRUSTED_MOTION,
    extend_schema,
    make_schema,
)
from stridelake.session import run_concurrently
from stridelake.sources.lake import Lake
from stridelake.sources.scratch import materialize, materialized, working_tables
from stridelake.sources.tables import partition_by_period, isin_null_safe
from stridelake.streaming.runner import start_foreach_batch

DELIVERED_MOTION = extend_schema(MOTION, landedat=BIGINT)
SCORED_MOTION = extend_schema(TRUSTED_MOTION, predicted_step=INT)
HOURLY_TOTALS = make_schema(
    user_=STRING,
    hour_start=BIGINT,
    reading_count=BIGINT,
    magnitude_count=BIGINT,
    magnitude_sum=DOUBLE,
    peak_magnitude=DOUBLE,
)
TRAINER_SESSIONS = make_schema(
    serialnumber=STRING,
    session_start=BIGINT,
    session_end=BIGINT,
    reading_count=BIGINT,
    min_distance=INT,
    max_distance=INT,
)
_SESSION_MEASURES = {
    "reading_count": F.sum,
    "min_distance": F.min,
    "max_distance": F.max,
}


def _is_within_max_delay(event_time_col: str, max_delay: int) -> Column:
    return present(event_time_col) & is_elapsed_within(
        col("landedat"), col(event_time_col), max_delay
    )


def drop_resends(
    lake: Lake, motion: DataFrame, customers: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Deduplicate readings into accelerometer_deduplicated, keeping the first arrival per trusted user and timestamp.

    Duplicates are detected regardless of how late they arrive. Ties on arrival time go to the lowest axis values.
    """
    table = lake.growing(
        "accelerometer_deduplicated",
        DELIVERED_MOTION,
        partition_by_period("timestamp_", DAY),
    )
    table.sorted_by = ["timestamp_"]
    users_df = materialize(consenting_users(customers))
    minute_bucket = period_of("timestamp_", MINUTE)

    def process_batch(batch_df: DataFrame, load_name: str) -> None:
        # Late readings touch many daily partitions but few rows in each. Files are sorted by timestamp, so the scan
        # skips unaffected hours, and only the minutes in which a user has a new reading are shuffled.
        with working_tables() as persist:
            user_minutes_df = persist(
                batch_df.select("user_", minute_bucket).distinct()
            )
            hours = collect_periods(
                user_minutes_df.select(period_of("period", HOUR // MINUTE))
            )
            days = {math.trunc(hour * HOUR / DAY) for hour in hours}
            existing_df = table.read(
                isin_null_safe("period", days)
                & build_period_filter("timestamp_", HOUR, hours)
            )
            candidates_df, _ = split_by_bloom_filter(
                existing_df.select("*", minute_bucket),
                user_minutes_df,
                user_minutes_df.columns,
                persist,
            )
            trusted_df = lookup_join(batch_df, users_df, ["user_"], "left_semi")
            upsert_first_per_key(
                table,
                trusted_df,
                ["timestamp_", "user_"],
                ["landedat", *AXES],
                load_name,
                candidates_df.drop("period"),
            )

    return start_foreach_batch(
        motion.filter(present("timestamp_")), process_batch, [table], every
    )


def total_by_hour(
    lake: Lake,
    motion: DataFrame,
    customers: DataFrame,
    max_delay: int = DAY,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain aggregates per trusted user and hour in hourly_motion.

    Readings that have a null timestamp or arrive more than `max_delay` late are routed to accelerometer_late instead.
    """
    group_keys = ["user_", "hour_start"]
    table = lake.growing(
        "hourly_motion", HOURLY_TOTALS, partition_by_period("hour_start", WEEK)
    )
    late_table = lake.growing("accelerometer_late", DELIVERED_MOTION)
    is_on_time = _is_within_max_delay("timestamp_", max_delay)

    def append_late_readings(batch_df: DataFrame, load_name: str) -> None:
        late_table.append(
            filter_by_consent(batch_df.filter(~is_on_time), customers), load_name
        )

    def upsert_hourly_totals(batch_df: DataFrame, load_name: str) -> None:
        grouped = batch_df.filter(is_on_time).groupBy(
            "user_", period_start("timestamp_", HOUR).alias("hour_start")
        )
        with materialized(
            filter_by_consent(
                grouped.agg(*intensity_aggregates()), customers, like=batch_df
            )
        ) as updates_df:
            partition_filter = table.partitions_of(updates_df)
            combined_df = semi_join_null_safe(
                table.read(partition_filter), updates_df.select(*group_keys)
            ).unionByName(updates_df)
            table.patch(
                updates_df.select(*group_keys),
                combined_df.groupBy(*group_keys).agg(*intensity_merge_aggregates()),
                load_name,
                partition_filter,
            )

    def process_batch(batch_df: DataFrame, load_name: str) -> None:
        run_concurrently(
            lake.spark,
            lambda write_fn: write_fn(batch_df, load_name),
            [append_late_readings, upsert_hourly_totals],
        )

    return start_foreach_batch(
        motion.select(*DELIVERED_MOTION.names),
        process_batch,
        [table, late_table],
        every,
    )


def read_hourly_motion(lake: Lake) -> DataFrame:
    """Return the current reading count and mean and peak magnitude per user and hour from `total_by_hour`."""
    totals_df = lake.growing("hourly_motion", HOURLY_TOTALS).read()
    return totals_df.select(
        "user_", "hour_start", "reading_count", mean_magnitude(), "peak_magnitude"
    )


def track_sessions(
    lake: Lake,
    trainer: DataFrame,
    gap: int = MINUTE,
    max_delay: int = DAY,
    every: str | None = None,
) -> StreamingQuery:
    """Sessionize each trainer's readings into trainer_sessions, using those that arrive within `max_delay`.

    A late-arriving reading may extend an existing session or merge two sessions.
    """
    table = lake.growing(
        "trainer_sessions", TRAINER_SESSIONS, partition_by_period("session_end", WEEK)
    )
    aggregates = [
        count("*").alias("reading_count"),
        F.min("distancefromobject").alias("min_distance"),
        F.max("distancefromobject").alias("max_distance"),
    ]

    def process_batch(batch_df: DataFrame, load_name: str) -> None:
        with materialized(
            preaggregate_spans(
                batch_df, "serialnumber", "sensorreadingtime", gap, aggregates
            )
        ) as new_spans_df:
            min_start = new_spans_df.agg(F.min("start")).first()[0]
            if min_start is None:
                return
            partition_filter = col("period") >= (min_start - gap) // WEEK
            trainer_starts_df = new_spans_df.groupBy("serialnumber").agg(
                F.min("start").alias("first_new")
            )
            reopened_df = (
                lookup_join(
                    table.read(partition_filter), trainer_starts_df, ["serialnumber"]
                )
                .filter(is_elapsed_within(col("first_new"), col("session_end"), gap))
                .drop("first_new")
            )
            spans_df = split_at_blocks(
                reopened_df.toDF(*new_spans_df.columns), _SESSION_MEASURES
            ).unionByName(new_spans_df)
            merged_df = merge_spans(
                spans_df, "serialnumber", gap, _SESSION_MEASURES
            ).toDF(*TRAINER_SESSIONS.names)
            table.patch(
                reopened_df.select("serialnumber", "session_start"),
                merged_df,
                load_name,
                partition_filter,
            )

    valid_df = trainer.filter(
        present("serialnumber") & _is_within_max_delay("sensorreadingtime", max_delay)
    )
    return start_foreach_batch(valid_df, process_batch, [table], every)


def detect_steps(
    lake: Lake,
    motion: DataFrame,
    customers: DataFrame,
    model_path: str | None,
    every: str | None = None,
) -> StreamingQuery:
    """Append scorable trusted readings to accelerometer_scored, with `predicted_step` from a saved phone model."""
    table = lake.growing("accelerometer_scored", SCORED_MOTION)
    model = steps.load_step_model(lake.spark, model_path)

    def process_batch(batch_df: DataFrame, load_name: str) -> None:
        table.append(
            steps.score_steps(
                steps.filter_scorable_motion(batch_df, customers), model
            ).drop("step_probability"),
            load_name,
        )

    return start_foreach_batch(
        motion.select(*TRUSTED_MOTION.names), process_batch, [table], every
    )
