"""Build the training table with a stream-stream join of step trainer and accelerometer readings.

Readings are buffered in state tables partitioned by arrival date, and each micro-batch runs a batch join against
them. Unlike Spark's built-in state store, this splits hot keys, scales with the cluster, supports erasure, and lets
the job capture late rows instead of silently dropping them.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit
from pyspark.sql.streaming import StreamingQuery

from stridelake.functions.instants import DAY, MINUTE, is_elapsed_within
from stridelake.maintenance.periods import period_of
from stridelake.operators.joins import join_customers, join_readings
from stridelake.operators.rows import present, repeat_rows, union_all
from stridelake.operators.sieve import split_by_bloom_filter
from stridelake.plans import zones
from stridelake.schemas import BIGINT, MOTION, STRING, TRAINER, TRAINING, extend_schema
from stridelake.session import run_concurrently
from stridelake.sources.journal import Journal
from stridelake.sources.lake import Lake
from stridelake.sources.scratch import Store, working_tables
from stridelake.sources.tables import partition_by_period
from stridelake.streaming.runner import start_foreach_batch

log = logging.getLogger(__name__)

_TRAINER, _PHONE = "step_trainer", "accelerometer"
_STATE_SCHEMAS = {
    _TRAINER: extend_schema(TRAINER, landedat=BIGINT),
    _PHONE: extend_schema(
        MOTION,
        landedat=BIGINT,
        sensorreadingtime=BIGINT,
        serialnumber=STRING,
        holders=BIGINT,
    ),
}
_MIN_WATERMARK = -(2**62)


def _union_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    return union_all(df.withColumn("feed", lit(feed)) for feed, df in feeds.items())


def _select_feed(df: DataFrame, feed: str, *extra_cols: str) -> DataFrame:
    return df.filter(col("feed") == feed).select(
        *_STATE_SCHEMAS[feed].names, *extra_cols
    )


def _filter_matchable_readings(batch_df: DataFrame, owners_df: DataFrame) -> DataFrame:
    """Return the readings that have a timestamp and a known owner, with their join keys."""
    trainer_df = batch_df.filter(
        (col("feed") == _TRAINER) & present("sensorreadingtime")
    )
    motion_df = batch_df.filter(col("feed") == _PHONE).drop(*TRAINER.names)
    owned_trainer_df = join_customers(
        trainer_df, owners_df.select("serialnumber"), "serialnumber", "left_semi"
    )
    return union_all([owned_trainer_df, zones.add_match_keys(motion_df, owners_df)])


def _advance_watermark(
    journal: Journal, max_arrivals: Mapping[str, int], load: str
) -> tuple[int, int]:
    """Advance the arrival-time watermarks and return their minimum before and after the batch. Idempotent on replay."""
    record = journal.latest() or {
        "load": None,
        "after": dict.fromkeys(_STATE_SCHEMAS, _MIN_WATERMARK),
    }
    if record["load"] != load:
        updated = {
            feed: max(watermark, max_arrivals.get(feed, watermark))
            for feed, watermark in record["after"].items()
        }
        record = {"load": load, "before": record["after"], "after": updated}
        journal.append(record)
    return min(record["before"].values()), min(record["after"].values())


def _join_new_readings(
    new_df: DataFrame, state_df: DataFrame, join_window_ms: int, materialize: Store
) -> DataFrame:
    """Return the training rows for which at least one side of the join comes from `new_df`."""
    minute = period_of("sensorreadingtime", MINUTE)
    candidates_df, _ = split_by_bloom_filter(
        state_df.select("*", minute),
        new_df.select("*", minute),
        ["serialnumber", "period"],
        materialize,
    )
    combined_df = union_all(
        [
            new_df.withColumn("new", lit(True)),
            candidates_df.withColumn("new", lit(False)),
        ]
    )
    phone_df = _select_feed(combined_df, _PHONE, "new").withColumnsRenamed(
        {"new": "new_phone", "landedat": "phone_landedat"}
    )
    joined_df = join_readings(
        _select_feed(combined_df, _TRAINER, "new"), phone_df, zones.MATCH_KEYS
    ).filter("new OR new_phone")
    in_window = is_elapsed_within(
        greatest("landedat", "phone_landedat"),
        least("landedat", "phone_landedat"),
        join_window_ms,
    )
    return repeat_rows(
        zones.to_training_rows(joined_df.filter(in_window), "holders"), "holders"
    )


def match_readings(
    lake: Lake,
    trainer_df: DataFrame,
    motion_df: DataFrame,
    owners_df: DataFrame,
    join_window_ms: int = DAY,
    disorder: int = DAY,
    every: str | None = None,
) -> StreamingQuery:
    """Join the two reading streams into machine_learning_curated, whichever side of a match lands first.

    `owners` comes from `zones.with_holders`. Readings match if they land at most `patience` milliseconds apart; the
    devices' unreliable clocks play no part in that. Files may be seen up to `disorder` out of turn, and a reading is
    forgotten once neither can bring it a partner. Readings that are seen later still are counted in a warning and
    set aside in `<feed>_out_of_turn`.
    """
    training_table = lake.growing("machine_learning_curated", TRAINING)
    state_tables = {
        feed: lake.growing(
            f"{feed}_waiting", schema, partition_by_period("landedat", DAY)
        )
        for feed, schema in _STATE_SCHEMAS.items()
    }
    late_tables = {
        feed: lake.growing(f"{feed}_out_of_turn", schema)
        for feed, schema in _STATE_SCHEMAS.items()
    }
    watermark_journal = Journal(lake.spark, lake.path(training_table.name, "_arrivals"))

    def process_batch(batch_df: DataFrame, load: str) -> None:
        arrival_ranges = (
            batch_df.groupBy("feed").agg(F.min("landedat"), F.max("landedat")).collect()
        )
        if not arrival_ranges:
            return
        prev_watermark, watermark = _advance_watermark(
            watermark_journal, {feed: end for feed, _, end in arrival_ranges}, load
        )
        min_arrival = min(start for _, start, _ in arrival_ranges)
        eviction_cutoff = watermark - disorder - join_window_ms
        is_on_time = col("landedat") >= prev_watermark - disorder
        with working_tables() as materialize:
            matchable_df = materialize(_filter_matchable_readings(batch_df, owners_df))
            on_time_df = matchable_df.filter(is_on_time)
            late_df = matchable_df.filter(~is_on_time)
            partition_filter = col("period") >= (min_arrival - join_window_ms) // DAY
            state_df = _union_feeds(
                {
                    feed: table.read(partition_filter, load)
                    for feed, table in state_tables.items()
                }
            )
            outputs = {
                training_table: _join_new_readings(
                    on_time_df, state_df, join_window_ms, materialize
                )
            }
            outputs |= {
                state_tables[feed]: _select_feed(on_time_df, feed).filter(
                    col("landedat") >= eviction_cutoff
                )
                for feed in _STATE_SCHEMAS
            }
            if min_arrival < prev_watermark - disorder and (
                late_count := late_df.count()
            ):
                log.warning(
                    "%d readings of %s came over %d ms out of turn and are set aside",
                    late_count,
                    load,
                    disorder,
                )
                outputs |= {
                    late_tables[feed]: _select_feed(late_df, feed)
                    for feed in _STATE_SCHEMAS
                }
            run_concurrently(
                lake.spark, lambda target: target.append(outputs[target], load), outputs
            )
        for table in state_tables.values():
            table.drop_periods_before(eviction_cutoff // DAY)

    feeds = {
        _TRAINER: trainer_df.select(*TRAINER.names, "landedat"),
        _PHONE: motion_df.select(*MOTION.names, "landedat"),
    }
    return start_foreach_batch(
        _union_feeds(feeds),
        process_batch,
        [training_table, *state_tables.values(), *late_tables.values()],
        every,
    )
