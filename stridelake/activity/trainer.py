"""Step counting and stuck sensor detection from trainer distance readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from stridelake.functions.instants import MINUTE, SECOND, utc_day
from stridelake.functions.sensors import has_valid_distance
from stridelake.operators.ordered import lag_within
from stridelake.operators.rows import present
from stridelake.operators.spans import merge_spans
from stridelake.plans.zones import MATCH_KEYS
from stridelake.schemas import TRAINER


def _deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate readings by serial and timestamp, keeping the minimum distance."""
    return readings.groupBy(*MATCH_KEYS).agg(
        F.min("distancefromobject").alias("distancefromobject")
    )


def daily_steps(
    trainer: DataFrame,
    curated: DataFrame,
    near_threshold: int = 250,
    far_threshold: int = 350,
    max_step_duration: int = 5 * SECOND,
) -> DataFrame:
    """Count valid samples and steps per UTC day for each curated customer's trainer.

    A step is a near sample at most `max_step_duration` after a far one, where all intervening distances fall
    between the two thresholds. This hysteresis prevents noise around either threshold from counting as steps.
    """
    distance = col("distancefromobject")
    is_near = when(distance < near_threshold, True).when(
        distance > far_threshold, False
    )
    samples = _deduplicate_readings(
        trainer.filter(present(*MATCH_KEYS) & has_valid_distance())
    )
    with_previous_state = lag_within(
        samples,
        "serialnumber",
        "sensorreadingtime",
        is_near,
        max_step_duration,
        "was_near",
    )
    return (
        with_previous_state.groupBy(
            "serialnumber", utc_day("sensorreadingtime").alias("reading_day")
        )
        .agg(
            count("*").alias("sample_count"),
            count_if(is_near & ~col("was_near")).alias("step_count"),
        )
        .join(curated.select("serialnumber").distinct(), "serialnumber", "left_semi")
    )


def stuck_runs(
    trainer: DataFrame, min_samples: int = 10, max_gap: int = MINUTE
) -> DataFrame:
    """Find runs of at least `min_samples` consecutive samples with the same distance and no gap over `max_gap`."""
    reading_time = col("sensorreadingtime")
    spans = _deduplicate_readings(trainer.filter(present(*TRAINER.names))).select(
        "serialnumber",
        "distancefromobject",
        reading_time.alias("start"),
        reading_time.alias("end"),
        lit(1).alias("sample_count"),
    )
    has_min_samples = col("sample_count") >= min_samples
    runs = merge_spans(
        spans,
        "serialnumber",
        max_gap,
        {"sample_count": F.sum},
        same="distancefromobject",
        keep=has_min_samples,
    )
    return runs.select(
        "serialnumber",
        col("start").alias("run_start"),
        col("end").alias("run_end"),
        "distancefromobject",
        "sample_count",
    )
