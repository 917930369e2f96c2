"""Start streaming jobs by target table name, using the lake's customer tables as static inputs."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stridelake.plans.zones import with_holder_counts
from stridelake.sources import files
from stridelake.sources.lake import Lake
from stridelake.sources.landing import LANDING_SCHEMAS
from stridelake.sources.scratch import materialize
from stridelake.streaming import consent, matching, readings, zones
from stridelake.streaming.runner import read_deliveries


def _start_matching_stream(
    lake: Lake,
    trainer: DataFrame,
    motion: DataFrame,
    curated: DataFrame,
    **options: Any,
) -> StreamingQuery:
    return matching.match_readings(
        lake, trainer, motion, materialize(with_holder_counts(curated)), **options
    )


# Maps each target table to its job and inputs. Landing tables are streamed; the others are snapshots as of job start.
STREAM_JOBS: dict[str, tuple[Callable[..., StreamingQuery], list[str]]] = {
    "customer_trusted": (zones.trust_customers, ["customer_landing"]),
    "accelerometer_trusted": (
        zones.trust_motion,
        ["accelerometer_landing", "customer_trusted"],
    ),
    "customers_curated": (
        zones.promote_customers,
        ["accelerometer_landing", "customer_trusted"],
    ),
    "step_trainer_trusted": (
        zones.trust_trainer_readings,
        ["step_trainer_landing", "customers_curated"],
    ),
    "machine_learning_curated": (
        _start_matching_stream,
        ["step_trainer_landing", "accelerometer_landing", "customers_curated"],
    ),
    "current_consent": (
        consent.follow_consent,
        ["customer_landing", "accelerometer_landing"],
    ),
    "accelerometer_deduplicated": (
        readings.drop_resends,
        ["accelerometer_landing", "customer_trusted"],
    ),
    "hourly_motion": (
        readings.total_by_hour,
        ["accelerometer_landing", "customer_trusted"],
    ),
    "trainer_sessions": (readings.track_sessions, ["step_trainer_landing"]),
    "accelerometer_scored": (
        readings.detect_steps,
        ["accelerometer_landing", "customer_trusted"],
    ),
}


def start_job(lake: Lake, table: str, inbox: str, **options: Any) -> StreamingQuery:
    """Start the streaming job that maintains `table`. `inbox` has one subfolder of Parquet files per landing table.

    `options` are forwarded to the job: `every` applies to all jobs; others, like `disorder` or `model_path`, are job-specific.
    """

    def read_source(name: str) -> DataFrame:
        if name in LANDING_SCHEMAS:
            return read_deliveries(
                lake.spark, files.join(inbox, name), LANDING_SCHEMAS[name]
            )
        return lake.table(name)

    job, inputs = STREAM_JOBS[table]
    return job(lake, *map(read_source, inputs), **options)
