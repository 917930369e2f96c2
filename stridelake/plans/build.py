"""Resumable lake build that runs the five zone jobs in dependency order."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from stridelake.audits.tables import find_all_null_required_columns
from stridelake.landing.ingest import ingest_feed
from stridelake.operators.rows import union_all
from stridelake.plans.jobs import ZONE_JOBS, WriteOptions
from stridelake.schemas import FEEDS, ZONE_SCHEMAS, require_schema
from stridelake.session import run_concurrently
from stridelake.sources.journal import Journal
from stridelake.sources.lake import Lake
from stridelake.sources.tables import Check

log = logging.getLogger(__name__)

LANDING_TABLES = [feed.table for feed in FEEDS.values()]

# The landing table that each of these jobs is the first to read.
_FIRST_READS = {
    "customer_trusted": "customer_landing",
    "accelerometer_trusted": "accelerometer_landing",
    "step_trainer_trusted": "step_trainer_landing",
}


class BuildRefused(ValueError):
    """A consent or join key column in the input is entirely null, so the training table would be empty."""


def get_completion_attempt(lake: Lake, table_name: str, build_id: str) -> int | None:
    """Return the build attempt that completed the table, or None. It is recorded atomically on publish."""
    table = lake.find(table_name)
    for load_id in table.version().loads if table else ():
        build_label, _, attempt = load_id.rpartition(" attempt ")
        if build_label == f"build {build_id}":
            return int(attempt)
    return None


def build_zones(
    lake: Lake,
    build_id: str | None = None,
    through: str = "machine_learning_curated",
    checks: Mapping[str, Check] | None = None,
) -> None:
    """Run the zone jobs in dependency order, up to and including `through`, on the lake's landing tables.

    Calling this again with the same `build_id` resumes that build and skips its completed tables. Without a
    `build_id`, every table is rebuilt. `checks` can reject a table after it is written and before it is published.
    Raises `BuildRefused`, before any table is modified, if a required input column is entirely null.
    """
    names = list(ZONE_JOBS)[: list(ZONE_JOBS).index(through) + 1]
    if null_cols := find_all_null_required_columns(
        lake, [_FIRST_READS[name] for name in names if name in _FIRST_READS]
    ):
        raise BuildRefused(
            f"nothing was built, since these columns are null in every row: {', '.join(null_cols)}"
        )
    build_id = build_id or uuid.uuid4().hex
    attempts = Journal(lake.spark, lake.path("_builds", build_id))
    attempt = len(attempts) + 1
    attempts.append({"application": lake.spark.sparkContext.applicationId}, attempt)
    for name in names:
        if attempt > 1 and get_completion_attempt(lake, name, build_id):
            log.info("%s is already finished", name)
            lake.open(name).finish_publishing()
        else:
            log.info("building %s", name)
            options = WriteOptions(
                load=f"build {build_id} attempt {attempt}",
                check=(checks or {}).get(name),
            )
            ZONE_JOBS[name](lake.spark, lake.database, lake.path(name), options=options)


def verify_zone_schemas(lake: Lake) -> None:
    """Raise `SchemaMismatch` if a zone table's files have a missing column, an extra column or a type mismatch."""
    run_concurrently(
        lake.spark,
        lambda name: require_schema(
            name, lake.open(name).stored_schema(), ZONE_SCHEMAS[name]
        ),
        ZONE_SCHEMAS,
    )


def build_report(lake: Lake, build_id: str) -> DataFrame:
    """Return each zone table's stage, the build attempt that completed it, and its row count."""
    return union_all(
        lake.table(name).select(
            lit(name).alias("table_name"),
            lit(stage).alias("stage"),
            lit(get_completion_attempt(lake, name, build_id))
            .cast("int")
            .alias("finished_in_attempt"),
            count("*").alias("row_count"),
        )
        for stage, name in enumerate(ZONE_JOBS, start=1)
    )


def build_lake(
    spark: SparkSession,
    database: str,
    landing_folder: str,
    output_root: str,
    build_id: str | None = None,
) -> DataFrame:
    """Build the lake from raw JSON files, one subfolder of `landing_folder` per feed, and return the training table.

    All landing, quarantine and zone tables are written under `output_root` and registered in `database`.
    A rerun overwrites them, unless it resumes an existing `build_id`.
    """
    lake = Lake(spark, database, output_root)
    if build_id and get_completion_attempt(lake, "customer_trusted", build_id):
        lake.register_all()
    else:
        run_concurrently(
            spark, lambda feed: ingest_feed(lake, landing_folder, feed), FEEDS.values()
        )
    build_zones(lake, build_id)
    verify_zone_schemas(lake)
    return lake.table("machine_learning_curated")
