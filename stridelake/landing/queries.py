"""Landing jobs that read archived lines from a directory of landing tables and write to a scratch lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stridelake.landing import crawl, deliveries, ingest, json_tables
from stridelake.schemas import CUSTOMER_FEED, MOTION_FEED, TRAINER_FEED, Feed
from stridelake.sources.lake import Lake
from stridelake.sources.landing import LandingData
from stridelake.sources.scratch import materialize


def _ingest_archive(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    lake = Lake.scratch(spark)
    lines = LandingData(spark, data_dir).lines.filter(col("feed") == feed.name)
    return ingest.ingest_feed(
        lake, ingest.write_landing_folder(lines, lake.root, [feed]), feed
    )


def customer_landing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid customer feed lines as typed records and quarantine the invalid ones."""
    return _ingest_archive(spark, data_dir, CUSTOMER_FEED)


def accelerometer_landing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid accelerometer feed lines as typed readings, accepting spelling variants of the timestamp key."""
    return _ingest_archive(spark, data_dir, MOTION_FEED)


def step_trainer_landing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid step trainer feed lines as typed readings and quarantine the invalid ones."""
    return _ingest_archive(spark, data_dir, TRAINER_FEED)


def landing_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every line that fails validation against the pinned schemas, with its rejection reason."""
    return ingest.quarantine_lines(
        Lake.scratch(spark), LandingData(spark, data_dir).lines
    )


def landing_packed_line_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the records from lines that contain several concatenated JSON objects."""
    records, _ = ingest.recover_concatenated_lines(
        Lake.scratch(spark), LandingData(spark, data_dir).lines
    )
    return records


def landing_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each feed's columns, types and key spellings, and write them out as a schema proposal for review."""
    columns = materialize(crawl.infer_columns(LandingData(spark, data_dir).lines))
    crawl.write_schema_proposals(columns, Lake.scratch(spark).path("schema_proposals"))
    return columns


def landing_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files whose keys have drifted from the pinned schema."""
    return crawl.detect_schema_drift(LandingData(spark, data_dir).lines)


def landing_table_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files, records and bytes per feed, and store the counts as catalog table properties."""
    lake = LandingData(spark, data_dir).attach(Lake.scratch(spark), "landing_lines")
    json_tables.register_archived_feeds(lake)
    statistics = materialize(deliveries.feed_statistics(lake.table("landing_lines")))
    deliveries.store_feed_statistics(lake, statistics)
    return statistics


def landing_json_in_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize deliveries per account and trainer by querying the JSON files in place as registered tables."""
    lake = Lake.scratch(spark)
    json_tables.register_json_feeds(
        lake, ingest.write_landing_folder(LandingData(spark, data_dir).lines, lake.root)
    )
    return json_tables.summarize_deliveries_by_key(lake)


def landing_json_table_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values per column that Spark's built-in JSON source would lose compared with strict parsing."""
    lake = Lake.scratch(spark)
    landing_folder = ingest.write_landing_folder(
        LandingData(spark, data_dir).lines, lake.root
    )
    json_tables.register_json_feeds(lake, landing_folder)
    return json_tables.audit_json_table_losses(lake, landing_folder)


def landing_redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files that were redelivered under a new name."""
    return deliveries.redelivered_files(LandingData(spark, data_dir).lines)
