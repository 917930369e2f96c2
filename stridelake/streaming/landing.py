"""Incrementally ingest raw JSON Lines files, each exactly once, and propagate their records through the zones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, current_timestamp, unix_millis
from pyspark.sql.streaming import StreamingQuery

from stridelake.consent.suppression import erased_keys, exclude_erased
from stridelake.functions.instants import DAY
from stridelake.landing import parse
from stridelake.landing.ingest import read_feed_lines
from stridelake.maintenance.zone_updates import update_zones
from stridelake.operators.rows import union_all
from stridelake.schemas import BIGINT, FEEDS, READING_TIMES, STRING, make_schema
from stridelake.session import run_concurrently
from stridelake.sources.lake import Lake
from stridelake.sources.scratch import working_tables
from stridelake.sources.tables import partition_by_period
from stridelake.streaming.runner import start_foreach_batch

LEDGER = make_schema(
    feed=STRING,
    filepath=STRING,
    good_lines=BIGINT,
    bad_lines=BIGINT,
    blank_lines=BIGINT,
)


def read_delivered_lines(spark: SparkSession, landing_folder: str) -> DataFrame:
    """Stream the raw lines of all feeds. `landedat` is the micro-batch start time, which is stable across replays."""
    lines_df = union_all(
        read_feed_lines(spark.readStream, landing_folder, feed)
        for feed in FEEDS.values()
    )
    return lines_df.withColumn("landedat", unix_millis(current_timestamp()))


def _outputs(validated_df: DataFrame, keep: Sequence[str]) -> dict[str, DataFrame]:
    """Build the rows to append to each table from the validated lines, keyed by table name."""
    verdict = col("verdict")
    ledger_df = validated_df.groupBy("feed", "filepath").agg(
        count_if(verdict == parse.GOOD).alias("good_lines"),
        count_if(parse.is_rejected()).alias("bad_lines"),
        count_if(verdict == parse.BLANK).alias("blank_lines"),
    )
    valid_dfs = {
        feed.table: parse.get_valid_records(validated_df, feed, *keep)
        for feed in FEEDS.values()
    }
    return {
        "landing_ledger": ledger_df,
        "landing_quarantine": parse.get_rejected_lines(validated_df),
        **valid_dfs,
    }


def ingest_lines(
    lake: Lake,
    lines_df: DataFrame,
    keep: Sequence[str] = (),
    by_day: bool = False,
    every: str | None = None,
) -> StreamingQuery:
    """Append valid lines to `<feed>_landing`, rejected lines to landing_quarantine, and line counts to landing_ledger.

    `keep` lists the columns of `lines_df` to store with each record. `by_day` partitions readings by event date, so
    that later updates scan only the affected partitions. Lines from erased accounts are counted but not stored.
    """
    validated_df = parse.validate_lines(lines_df)
    partition_specs = {
        name: partition_by_period(timestamp_col, DAY)
        for name, timestamp_col in READING_TIMES.items()
        if by_day
    }
    schemas = {name: df.schema for name, df in _outputs(validated_df, keep).items()}
    tables = [
        lake.growing(name, schema, partition_specs.get(name, ()))
        for name, schema in schemas.items()
    ]

    def process_batch(batch_df: DataFrame, load: str) -> None:
        with working_tables() as materialize:
            outputs = _outputs(materialize(batch_df), keep)
            if (erased := erased_keys(lake)) is not None:
                outputs = {
                    name: exclude_erased(name, df, erased, materialize)
                    for name, df in outputs.items()
                }
            run_concurrently(
                lake.spark,
                lambda table: table.append(outputs[table.name], load),
                tables,
            )

    return start_foreach_batch(validated_df, process_batch, tables, every)


def read_ledger(lake: Lake) -> DataFrame:
    """Return the valid, rejected and blank line counts per file processed by `ingest_lines`, summed over all batches."""
    ledger_df = lake.growing("landing_ledger", LEDGER).read()
    return ledger_df.groupBy("feed", "filepath").agg(
        *(F.sum(name).alias(name) for name in LEDGER.names[2:])
    )


def ingest_deliveries(lake: Lake, landing_folder: str) -> str | None:
    """Ingest the JSON files delivered since the last call, and update all zone tables with their records.

    This is the entry point for scheduled runs. It returns the update's load name, or None if there was no new data.
    """
    lines_df = read_delivered_lines(lake.spark, landing_folder)
    ingest_lines(lake, lines_df, keep=["landedat"], by_day=True).awaitTermination()
    return update_zones(lake) if lake.find("landing_ledger") else None
