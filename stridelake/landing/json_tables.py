"""Query raw JSON lines in place through catalog views, without ingesting them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from stridelake.consent.suppression import exclude_erased_sql
from stridelake.landing.parse import valid_records_sql
from stridelake.operators.rows import explode_records, present, union_all
from stridelake.schemas import (
    FEEDS,
    READING_TIMES,
    Feed,
    find_owner_column,
    make_schema,
)
from stridelake.sources import catalog, files
from stridelake.sources.lake import Lake


def _register_feed_view(lake: Lake, feed: Feed, lines_sql: str) -> None:
    records_sql = exclude_erased_sql(lake, valid_records_sql(lines_sql, feed), feed)
    catalog.register_view(lake.spark, lake.database, feed.table, records_sql)


def register_json_feeds(lake: Lake, landing_folder: str) -> None:
    """Register each feed's landing table as a view over its files, with the rows that `ingest_feed` would load.

    No data is copied: every query lists the folder and parses its lines again, so new files are visible immediately.
    """
    for feed in FEEDS.values():
        source = catalog.quoted(
            "text",
            files.qualify_path(lake.spark, files.join(landing_folder, feed.name)),
        )
        options = r"WITH ('lineSep' = '\n', 'recursiveFileLookup' = 'true')"
        lines_sql = f"SELECT {catalog.literal(feed.name)} AS feed, value AS rawline FROM {source} {options}"
        _register_feed_view(lake, feed, lines_sql)


def register_archived_feeds(lake: Lake, archive_table: str = "landing_lines") -> None:
    """Register the same views as `register_json_feeds` over the lines stored in the lake's `archive_table`."""
    for feed in FEEDS.values():
        source = catalog.quoted(lake.database, archive_table)
        lines_sql = f"SELECT feed, rawline FROM {source} WHERE feed = {catalog.literal(feed.name)}"
        _register_feed_view(lake, feed, lines_sql)


def summarize_deliveries_by_key(lake: Lake) -> DataFrame:
    """Return the landing row count, null-free row count and time range per feed and key (email, user or serial)."""

    def summarize_feed(feed: Feed) -> DataFrame:
        time_col = READING_TIMES.get(feed.table, "registrationdate")
        group_cols = lit(feed.name).alias("feed"), col(
            find_owner_column(feed.schema)
        ).alias("key_value")
        return (
            lake.table(feed.table)
            .groupBy(*group_cols)
            .agg(
                count("*").alias("record_count"),
                count_if(present(*feed.schema.names)).alias("complete_count"),
                F.min(time_col).alias("first_time"),
                F.max(time_col).alias("last_time"),
            )
        )

    return union_all(map(summarize_feed, FEEDS.values()))


def _count_non_null_values(records: DataFrame, feed: Feed, count_col: str) -> DataFrame:
    counts = (
        {"feed": feed.name, "column_name": column, count_col: count(column)}
        for column in feed.schema.names
    )
    return records.toDF(*feed.schema.names).select(explode_records(counts))


def audit_json_table_losses(lake: Lake, landing_folder: str) -> DataFrame:
    """Compare non-null counts per feed and column between Spark's built-in JSON source and the strict views
    created by `register_json_feeds`.

    `lost_values` is the difference. It is positive where key case differs from the schema, and negative where Spark's
    source returns values from lines that the strict views reject.
    """
    counts = []
    for feed in FEEDS.values():
        schema = make_schema(**dict(zip(feed.keys, feed.types)))
        permissive_df = lake.spark.read.json(
            files.join(landing_folder, feed.name), schema, recursiveFileLookup=True
        )
        counts.append(
            _count_non_null_values(lake.table(feed.table), feed, "loaded_values")
        )
        counts.append(_count_non_null_values(permissive_df, feed, "table_values"))
    return (
        union_all(counts)
        .groupBy("feed", "column_name")
        .agg(
            F.sum("table_values").alias("table_values"),
            F.sum("loaded_values").alias("loaded_values"),
        )
        .withColumn("lost_values", col("loaded_values") - col("table_values"))
    )
