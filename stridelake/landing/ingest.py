"""Ingest JSON Lines files into typed landing tables and quarantine invalid lines."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    posexplode,
    replace,
    translate,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from stridelake.consent.suppression import erased_keys, exclude_erased
from stridelake.functions.strict_json import split_concatenated_objects
from stridelake.landing.parse import (
    BLANK,
    is_rejected,
    validate_lines,
    get_rejected_lines,
    get_suspect_lines,
)
from stridelake.operators.rows import empty_dataframe
from stridelake.schemas import FEEDS, Feed
from stridelake.sources import files
from stridelake.sources.lake import Lake
from stridelake.sources.scratch import working_tables


def read_feed_lines(
    reader: DataFrameReader | DataStreamReader, landing_folder: str, feed: Feed
) -> DataFrame:
    """Read all files under `<landing_folder>/<feed>` as one row of `filepath`, `feed` and `rawline` per line."""
    lines = reader.text(
        files.join(landing_folder, feed.name), lineSep="\n", recursiveFileLookup=True
    )
    return lines.select(
        col("_metadata.file_path").alias("filepath"),
        lit(feed.name).alias("feed"),
        col("value").alias("rawline"),
    )


def _sanitize_line(text: Column) -> Column:
    """Adjust the whitespace in `text` so that it validates the same way after a round trip through a file.

    A line feed would split the line, and a byte order mark would be stripped at the start of the file.
    """
    single_line = replace(text, lit("\n"), lit("\r"))
    return when(text.startswith("\ufeff"), concat(lit(" "), single_line)).otherwise(
        single_line
    )


def write_landing_folder(
    lines: DataFrame, parent_folder: str, feeds: Iterable[Feed] = FEEDS.values()
) -> str:
    """Write rows of `feed` and `rawline` to a new landing folder in `parent_folder`, ready for `ingest_feed`.

    Each of `feeds` gets a subfolder, even if it has no lines. Lines of other feeds are written to `feed=<name>`.
    """
    spark = lines.sparkSession
    folder = files.new_folder_path(parent_folder, "landing")
    lines.select("feed", _sanitize_line(col("rawline"))).write.partitionBy("feed").text(
        folder
    )
    partition_folders = files.list_subfolders(spark, folder)
    for feed in feeds:
        if f"feed={feed.name}" in partition_folders:
            files.move(
                spark,
                files.join(folder, f"feed={feed.name}"),
                files.join(folder, feed.name),
            )
        else:
            files.make_folder(spark, files.join(folder, feed.name))
    return folder


def ingest_feed(lake: Lake, landing_folder: str, feed: Feed) -> DataFrame:
    """Load a feed's valid records into `<feed>_landing` and its rejected lines into `<feed>_quarantine`.

    A single pass parses every line and writes both tables. Reruns overwrite them, so the load is idempotent. If the
    lake has erased accounts, a second pass over the parsed rows filters them out before anything is published.
    """
    validated = validate_lines(
        read_feed_lines(lake.spark.read, landing_folder, feed), [feed]
    )
    landing_table = lake.snapshot(feed.table, feed.schema)
    quarantine_table = lake.snapshot(
        f"{feed.name}_quarantine", get_rejected_lines(validated).schema
    )
    # Each table's files also contain the other table's columns. They are all null, so the overhead is negligible.
    quarantine_cols = {"filepath": "filepath", "feed": "feed", "reason": "verdict"}
    combined = validated.filter(col("verdict") != BLANK).select(
        f"{feed.name}.*",
        *(
            when(is_rejected(), col(column)).alias(name)
            for name, column in quarantine_cols.items()
        ),
        "bad_keys",
        "rawline",
        when(is_rejected(), quarantine_table.name)
        .otherwise(landing_table.name)
        .alias("table"),
    )
    staging_folder = files.new_folder_path(lake.path("_ingest"), feed.name)
    erasures = erased_keys(lake)
    try:
        combined.write.partitionBy("table").parquet(staging_folder)
        for table in (quarantine_table, landing_table):
            partition_folder = files.join(staging_folder, f"table={table.name}")
            if not files.exists(lake.spark, partition_folder):
                table.replace(empty_dataframe(lake.spark, table.schema))
            elif erasures is None:
                table.adopt(partition_folder)
            else:
                staged_rows = lake.spark.read.schema(table.schema).parquet(
                    partition_folder
                )
                with working_tables() as store:
                    table.replace(
                        exclude_erased(table.name, staged_rows, erasures, store)
                    )
            table.vacuum()
    finally:
        files.remove_if_owned(lake.spark, staging_folder)
    return lake.table(feed.table)


def quarantine_lines(lake: Lake, lines: DataFrame) -> DataFrame:
    """Save every line that fails schema validation, with its rejection reason, to the landing_quarantine table."""
    return lake.save(
        "landing_quarantine",
        get_rejected_lines(validate_lines(get_suspect_lines(lines))),
    )


def split_concatenated_lines(lines: DataFrame) -> DataFrame:
    """Explode each line of concatenated JSON objects into one row per object, preserving its exact text."""
    objects = posexplode(expr(split_concatenated_objects("rawline"))).alias(
        "place", "object_text"
    )
    return lines.select("filepath", "linenumber", "feed", objects).select(
        "filepath",
        "linenumber",
        (col("place") + 1).alias("object_number"),
        "feed",
        "object_text",
    )


def recover_concatenated_lines(lake: Lake, lines: DataFrame) -> tuple[DataFrame, str]:
    """Split concatenated objects, save them as a table, and write them one per line to a new landing folder."""
    objects = lake.save("landing_packed_objects", split_concatenated_lines(lines))
    single_line = translate("object_text", "\r\n", "  ").alias("rawline")
    return objects, write_landing_folder(
        objects.select("feed", single_line), lake.path("recovered")
    )
