"""Crawl raw lines to infer their keys and types and detect drift from the pinned schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_intersect,
    array_join,
    array_position,
    array_sort,
    bool_or,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    get,
    inline,
    lit,
    nullif,
    reverse,
    size,
    transform,
    when,
)

from stridelake.functions.strict_json import parse_object_members, normalize_values
from stridelake.functions.text import ascii_lower
from stridelake.landing.parse import case_by_feed
from stridelake.operators.rows import explode_records
from stridelake.schemas import FEEDS
from stridelake.sources import files
from stridelake.sources.catalog import literal


def _count_object_layouts(lines: DataFrame, *group_cols: str) -> DataFrame:
    """Return the `members` and `lines` count for each layout (keys and types) among single-object lines.

    Lines are aggregated by layout first, so only a few need to be parsed.
    """
    layouts = lines.groupBy(
        *group_cols, normalize_values(col("rawline")).alias("layout")
    ).count()
    parsed = explode_records([{"members": expr(parse_object_members("layout"))}])
    return layouts.select(*group_cols, col("count").alias("lines"), parsed).filter(
        col("members").isNotNull()
    )


def _lowercase_keys(keys: Column) -> Column:
    return transform(keys, lambda key: ascii_lower(key))


def infer_columns(lines: DataFrame) -> DataFrame:
    """Return the inferred type, occurrence counts and spellings of each top-level key per feed, ignoring case.

    The type is inferred from non-null values. A mix of bigint and double widens to double; any other mix is "mixed".
    """
    reversed_layouts = _count_object_layouts(lines, "feed").withColumn(
        "members", reverse("members")
    )
    deduplicated_members = F.filter(
        "members", lambda _, i: array_position("names", col("names")[i]) == i + 1
    )
    members = reversed_layouts.withColumn(
        "names", _lowercase_keys(col("members.key"))
    ).select("feed", "lines", inline(deduplicated_members))
    types = array_sort(collect_set(nullif("type", lit("null"))))
    inferred_type = (
        when(size(types) <= 1, coalesce(get(types, 0), lit("null")))
        .when(types == lit(["bigint", "double"]), "double")
        .otherwise("mixed")
    )
    return members.groupBy("feed", ascii_lower("key").alias("column_name")).agg(
        inferred_type.alias("inferred_type"),
        F.sum("lines").alias("present_count"),
        F.sum(when(col("type") == "null", col("lines")).otherwise(0)).alias(
            "null_count"
        ),
        array_join(array_sort(collect_set("key")), ",").alias("spellings"),
    )


def write_schema_proposals(columns: DataFrame, parent_folder: str) -> str:
    """Write the `infer_columns` output for review to a new folder in `parent_folder`, one JSON Lines file per feed."""
    folder = files.new_folder_path(parent_folder, "proposal")
    columns.repartition("feed").sortWithinPartitions(
        "feed", "column_name"
    ).write.partitionBy("feed").json(folder)
    return folder


def detect_schema_drift(lines: DataFrame) -> DataFrame:
    """Report case-mismatched ("respelled"), unexpected and missing keys with line counts, per file of a known feed.

    A key is missing if no object in the file contains it, ignoring case.
    """
    schema_keys = expr(
        case_by_feed(lambda feed: f"array({', '.join(map(literal, feed.keys))})")
    )
    lower_schema_keys = _lowercase_keys(schema_keys)
    actual_keys = col("members.key")
    findings = {
        "respelled": array_intersect("unpinned", lower_schema_keys),
        "unexpected": array_except("unpinned", lower_schema_keys),
        "missing": lower_schema_keys,
    }
    layouts = _count_object_layouts(
        lines.filter(col("feed").isin(*FEEDS)), "feed", "filepath"
    )
    compared = layouts.withColumn(
        "unpinned", _lowercase_keys(array_except(actual_keys, schema_keys))
    )
    candidates = compared.select(
        "feed",
        "filepath",
        "lines",
        array_intersect(_lowercase_keys(actual_keys), lower_schema_keys).alias(
            "present"
        ),
        explode_records(
            {"finding": finding, "names": names} for finding, names in findings.items()
        ),
    ).withColumn("column_name", explode("names"))
    is_false_positive = (col("finding") == "missing") & array_contains(
        "present", col("column_name")
    )
    return (
        candidates.groupBy("feed", "filepath", "column_name", "finding")
        .agg(
            F.sum("lines").alias("line_count"),
            bool_or(is_false_positive).alias("refuted"),
        )
        .filter(~col("refuted"))
        .drop("refuted")
    )
