"""File-level statistics and duplicate detection for delivered files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat_ws,
    conv,
    count,
    count_if,
    expr,
    nullifzero,
    octet_length,
    sha2,
    shiftright,
    substring,
    xxhash64,
)

from stridelake.functions.strict_json import is_blank
from stridelake.operators.joins import lookup_join
from stridelake.operators.ordered import BlockedWindow
from stridelake.operators.rows import keep_first_per_key
from stridelake.schemas import FEEDS
from stridelake.sources import catalog
from stridelake.sources.lake import Lake
from stridelake.sources.scratch import materialize

_FILE_KEY_COLUMNS = ["feed", "filepath"]
_LINES_PER_BLOCK_BITS = 16


def feed_statistics(lines: DataFrame) -> DataFrame:
    """Compute per-feed file and non-blank line counts, bytes (with newlines), mean record size and max file size."""
    per_file = lines.groupBy(*_FILE_KEY_COLUMNS).agg(
        count_if(~expr(is_blank("rawline"))).alias("records"),
        F.sum(octet_length("rawline") + 1).alias("bytes"),
    )
    return per_file.groupBy("feed").agg(
        count("*").alias("object_count"),
        F.sum("records").alias("record_count"),
        F.sum("bytes").alias("size_bytes"),
        call_function("div", F.sum("bytes"), nullifzero(F.sum("records"))).alias(
            "average_record_size"
        ),
        F.max("bytes").alias("largest_file_bytes"),
    )


def store_feed_statistics(lake: Lake, statistics: DataFrame) -> None:
    """Store the `feed_statistics` output as properties of each feed's catalog table. Missing values default to 0."""
    stats_by_feed = {
        row.feed: row.asDict()
        for row in statistics.filter(col("feed").isin(*FEEDS)).collect()
    }
    for name, feed in FEEDS.items():
        properties = {
            column: stats_by_feed.get(name, {}).get(column) or 0
            for column in statistics.columns[1:]
        }
        catalog.set_properties(lake.spark, lake.database, feed.table, properties)


def _sum_digests(digest_col: str) -> Column:
    """Sum SHA-256 digests in four 60-bit slices, giving a fingerprint that supports map-side partial aggregation."""
    slices = (
        conv(substring(digest_col, 1 + 15 * i, 15), 16, 10).cast("decimal(38,0)")
        for i in range(4)
    )
    return concat_ws(":", *(F.sum(value) for value in slices))


def _find_duplicate_file_candidates(lines: DataFrame) -> DataFrame:
    """Return files whose line count and order-independent checksum match another file in the same feed."""
    signature_cols = ["feed", "line_count", "checksum"]
    summaries = materialize(
        lines.groupBy(*_FILE_KEY_COLUMNS).agg(
            count("*").alias("line_count"),
            F.sum(xxhash64("rawline").cast("decimal(38,0)")).alias("checksum"),
            F.min("landedat").alias("arrival"),
        )
    )
    duplicate_signatures = (
        summaries.groupBy(*signature_cols).count().filter(col("count") > 1)
    )
    return lookup_join(
        summaries, duplicate_signatures, signature_cols, "left_semi"
    ).drop("checksum")


def redelivered_files(lines: DataFrame) -> DataFrame:
    """Return files that duplicate an earlier file in the same feed, with identical lines in the same order.

    A checksum that needs no sort rules out most files. The remaining lines are numbered and hashed together with
    their position, so no file ever has to be collected in one place.
    """
    candidates = _find_duplicate_file_candidates(lines)
    candidate_lines = lookup_join(
        lines.select(*_FILE_KEY_COLUMNS, "linenumber", "rawline"),
        candidates,
        _FILE_KEY_COLUMNS,
        "left_semi",
    )
    file_window = BlockedWindow(
        _FILE_KEY_COLUMNS,
        ["linenumber"],
        shiftright("linenumber", _LINES_PER_BLOCK_BITS),
    )
    fingerprints = materialize(
        file_window.row_number(candidate_lines, "place")
        .withColumn("digest", sha2(concat_ws(":", "place", "rawline"), 256))
        .groupBy(*_FILE_KEY_COLUMNS)
        .agg(_sum_digests("digest").alias("content"))
        .join(candidates, _FILE_KEY_COLUMNS)
    )
    originals = keep_first_per_key(
        fingerprints, ["feed", "content"], ["arrival", "filepath"]
    ).select(
        "feed",
        "content",
        col("filepath").alias("original_filepath"),
        col("arrival").alias("first_arrival"),
    )
    delay = col("arrival") - col("first_arrival")
    return (
        lookup_join(fingerprints, originals, ["feed", "content"])
        .filter(col("filepath") != col("original_filepath"))
        .select(
            *_FILE_KEY_COLUMNS,
            "original_filepath",
            "line_count",
            delay.alias("delay_ms"),
        )
    )
