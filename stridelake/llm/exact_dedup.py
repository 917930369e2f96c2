"""Exact deduplication by 128-bit content hash, with a comparison of bytes inside the groups. Built-ins only.

Texts are equal if their bytes are; null equals the empty text. Of equal texts the row with the smallest id stays,
or the largest if asked. A null id stays only if its group has no other. Of repeated rows exactly one stays.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    isnull,
    lit,
    md5,
    monotonically_increasing_id,
    struct,
    unhex,
    when,
)

from stridelake.operators.joins import lookup_join
from stridelake.operators.rows import keep_first_per_key
from stridelake.operators.sieve import split_by_bloom_filter
from stridelake.sources.scratch import materialize

KeepStrategy = Literal["smallest", "largest"]


def _hash_content(docs: DataFrame, *columns: Column | str) -> DataFrame:
    content = coalesce(col("text").cast("string"), lit("")).cast("binary")
    return docs.select(
        unhex(md5(content)).alias("hash"), content.alias("content"), *columns
    )


def _rank(keep: KeepStrategy) -> Column:
    """A sort key that puts the id to keep first."""
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    order = col("doc_id") if keep == "smallest" else bitwise_not("doc_id")
    return struct(isnull("doc_id").alias("missing"), order.alias("order")).alias("rank")


def _find_duplicate_hashes(hashes: DataFrame) -> DataFrame:
    return hashes.groupBy("hash").count().filter(col("count") > 1).select("hash")


def _summarize_duplicate_groups(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The size of each group of several rows, and which of them stays."""
    first = F.min(struct("rank", "row", "doc_id"))
    groups = rows.groupBy(*keys).agg(count("*").alias("copies"), first.alias("first"))
    return materialize(groups.filter(col("copies") > 1))


def mark_exact_duplicates(
    docs: DataFrame,
    keep: KeepStrategy = "smallest",
    carry: Mapping[str, Column] | None = None,
) -> DataFrame:
    """For every row: `doc_id`, the `keep_id` of the row that stays, `group_size`, `kept`, and the columns `carry`.

    Other columns are ignored, and no rows give no rows. Only hashes and ids are grouped and joined. The texts of
    repeated hashes are shuffled to be compared, one copy per task, and hashes that prove to cover several texts
    are then grouped again by their bytes.
    """
    carried = struct(
        lit(0), *(column.alias(name) for name, column in (carry or {}).items())
    ).alias("carried")
    hashed = _hash_content(docs, "doc_id", _rank(keep), carried)
    row = monotonically_increasing_id()
    rows = materialize(hashed.drop("content").withColumn("row", row))
    groups = _summarize_duplicate_groups(rows, ["hash"])
    marked = lookup_join(rows, groups, ["hash"], "left")

    suspects, _ = split_by_bloom_filter(hashed, groups, ["hash"])
    collisions = materialize(
        _find_duplicate_hashes(suspects.select("hash", "content").distinct())
    )
    if not collisions.isEmpty():
        colliding = materialize(
            lookup_join(suspects, collisions, ["hash"], like=rows).withColumn(
                "row", row
            )
        )
        regrouped = lookup_join(
            colliding,
            _summarize_duplicate_groups(colliding, ["content"]),
            ["content"],
            "left",
        ).drop("content")
        marked = lookup_join(
            marked, collisions, ["hash"], "left_anti", like=rows
        ).unionByName(regrouped)

    alone = col("copies").isNull()
    return marked.select(
        "doc_id",
        when(alone, col("doc_id")).otherwise(col("first.doc_id")).alias("keep_id"),
        coalesce("copies", lit(1)).alias("group_size"),
        (alone | (col("row") == col("first.row"))).alias("kept"),
        *(col("carried")[name].alias(name) for name in carry or {}),
    )


def drop_exact_duplicates(
    docs: DataFrame, keep: KeepStrategy = "smallest"
) -> DataFrame:
    """The rows that stay, with all their columns whatever their names. No rows give no rows.

    Rows whose hash occurs once are passed through. The others are grouped by hash and bytes, and each task drops
    its copies before the shuffle. The text travels once, as that key.
    """
    blank = when(col("text").isNotNull(), lit(""))
    hashed = _hash_content(
        docs, _rank(keep), struct("*").withField("text", blank).alias("doc")
    )
    suspects, unique = split_by_bloom_filter(
        hashed, _find_duplicate_hashes(hashed), ["hash"]
    )
    kept = unique.unionByName(
        keep_first_per_key(
            suspects, ["hash", "content"], ["rank", col("doc").cast("string")]
        )
    )
    text = when(col("doc.text").isNotNull(), col("content").cast("string"))
    return kept.select(col("doc").withField("text", text).alias("doc")).select("doc.*")
