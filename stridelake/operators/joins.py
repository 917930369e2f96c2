"""Skew-tolerant joins between a large fact table, where a few hot keys may hold most rows, and a lookup table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    desc,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from stridelake.operators.rows import present
from stridelake.operators.sieve import split_by_bloom_filter

SALT = "_salt"

# Only the most frequent keys are salted, and only if they have at least this many rows. Any other key is small or
# holds under a thousandth of the table, and is joined normally. These limits affect performance only.
HOT_KEY_ROWS = 10_000
HOT_KEY_COUNT = 1_000

# Width of the time buckets in which a sender's readings are shuffled together. Affects performance only.
TIME_BUCKET_MS = 8192

_HOT_KEY_CACHE_SIZE = 256
_hot_key_cache: dict[tuple[int, int], list[int]] = {}


def _estimated_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for `df` is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimated_bytes(df) <= threshold


def find_hot_key_hashes(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the hashes of the hot keys, using one pre-aggregated pass over the key columns.

    Results are cached by query plan and estimated size. A stale entry affects partition balance, not correctness.
    """
    counts = (
        df.groupBy(xxhash64(*keys).alias("key_hash"))
        .count()
        .filter(col("count") >= HOT_KEY_ROWS)
    )
    cache_key = (
        counts._jdf.queryExecution().optimizedPlan().semanticHash(),
        _estimated_bytes(counts),
    )
    hashes = _hot_key_cache.get(cache_key)
    if hashes is None:
        hashes = [
            row.key_hash for row in counts.orderBy(desc("count")).take(HOT_KEY_COUNT)
        ]
        if len(_hot_key_cache) >= _HOT_KEY_CACHE_SIZE:
            _hot_key_cache.clear()
        _hot_key_cache[cache_key] = hashes
    return hashes


def is_hot_key(df: DataFrame, key: str) -> Column:
    """Return a predicate that is true when column `key` holds one of the hot keys of `df`."""
    return xxhash64(key).isin(find_hot_key_hashes(df, [key]))


def salt_hot_keys(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    like: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt the hot keys of `facts` and replicate their `lookup` rows for every salt value.

    Returns both sides and the join keys. A row's salt is derived from its input partition ID, which is stable
    across task retries and, unlike a row hash, also spreads out identical rows.
    """
    hashes = find_hot_key_hashes(facts if like is None else like, keys)
    if not hashes:
        return facts, lookup, list(keys)
    spark = facts.sparkSession
    num_salts = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    typed_keys = ", ".join(
        f"CAST(`{key}` AS {facts.schema[key].dataType.simpleString()})" for key in keys
    )
    is_hot = expr(
        f"xxhash64({typed_keys}) IN ({', '.join(f'{value}L' for value in hashes)})"
    )
    return (
        facts.withColumn(
            SALT, when(is_hot, spark_partition_id() % num_salts).otherwise(0)
        ),
        lookup.withColumn(
            SALT, explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
        ),
        [*keys, SALT],
    )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner, left, left_semi or left_anti equi-join without sending a hot key of `facts` to one task.

    If `lookup` is within the broadcast threshold, Spark broadcasts it and does not shuffle `facts`.
    Otherwise, hot keys are detected and salted. Pass `like` to detect them in a DataFrame that is
    cheaper to compute than `facts`. The columns of `facts` come first in the result.
    """
    lookup_columns = (
        [name for name in lookup.columns if name not in keys]
        if how in ("inner", "left")
        else []
    )
    columns = facts.columns + lookup_columns
    join_keys = list(keys)
    if not fits_broadcast(lookup):
        if how in ("inner", "left_semi"):
            facts = facts.filter(present(*keys))
        facts, lookup, join_keys = salt_hot_keys(facts, lookup, keys, like)
    return facts.join(lookup, join_keys, how).select(*columns)


def _inline_bloom_split(
    facts: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Apply `split_by_bloom_filter` within the query plan, without materializing the filter."""
    return split_by_bloom_filter(
        facts,
        keys_df.select(col(key).cast(facts.schema[key].dataType)),
        [key],
        store=lambda filter_df: filter_df,
    )


def join_customers(
    facts: DataFrame,
    customers: DataFrame,
    key: str,
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner or left_semi `lookup_join` of readings with a table that scales only with customer count.

    Above the broadcast threshold, a Bloom filter drops definite non-matches before the shuffle. A shuffle hash join
    builds on the customer side, so the readings stream through without being sorted or spilled.
    """
    if fits_broadcast(customers):
        return lookup_join(facts, customers, [key], how)
    candidates, _ = _inline_bloom_split(facts, customers, key)
    return lookup_join(
        candidates,
        customers.hint("shuffle_hash"),
        [key],
        how,
        facts if like is None else like,
    )


def semi_join_readings(facts: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the readings whose `key` is in `keys_df`, shuffling very few of them however large `keys_df` is.

    A Bloom filter is built from the distinct reading keys that are missing from `keys_df`. Readings that miss the
    filter are definite matches and skip the shuffle; only the rest go through the join. `facts` is read
    several times, so it must be deterministic, as a stored table is.
    """
    if fits_broadcast(keys_df):
        return lookup_join(facts, keys_df, [key], "left_semi")
    facts = facts.filter(present(key))
    maybe_unmatched, matched = _inline_bloom_split(
        facts, facts.select(key).distinct().join(keys_df, key, "left_anti"), key
    )
    return matched.unionByName(
        join_customers(maybe_unmatched, keys_df, key, "left_semi", like=facts)
    )


def _filter_by_keys(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Perform a left_semi or left_anti join. Above the broadcast threshold, definite non-matches skip the shuffle."""
    key_struct = struct(*keys_df.columns).alias("_key")
    df = df.select("*", key_struct)
    keys_df = keys_df.select(key_struct)
    if fits_broadcast(keys_df) or df.dtypes[-1] != keys_df.dtypes[-1]:
        return lookup_join(df, keys_df, ["_key"], how).drop("_key")
    candidates, unmatched = split_by_bloom_filter(
        df, keys_df, ["_key"], store=lambda filter_df: filter_df
    )
    joined = lookup_join(candidates, keys_df, ["_key"], how)
    return (unmatched.unionByName(joined) if how == "left_anti" else joined).drop(
        "_key"
    )


def semi_join_null_safe(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows that match a row of `keys_df` on all of its columns, treating nulls as equal."""
    return _filter_by_keys(df, keys_df, "left_semi")


def anti_join_null_safe(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows `semi_join_null_safe` excludes. Both inputs may be read twice, so they must be deterministic."""
    return _filter_by_keys(df, keys_df, "left_anti")


def join_readings(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join two tables that both scale with the readings, on keys that include a time column.

    The time key spreads a hot account or serial across all tasks. A single timestamp can still be hot, so callers
    must either pre-aggregate both sides, or neither, in which case the adaptive skew join splits it.
    Neither side is ever broadcast: readings compress so well that file size is a poor estimate of their real size.
    """
    return left.join(right.hint("merge"), list(keys), how)


def join_on_time_and_sender(
    left: DataFrame, right: DataFrame, time_col: str, sender_col: str
) -> DataFrame:
    """Join left and right readings that have the same `time_col` and `sender_col` values.

    Rows are shuffled by time buckets of a few seconds, and timestamps are compared within each bucket. This keeps a
    sender's consecutive readings together, so their repeated emails and serials compress very well.
    """
    time_bucket = call_function("div", col(time_col), lit(TIME_BUCKET_MS))
    left, right = (df.withColumn("_cell", time_bucket) for df in (left, right))
    pairs = join_readings(
        left, right.withColumnRenamed(time_col, "_instant"), ["_cell", sender_col]
    )
    # Use `between` because Spark would turn an equality predicate into an additional shuffle key.
    return pairs.filter(col(time_col).between(col("_instant"), col("_instant"))).drop(
        "_cell", "_instant"
    )
