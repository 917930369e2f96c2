"""Count the timestamps shared by two types of sender that have no key linking them.

Both inputs have two non-null columns, a sender and `instant`; duplicate rows count once. Senders are paired by
joining on the timestamp. A timestamp reported by many senders on both sides, such as the default time after a clock
reset, would produce their Cartesian product. These hot timestamps use a salted join or, when it is cheaper, are
excluded from the join and looked up for the candidate pairs found without them. The counts are exact either way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
    zeroifnull,
)

from stridelake.operators.joins import HOT_KEY_ROWS, join_readings, lookup_join
from stridelake.operators.rows import count_row_occurrences, union_all
from stridelake.operators.stretches import PARTITION_BUCKET, copartition_by_time
from stridelake.sources.scratch import materialize

# A timestamp is hot if it has more rows than this on both sides, or is a hot key on either. Affects performance only.
HOT_TIMESTAMP_THRESHOLD = 16


def _sender_column(df: DataFrame) -> str:
    return df.columns[0]


def _salted_pair_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join on the timestamp with a two-dimensional salt, spreading each timestamp's pairs across many tasks."""
    grid_size = int(left.sparkSession.sparkContext.defaultParallelism**0.5) + 1
    all_salts = explode(sequence(lit(0), lit(grid_size - 1)))
    salted_left = left.withColumn(
        "_row", pmod(F.hash(_sender_column(left)), lit(grid_size))
    ).withColumn("_column", all_salts)
    salted_right = right.withColumn(
        "_column", pmod(F.hash(_sender_column(right)), lit(grid_size))
    ).withColumn("_row", all_salts)
    return join_readings(
        salted_left, salted_right, ["instant", "_row", "_column"]
    ).select(_sender_column(left), _sender_column(right))


def _find_hot_timestamps(left: DataFrame, right: DataFrame, crowd: int) -> DataFrame:
    return (
        count_row_occurrences(
            "instant", left=left.select("instant"), right=right.select("instant")
        )
        .filter(
            (least("left", "right") > crowd)
            | (greatest("left", "right") >= HOT_KEY_ROWS)
        )
        .select("instant", (col("left") + col("right")).alias("rows"))
    )


def _join_cold_timestamps(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return one row per sender pair and shared timestamp, using a single shuffle.

    No timestamp has many rows on both sides, so deduplication runs after the join, on the matched rows only.
    """
    joined = join_readings(
        *copartition_by_time([left, right], "instant"), ["instant", PARTITION_BUCKET]
    )
    return joined.distinct().select(_sender_column(left), _sender_column(right))


def _count_shared_timestamps(*pairs: DataFrame) -> DataFrame:
    return union_all(pairs).groupBy(*pairs[0].columns).agg(F.count("*").alias("shared"))


def _split_by_skew(
    left: DataFrame, right: DataFrame, crowd: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the pairs from `_join_cold_timestamps`, and each side's distinct rows at hot timestamps, if any."""
    hot_timestamps = materialize(_find_hot_timestamps(left, right, crowd))
    if hot_timestamps.isEmpty():
        return _join_cold_timestamps(left, right), []
    cold_pairs = _join_cold_timestamps(
        *(
            lookup_join(df, hot_timestamps, ["instant"], "left_anti")
            for df in (left, right)
        )
    )
    return cold_pairs, [
        materialize(lookup_join(df, hot_timestamps, ["instant"]).distinct())
        for df in (left, right)
    ]


def _select_lookup_timestamps(hot_df: DataFrame, top_n: int) -> DataFrame:
    """From each sender's `top_n` hottest timestamps, select those that are cheaper to look up than to join.

    A lookup costs one row per candidate partner found through the sender's other timestamps.
    """
    sender = _sender_column(hot_df)
    sender_window = Window.partitionBy(sender)
    hottest = hot_df.withColumn(
        "_place", row_number().over(sender_window.orderBy(desc("rows"), "instant"))
    )
    hottest = hottest.filter(col("_place") <= top_n).withColumn(
        "_top", F.sum("rows").over(sender_window)
    )
    totals = hot_df.groupBy(sender).agg(F.sum("rows").alias("_all"))
    is_lookup_cheaper = col("rows") > top_n * (col("_all") - col("_top"))
    return materialize(
        hottest.join(totals, sender).filter(is_lookup_cheaper).select(sender, "instant")
    )


def frequent_partners(
    left: DataFrame,
    right: DataFrame,
    at_least: int,
    crowd: int = HOT_TIMESTAMP_THRESHOLD,
) -> DataFrame:
    """Return the left-right sender pairs that share `at_least` or more timestamps, with the count as `shared`.

    A qualifying pair must share a timestamp outside its senders' `at_least - 1` hottest ones, so those can be
    excluded from the join (prefix filtering, as in set-similarity joins). If timestamps are about equally hot,
    none are excluded and the cost is that of a plain join.
    """
    pair_columns = [_sender_column(left), _sender_column(right)]
    cold_pairs, hot_dfs = _split_by_skew(left, right, crowd)
    if not hot_dfs:
        return _count_shared_timestamps(cold_pairs).filter(col("shared") >= at_least)
    lookup_dfs = [_select_lookup_timestamps(df, at_least - 1) for df in hot_dfs]
    join_dfs = [
        df.join(lookup_df, lookup_df.columns, "left_anti")
        for df, lookup_df in zip(hot_dfs, lookup_dfs)
    ]
    candidates = materialize(
        _count_shared_timestamps(cold_pairs, _salted_pair_join(*join_dfs))
    )

    def look_up_matches(lookup_df: DataFrame, other_df: DataFrame) -> DataFrame:
        probes = lookup_join(
            candidates.select(*pair_columns), lookup_df, [_sender_column(lookup_df)]
        )
        confirmed = join_readings(
            probes, other_df, ["instant", _sender_column(other_df)], "left_semi"
        )
        return confirmed.select(*pair_columns, lit(1).alias("shared"))

    partial_counts = union_all(
        [
            candidates,
            look_up_matches(lookup_dfs[0], hot_dfs[1]),
            look_up_matches(lookup_dfs[1], join_dfs[0]),
        ]
    )
    return (
        partial_counts.groupBy(*pair_columns)
        .agg(F.sum("shared").alias("shared"))
        .filter(col("shared") >= at_least)
    )


def best_partners(
    left: DataFrame, right: DataFrame, count: int, crowd: int = HOT_TIMESTAMP_THRESHOLD
) -> DataFrame:
    """Return each left sender's top `count` right senders by shared timestamps, breaking ties by smallest sender.

    The result has both senders, `shared` and the 1-based rank `place`. Right senders with the same hot timestamps form
    an equivalence class. Only its smallest member is joined on them, and that count applies to the whole class.
    """
    sender = _sender_column(left)
    partner = _sender_column(right)

    def select_top_n(df: DataFrame, key: str, *order_by: Column | str) -> DataFrame:
        rank = row_number().over(Window.partitionBy(key).orderBy(*order_by))
        return df.withColumn("place", rank).filter(col("place") <= count)

    cold_pairs, hot_dfs = _split_by_skew(left, right, crowd)
    if not hot_dfs:
        return select_top_n(
            _count_shared_timestamps(cold_pairs), sender, desc("shared"), partner
        )
    digests = [
        F.sum(xxhash64("instant", lit(seed)).cast("decimal(38,0)")) for seed in range(2)
    ]
    signatures = materialize(
        hot_dfs[1]
        .groupBy(partner)
        .agg(concat_ws(":", F.count("*"), *digests).alias("_instants"))
    )
    class_ids = signatures.groupBy("_instants").agg(F.min(partner).alias("_class"))
    members = materialize(
        lookup_join(signatures, class_ids, ["_instants"]).drop("_instants")
    )
    representatives = lookup_join(
        hot_dfs[1],
        members.filter(col(partner) == col("_class")),
        [partner],
        "left_semi",
    )
    class_counts = materialize(
        _count_shared_timestamps(_salted_pair_join(hot_dfs[0], representatives)).toDF(
            sender, "_class", "_crowded"
        )
    )

    cold_candidates = _count_shared_timestamps(cold_pairs)
    cold_candidates = lookup_join(
        cold_candidates, members, [partner], "left", like=right
    ).join(class_counts, [sender, "_class"], "left")
    top_classes = select_top_n(class_counts, sender, desc("_crowded"), "_class").drop(
        "place"
    )
    hot_candidates = lookup_join(
        top_classes,
        select_top_n(members, "_class", partner).drop("place"),
        ["_class"],
        like=class_counts,
    )
    total = F.max(zeroifnull("shared") + zeroifnull("_crowded")).alias("shared")
    return select_top_n(
        union_all([cold_candidates, hot_candidates])
        .groupBy(sender, partner)
        .agg(total),
        sender,
        desc("shared"),
        partner,
    )
