"""Data quality reports for the two sensor feeds: duplicates, late arrivals, value distributions and drop reasons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    explode,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    map_from_arrays,
    spark_partition_id,
    when,
    xxhash64,
)

from stridelake.functions.instants import elapsed_millis, utc_day
from stridelake.functions.sensors import AXES, is_finite
from stridelake.operators.joins import join_readings, lookup_join
from stridelake.operators.ordered import BlockedWindow
from stridelake.operators.percentiles import exact_percentiles
from stridelake.operators.rows import present, union_all
from stridelake.operators.sieve import split_by_bloom_filter
from stridelake.operators.stretches import copartition_by_time, estimate_partition_count
from stridelake.plans.zones import (
    MATCH_KEYS,
    BUCKETED_MATCH_KEYS,
    has_research_consent,
    curated_serials,
    holder_counts,
    add_match_keys,
)
from stridelake.schemas import MOTION_FEED, TRAINER_FEED, Feed
from stridelake.sources.scratch import materialize

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

_SKETCH_MERGE_BUCKETS = 512


def _normalize_feeds(motion: DataFrame, trainer: DataFrame) -> list[DataFrame]:
    """Give both feeds `feed`, `key_value` and `reading_time` columns, dropping rows with a null key or timestamp."""

    def normalize(
        df: DataFrame, feed: Feed, key_column: str, time_column: str
    ) -> DataFrame:
        renamed = df.filter(present(key_column, time_column)).withColumnsRenamed(
            {key_column: "key_value", time_column: "reading_time"}
        )
        return renamed.withColumn("feed", lit(feed.name))

    return [
        normalize(motion, MOTION_FEED, "user_", "timestamp_"),
        normalize(trainer, TRAINER_FEED, "serialnumber", "sensorreadingtime"),
    ]


def repeated_readings(motion: DataFrame, trainer: DataFrame) -> DataFrame:
    """Find duplicate readings by feed, key and timestamp. `distinct_values` > 1 indicates conflicting values.

    Duplicates are rare, so candidates are found by counting key hashes and their rows are selected with a Bloom
    filter. Only those rows are shuffled and compared in full, which also eliminates false positives.
    """
    reading_keys = ["feed", "key_value", "reading_time"]
    feeds = [
        df.withColumn("_hash", xxhash64(*reading_keys))
        for df in _normalize_feeds(motion, trainer)
    ]
    hashes = union_all(df.select("_hash") for df in feeds).repartition(
        estimate_partition_count(*feeds), "_hash"
    )
    duplicate_hashes = materialize(
        hashes.groupBy("_hash").count().filter(col("count") > 1).select("_hash")
    )

    def aggregate_candidates(readings: DataFrame) -> DataFrame:
        candidates, _ = split_by_bloom_filter(readings, duplicate_hashes, ["_hash"])
        return (
            candidates.groupBy(*readings.drop("landedat", "_hash").columns)
            .agg(
                count("*").alias("rows"),
                F.min("landedat").alias("first"),
                F.max("landedat").alias("last"),
            )
            .groupBy(*reading_keys)
            .agg(
                F.sum("rows").alias("row_count"),
                count("*").alias("distinct_values"),
                F.min("first").alias("first_landedat"),
                F.max("last").alias("last_landedat"),
            )
        )

    return union_all(map(aggregate_candidates, feeds)).filter(col("row_count") > 1)


def _find_out_of_order_readings(readings: DataFrame) -> DataFrame:
    """Return readings that landed strictly after a newer reading with the same key."""
    batch_keys = ["feed", "key_value", "landedat"]
    time_bounds = [
        F.min("reading_time").alias("oldest"),
        F.max("reading_time").alias("newest"),
    ]
    batches = materialize(readings.groupBy(*batch_keys).agg(*time_bounds))
    arrival_window = BlockedWindow.in_time(["feed", "key_value"], "landedat")
    with_prior_max = arrival_window.max_before(batches, col("newest"), "seen")
    late_batches = materialize(
        with_prior_max.filter(col("oldest") < col("seen")).select(*batch_keys, "seen")
    )
    return lookup_join(readings, late_batches, batch_keys).filter(
        col("reading_time") < col("seen")
    )


def lateness(motion: DataFrame, trainer: DataFrame) -> DataFrame:
    """Compute the exact p50, p99 and maximum delay and the out-of-order row count per feed and arrival day."""
    group_keys = ["feed", "landed_day"]
    delay = elapsed_millis(col("landedat"), col("reading_time")).alias("delay")
    readings = union_all(_normalize_feeds(motion, trainer)).select(
        "feed",
        "key_value",
        "reading_time",
        "landedat",
        utc_day("landedat").alias("landed_day"),
        delay,
    )
    percentiles = {"p50_delay_ms": 50, "p99_delay_ms": 99, "max_delay_ms": 100}
    out_of_order_counts = (
        _find_out_of_order_readings(readings)
        .groupBy(*group_keys)
        .agg(count("*").alias("out_of_order_count"))
    )
    return (
        exact_percentiles(readings, group_keys, "delay", percentiles)
        .withColumnRenamed("row_count", "reading_count")
        .join(out_of_order_counts, group_keys, "left")
        .fillna({"out_of_order_count": 0})
    )


def estimate_sensor_quantiles(
    motion: DataFrame,
    trainer: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    sketch_size: int = 16_384,
) -> DataFrame:
    """Estimate percentiles of each sensor column's finite values using KLL sketches of `sketch_size` items per level.

    Each estimate is an observed value. At the default size, the normalized rank error is below 0.0002 with 99%
    confidence and practically never reaches five times that. Each scan task builds its own sketches, which are
    merged in two stages so that no single task receives the sketches of all files.
    """
    sensor_columns = [(motion, AXES), (trainer, ["distancefromobject"])]
    values = union_all(
        df.select(*(col(name).cast("double") for name in names)).unpivot(
            [], list(names), "column_name", "value"
        )
        for df, names in sensor_columns
    )
    estimates = kll_sketch_get_quantile_double(
        "sketch", lit([percentile / 100 for percentile in percentiles])
    )
    exploded_estimates = explode(
        map_from_arrays(lit(list(percentiles)), estimates)
    ).alias("percent_point", "estimate")
    return (
        values.filter(is_finite("value"))
        .withColumn("lane", spark_partition_id() % _SKETCH_MERGE_BUCKETS)
        .groupBy("column_name", "lane")
        .agg(
            count("*").alias("value_count"),
            kll_sketch_agg_double("value", sketch_size).alias("sketch"),
        )
        .groupBy("column_name")
        .agg(
            F.sum("value_count").alias("value_count"),
            kll_merge_agg_double("sketch", sketch_size).alias("sketch"),
        )
        .select("column_name", exploded_estimates, "value_count")
        .select("column_name", "percent_point", "value_count", "estimate")
    )


def drop_reasons(
    customers: DataFrame, motion: DataFrame, trainer: DataFrame
) -> DataFrame:
    """Count trainer rows and distinct serials by arrival day and the first match condition they fail, if any."""
    curated = curated_serials(customers, motion)
    motion_keys = add_match_keys(motion.select("user_", "timestamp_"), curated).select(
        *MATCH_KEYS
    )
    trainer_keys = trainer.select(*MATCH_KEYS, utc_day("landedat").alias("landed_day"))
    motion_keys, trainer_keys = copartition_by_time(
        [motion_keys, trainer_keys], *MATCH_KEYS
    )
    trainer_counts = trainer_keys.groupBy(*BUCKETED_MATCH_KEYS, "landed_day").count()
    counts_by_serial = (
        join_readings(
            trainer_counts,
            motion_keys.distinct().withColumn("has_motion", lit(True)),
            BUCKETED_MATCH_KEYS,
            "left",
        )
        .groupBy(
            "serialnumber",
            "landed_day",
            present("sensorreadingtime").alias("has_time"),
            "has_motion",
        )
        .agg(F.sum("count").alias("count"))
    )
    consent_by_serial = customers.groupBy("serialnumber").agg(
        bool_or(has_research_consent()).alias("has_consent")
    )
    reason = (
        when(~present("serialnumber"), "no_serial")
        .when(~present("has_consent"), "unknown_serial")
        .when(~col("has_consent"), "no_consent")
        .when(~present("holders"), "not_curated")
        .when(~col("has_time"), "no_time")
        .when(~present("has_motion"), "no_motion")
        .otherwise("matched")
    )
    return (
        counts_by_serial.join(consent_by_serial, "serialnumber", "left")
        .join(holder_counts(curated), "serialnumber", "left")
        .groupBy("landed_day", reason.alias("reason"))
        .agg(
            F.sum("count").alias("reading_count"),
            count_distinct("serialnumber").alias("serial_count"),
        )
    )
