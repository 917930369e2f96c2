"""Helpers for filtering, deduplicating, replicating and counting rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    count_if,
    explode,
    inline,
    least,
    lit,
    sequence,
    struct,
)
from pyspark.sql.types import StructType

from stridelake.operators.stretches import PARTITION_BUCKET, copartition_by_time


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).filter(lit(False)).select(*columns)


def present(*columns: str) -> Column:
    """Return a predicate that all `columns` are non-null, in a form that supports predicate pushdown."""
    return reduce(
        lambda left, right: left & right, (col(name).isNotNull() for name in columns)
    )


def keep_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row per key, sorted by `order_by`. Nulls sort first, and null keys form their own group.

    `order_by` must break every tie that affects the result. Spark keeps one row per key in each map task before
    the shuffle, so hot keys do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given in `count_col`, then drop that column."""
    repeats = explode(array_repeat(lit(True), col(count_col).cast("int")))
    return df.withColumn("_copy", repeats).drop("_copy", count_col)


def repeat_rows_distributed(
    df: DataFrame, count_col: str, batch_size: int
) -> DataFrame:
    """Like `repeat_rows`, but first distribute the work across partitions in batches of up to `batch_size` copies."""
    spark, total = df.sparkSession, col(count_col)
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    batches = df.filter(total > 0).withColumn(
        "_first", explode(sequence(lit(0), total - 1, lit(batch_size)))
    )
    repartitioned_df = batches.repartition(num_partitions, *batches.columns)
    sized_batches = repartitioned_df.withColumn(
        count_col, least(total - col("_first"), lit(batch_size))
    )
    return repeat_rows(sized_batches.drop("_first"), count_col)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def count_row_occurrences(*reading_keys: str, **dfs: DataFrame) -> DataFrame:
    """Return each distinct row with one occurrence count column per input DataFrame.

    For readings, pass the time column and optional sender keys as `reading_keys` to shuffle with `copartition_by_time`.
    """
    columns = next(iter(dfs.values())).columns
    tagged_df = union_all(
        df.withColumn("_frame", lit(index)) for index, df in enumerate(dfs.values())
    )
    counts = [
        count_if(col("_frame") == index).alias(name) for index, name in enumerate(dfs)
    ]
    if reading_keys:
        return (
            copartition_by_time([tagged_df], *reading_keys)[0]
            .groupBy(*columns, PARTITION_BUCKET)
            .agg(*counts)
            .drop(PARTITION_BUCKET)
        )
    return tagged_df.groupBy(*columns).agg(*counts)


def explode_records(records: Iterable[dict[str, object]]) -> Column:
    """Return a generator expression that unpivots a row into one row per record. Values are columns or literals."""
    structs = [
        struct(*(lit(value).alias(name) for name, value in record.items()))
        for record in records
    ]
    return inline(array(*structs))
