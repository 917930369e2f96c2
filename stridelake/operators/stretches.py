"""Partition readings by sender and time bucket.

Shuffling on the exact timestamp scatters consecutive readings across all partitions, so emails and serial numbers
compress poorly. Buckets of about 30 seconds roughly halve the shuffle size while still spreading out hot senders. The
partition count scales with the input size, which bounds the rows per partition. Any aggregation, window or join whose
keys include `PARTITION_BUCKET` needs no further shuffle, and so avoids building a hash table of a whole input file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, shiftright

PARTITION_BUCKET = "_stretch"

# Target on-disk bytes per task, roughly 500,000 readings. Neither constant affects results.
TASK_BYTES = 4 << 20
_TIME_BUCKET_BITS = 15

_UNKNOWN_SIZE = 1 << 60


def estimate_partition_count(*dfs: DataFrame) -> int:
    """Estimate a partition count from each input's largest table, or use the session setting if a size is unknown."""
    spark, total_bytes = dfs[0].sparkSession, 0
    for df in dfs:
        leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
        total_bytes += max(
            int(str(leaves.apply(index).stats().sizeInBytes()))
            for index in range(leaves.size())
        )
    num_partitions = (
        -(-total_bytes // TASK_BYTES)
        if total_bytes < _UNKNOWN_SIZE
        else int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return max(num_partitions, spark.sparkContext.defaultParallelism)


def copartition_by_time(
    dfs: Sequence[DataFrame], time_col: str, *keys: str
) -> list[DataFrame]:
    """Co-partition by time bucket and `keys`, adding the partition ID as `PARTITION_BUCKET`. Key types must match."""
    num_partitions = estimate_partition_count(*dfs)
    partition_id = pmod(
        F.hash(shiftright(col(time_col).cast("long"), _TIME_BUCKET_BITS), *keys),
        lit(num_partitions),
    )
    return [
        df.withColumn(PARTITION_BUCKET, coalesce(partition_id, lit(0))).repartitionById(
            num_partitions, PARTITION_BUCKET
        )
        for df in dfs
    ]
