"""Helpers to start file-source streaming jobs and replay stored tables through them."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from stridelake.maintenance.compaction import compact
from stridelake.operators.rows import union_all
from stridelake.session import run_concurrently
from stridelake.sources import files
from stridelake.sources.lake import Lake
from stridelake.sources.tables import StoredTable, batch_load

# Number of micro-batches between maintenance runs, which purge and compact a stream's tables and vacuum old versions.
UPKEEP_BATCHES = 50


def read_deliveries(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files recursively from `folder`, reading each file once, oldest first."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    return (
        reader
        if files_per_batch is None
        else reader.option("maxFilesPerTrigger", files_per_batch)
    ).parquet(folder)


def start_foreach_batch(
    stream_df: DataFrame,
    batch_fn: Callable[[DataFrame, str], None],
    tables: Sequence[StoredTable],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls `batch_fn` with each micro-batch and its load name.

    `every` is the trigger interval. If it is None, the query processes all available files and stops.

    `tables` are the tables that `batch_fn` writes to; the checkpoint is stored under the first. After a restart, the
    unfinished batch is retried with the same load name, which makes the writes idempotent. Spark's built-in file sink
    offers the same guarantee, but its rows cannot be deleted, updated or compacted afterwards.
    """
    primary_table = tables[0]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_fn(batch_df, batch_load(primary_table.name, batch_id))
        if (batch_id + 1) % UPKEEP_BATCHES == 0:
            for table in tables:
                compact(table)
                table.vacuum(keep_versions=UPKEEP_BATCHES)

    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", files.join(primary_table.path, "_checkpoint"))
        .trigger(
            **({"availableNow": True} if every is None else {"processingTime": every})
        )
        .start()
    )


def replay_landing_tables(
    lake: Lake,
    tables: Sequence[DataFrame],
    start: Callable[..., StreamingQuery],
    deliveries: int = 3,
) -> None:
    """Replay stored landing tables together through a streaming job, in `landedat` order.

    The arrival time range is split into `deliveries` intervals. After each delivery is moved into the tables' inbox
    directories, `start` is called with one stream per table; the job resumes from its checkpoint, catches up and stops.
    """
    spark = lake.spark
    arrivals_df = union_all(table.select("landedat") for table in tables)
    min_arrival, max_arrival = arrivals_df.agg(
        F.min("landedat"), F.max("landedat")
    ).first()
    if min_arrival is None:
        return
    boundaries = [
        min_arrival + (max_arrival - min_arrival) * index // deliveries
        for index in range(1, deliveries)
    ]
    delivery_index = sum(
        ((col("landedat") > boundary).cast("int") for boundary in boundaries), lit(0)
    )

    def stage_table(table: DataFrame) -> str:
        feed_dir = files.new_folder_path(lake.path("_replay"), "feed")
        # A single partitioned write would make every task sort all its rows. Separate writes avoid buffering them.
        for (index,) in (
            table.select(delivery_index.alias("number")).dropna().distinct().collect()
        ):
            table.filter(delivery_index == index).write.parquet(
                files.join(feed_dir, "waiting", f"delivery={index}")
            )
        files.make_folder(spark, files.join(feed_dir, "inbox"))
        return feed_dir

    feed_dirs = run_concurrently(spark, stage_table, tables)
    for delivery_name in (f"delivery={index}" for index in range(deliveries)):
        pending_dirs = [
            feed_dir
            for feed_dir in feed_dirs
            if delivery_name
            in files.list_subfolders(spark, files.join(feed_dir, "waiting"))
        ]
        for feed_dir in pending_dirs:
            files.move(
                spark,
                files.join(feed_dir, "waiting", delivery_name),
                files.join(feed_dir, "inbox", delivery_name),
            )
        if pending_dirs:
            inbox_dirs = (files.join(feed_dir, "inbox") for feed_dir in feed_dirs)
            streams = (
                read_deliveries(spark, inbox_dir, table.schema)
                for inbox_dir, table in zip(inbox_dirs, tables)
            )
            start(*streams).awaitTermination()
