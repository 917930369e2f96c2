"""Register catalog tables from their Parquet folders alone, as an external crawler would."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from stridelake.operators.rows import union_all
from stridelake.session import run_concurrently
from stridelake.sources import catalog


def crawl_folders(
    spark: SparkSession, database: str, folders: Mapping[str, str]
) -> DataFrame:
    """Register each folder under its name as an external table, inferring its schema and partition columns.

    Returns each table's `column_names`, `column_types` and `row_count`. No data is copied or changed.
    """

    def crawl_table(name: str) -> DataFrame:
        df = spark.read.parquet(folders[name], mergeSchema=True)
        sample_file = df.inputFiles()[0]
        partition_cols = [
            column for column in df.columns if f"/{column}=" in sample_file
        ]
        catalog.register_table(
            spark, database, name, folders[name], df.schema, partition_cols
        )
        table = catalog.read_table(spark, database, name)
        return table.select(
            lit(name).alias("table_name"),
            lit(",".join(table.columns)).alias("column_names"),
            lit(",".join(dtype for _, dtype in table.dtypes)).alias("column_types"),
            count("*").alias("row_count"),
        )

    return union_all(run_concurrently(spark, crawl_table, folders))
