"""Helpers for external tables in the session catalog, which jobs use to locate each other's output."""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from stridelake.sources import files

_FILE_FILTER = "pathGlobFilter"


def quoted(*names: str) -> str:
    """Build a backtick-quoted, dot-separated SQL identifier."""
    return ".".join("`" + name.replace("`", "``") + "`" for name in names)


def literal(value: object) -> str:
    """Format `value` as an escaped SQL string literal, or NULL for None."""
    if value is None:
        return "NULL"
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def ensure_database(spark: SparkSession, database: str, location: str) -> None:
    """Create the database if it does not exist."""
    location_literal = literal(files.qualify_path(spark, location))
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION {location_literal}"
    )


def describe_table(
    spark: SparkSession, database: str, table: str
) -> dict[str, Any] | None:
    """Return the catalog metadata for a table or view, or None if it does not exist."""
    name = quoted(database, table)
    if not spark.catalog.tableExists(name):
        return None
    return json.loads(spark.sql(f"DESCRIBE EXTENDED {name} AS JSON").first()[0])


def _column_types(
    schema: StructType, last: Sequence[str] = ()
) -> list[tuple[str, str]]:
    names = [*(name for name in schema.names if name not in last), *last]
    return [(name.lower(), schema[name].dataType.simpleString()) for name in names]


def get_table_type(spark: SparkSession, database: str, table: str) -> str | None:
    """Return the table type (EXTERNAL, MANAGED or VIEW), or None if the table does not exist."""
    name = quoted(database, table)
    return (
        spark.catalog.getTable(name).tableType
        if spark.catalog.tableExists(name)
        else None
    )


def unregister_table(spark: SparkSession, database: str, table: str) -> None:
    """Drop a view or external table if it exists, without deleting its data files."""
    name = quoted(database, table)
    table_type = get_table_type(spark, database, table)
    if table_type == "MANAGED":
        raise ValueError(
            f"{name} is a managed table; taking its name would delete its files"
        )
    if table_type:
        spark.sql(f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {name}")


def create_table(
    spark: SparkSession,
    database: str,
    table: str,
    location: str,
    schema: StructType,
    partition_by: Sequence[str] = (),
    only: str | None = None,
) -> None:
    """Create an external Parquet table if it does not exist, without registering any partitions."""
    columns_ddl = ", ".join(
        f"{quoted(field.name)} {field.dataType.simpleString()}" for field in schema
    )
    options_clause = f"OPTIONS ({_FILE_FILTER} {literal(only)})" if only else ""
    partition_clause = (
        f"PARTITIONED BY ({', '.join(map(quoted, partition_by))})"
        if partition_by
        else ""
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quoted(database, table)} ({columns_ddl}) USING parquet {options_clause} "
        f"{partition_clause} LOCATION {literal(files.qualify_path(spark, location))}"
    )


def register_table(
    spark: SparkSession,
    database: str,
    table: str,
    location: str,
    schema: StructType,
    partition_by: Sequence[str] = (),
    only: str | None = None,
) -> None:
    """Register the Parquet files at `location` as `database.table`, including all partitions. For an unpartitioned
    table, `only` is an optional glob pattern that restricts which files are read.

    A compatible existing table is altered in place, so it stays available to readers. Otherwise it is replaced; a
    partitioned replacement is staged under a temporary name until its partitions have been recovered.
    """
    name = quoted(database, table)
    location = files.qualify_path(spark, location)
    metadata = describe_table(spark, database, table) or {}
    is_compatible = (
        (metadata.get("type"), metadata.get("provider")) == ("EXTERNAL", "parquet")
        and metadata.get("partition_columns", []) == list(partition_by)
        and (_FILE_FILTER in metadata.get("storage_properties", {})) == bool(only)
        and _column_types(spark.table(name).schema)
        == _column_types(schema, last=partition_by)
    )
    can_refresh = (
        is_compatible and metadata["location"].replace(":///", ":/") == location
    )
    if is_compatible and not (partition_by or only):
        spark.sql(f"ALTER TABLE {name} SET LOCATION {literal(location)}")
    elif can_refresh and only:
        spark.sql(
            f"ALTER TABLE {name} SET SERDEPROPERTIES ({_FILE_FILTER} = {literal(only)})"
        )
        spark.catalog.refreshTable(name)
    elif can_refresh:
        spark.catalog.recoverPartitions(name)
    elif partition_by:
        staging_table = f"{table}_{uuid.uuid4().hex[:12]}"
        create_table(spark, database, staging_table, location, schema, partition_by)
        spark.catalog.recoverPartitions(quoted(database, staging_table))
        unregister_table(spark, database, table)
        spark.sql(f"ALTER TABLE {quoted(database, staging_table)} RENAME TO {name}")
    else:
        if metadata:
            unregister_table(spark, database, table)
        create_table(spark, database, table, location, schema, only=only)


def register_view(spark: SparkSession, database: str, view: str, query: str) -> None:
    """Create or replace `database.view` with `query`. An existing view is updated atomically."""
    table_type = get_table_type(spark, database, view)
    if table_type not in (None, "VIEW"):
        unregister_table(spark, database, view)
    spark.sql(
        f"{'ALTER' if table_type == 'VIEW' else 'CREATE'} VIEW {quoted(database, view)} AS {query}"
    )


def set_properties(
    spark: SparkSession, database: str, table: str, properties: Mapping[str, object]
) -> None:
    """Set properties on a table or view. Values are stored as strings."""
    assignments = ", ".join(
        f"{literal(key)} = {literal(value)}" for key, value in properties.items()
    )
    object_type = (
        "VIEW" if get_table_type(spark, database, table) == "VIEW" else "TABLE"
    )
    spark.sql(
        f"ALTER {object_type} {quoted(database, table)} SET TBLPROPERTIES ({assignments})"
    )


def get_table_locations(spark: SparkSession, database: str) -> dict[str, str]:
    """Return the storage location of each table in the database, keyed by table name."""
    tables = spark.sql(f"SHOW TABLES IN {quoted(database)}").collect()
    entries = {
        row.tableName: describe_table(spark, database, row.tableName)
        for row in tables
        if not row.isTemporary
    }
    return {
        name: files.qualify_path(spark, entry["location"])
        for name, entry in entries.items()
        if "location" in entry
    }


def read_table(
    spark: SparkSession,
    database: str,
    table: str,
    schema: StructType | str | None = None,
    where: Column | str = "",
) -> DataFrame:
    """Read a table by its catalog name.

    `schema`, a StructType or its JSON form, selects the columns to return and overrides the catalog schema: if a
    column is missing from the catalog or has a different type, the files are read directly with `schema`. The
    `where` predicate is pushed down for partition pruning; an empty predicate selects all rows.
    """
    df = spark.table(quoted(database, table))
    if isinstance(schema, str):
        schema = StructType.fromJson(json.loads(schema))
    if schema is not None and not set(_column_types(schema)) <= set(
        _column_types(df.schema)
    ):
        metadata = describe_table(spark, database, table)
        if "location" not in metadata:
            raise ValueError(
                f"view {database}.{table} does not have the columns {schema.simpleString()}"
            )
        options = {
            key: value
            for key, value in metadata.get("storage_properties", {}).items()
            if key != "path"
        }
        df = spark.read.load(
            metadata["location"], metadata["provider"], schema, **options
        )
    if isinstance(where, Column) or where.strip():
        df = df.filter(where)
    return df if schema is None else df.select(*schema.names)
