"""Table-level checks: row counts, column profiles and stored schemas."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, length, lit, when, zeroifnull
from pyspark.sql.types import StructField

from stridelake.functions.sensors import is_finite
from stridelake.operators.rows import (
    explode_records,
    count_row_occurrences,
    present,
    union_all,
)
from stridelake.schemas import (
    READING_TIMES,
    STRING,
    ZONE_SCHEMAS,
    find_owner_column,
    require_schema,
)
from stridelake.session import run_concurrently
from stridelake.sources.lake import Lake

# Landing columns required by the consent filter and the joins. A renamed source field leaves its column null.
REQUIRED_COLUMNS = {
    "customer_landing": ["email", "serialnumber", "sharewithresearchasofdate"],
    "accelerometer_landing": ["user_", "timestamp_"],
    "step_trainer_landing": ["serialnumber", "sensorreadingtime"],
}


def _null_count(column: str) -> Column:
    return F.count("*") - F.count(column)


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's zone, row count, distinct row count (ignoring `landedat`) and distinct key count."""

    def count_rows(name: str, df: DataFrame) -> DataFrame:
        time_columns = [
            column for column in df.columns if column in READING_TIMES.values()
        ]
        reading_keys = (
            [time_columns[0], find_owner_column(df.schema)] if time_columns else []
        )
        occurrences = count_row_occurrences(*reading_keys, count=df.drop("landedat"))
        return occurrences.select(
            lit(name).alias("table_name"),
            lit(name.rpartition("_")[2]).alias("zone_name"),
            zeroifnull(F.sum("count")).alias("row_count"),
            F.count("*").alias("distinct_rows"),
            count_distinct(find_owner_column(df.schema)).alias("distinct_keys"),
        )

    return union_all(count_rows(name, df) for name, df in tables.items())


def _profile_column(table: str, df: DataFrame, field: StructField) -> DataFrame:
    value, count = col("value"), col("count")
    numeric_value = (length(value) if field.dataType == STRING else value).cast(
        "double"
    )
    finite_value = when(is_finite(numeric_value), numeric_value)
    frequencies = df.groupBy(col(field.name).alias("value")).count()
    return frequencies.select(
        lit(table).alias("table_name"),
        lit(field.name).alias("column_name"),
        zeroifnull(F.sum(count)).alias("row_count"),
        zeroifnull(F.sum(when(value.isNull(), count))).alias("null_count"),
        F.count(value).alias("distinct_count"),
        F.min(finite_value).alias("min_value"),
        F.max(finite_value).alias("max_value"),
    )


def column_profiles(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile all columns but `landedat`: null count, exact distinct count, min/max finite value or string length.

    Each column is scanned once, separately, and all its statistics are derived from its value counts.
    """
    return union_all(
        _profile_column(name, df, field)
        for name, df in tables.items()
        for field in df.drop("landedat").schema
    )


def profile_required_columns(
    lake: Lake, tables: Iterable[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Return row and non-null counts for `REQUIRED_COLUMNS`. `lost` flags an all-null column in a non-empty table."""

    def build_column_stats(table: str, column: str) -> dict[str, object]:
        row_count = F.count("*")
        value_count = F.count(column)
        identifiers = {"table_name": table, "column_name": column}
        return identifiers | {
            "row_count": row_count,
            "value_count": value_count,
            "lost": (row_count > 0) & (value_count == 0),
        }

    return union_all(
        lake.table(table).select(
            explode_records(
                build_column_stats(table, column) for column in REQUIRED_COLUMNS[table]
            )
        )
        for table in tables
    )


def find_all_null_required_columns(
    lake: Lake, tables: Iterable[str] = REQUIRED_COLUMNS
) -> list[str]:
    """List all-null required columns as `table.column`. A scan stops at the first row with all of them populated."""

    def find_in_table(table: str) -> list[str]:
        if not lake.table(table).filter(present(*REQUIRED_COLUMNS[table])).isEmpty():
            return []
        return [
            f"{table}.{row.column_name}"
            for row in profile_required_columns(lake, [table]).collect()
            if row.lost
        ]

    return list(
        chain.from_iterable(run_concurrently(lake.spark, find_in_table, tables))
    )


def check_zone_schemas(lake: Lake) -> DataFrame:
    """Validate the zone tables' stored schemas and return each column with its null count and an `all_null` flag.

    Raises `SchemaMismatch`, naming the table and column, if a column is missing, unexpected or of the wrong type.
    """

    def check_table(name: str) -> DataFrame:
        table = lake.open(name)
        stored_schema = table.stored_schema()
        require_schema(name, stored_schema, ZONE_SCHEMAS[name])
        column_stats = explode_records(
            {
                "table_name": name,
                "column_name": field.name,
                "ordinal": ordinal,
                "data_type": field.dataType.simpleString(),
                "null_count": _null_count(field.name),
                "all_null": (F.count("*") > 0) & (F.count(field.name) == 0),
            }
            for ordinal, field in enumerate(stored_schema, start=1)
        )
        return table.read().select(column_stats)

    return union_all(run_concurrently(lake.spark, check_table, ZONE_SCHEMAS))
