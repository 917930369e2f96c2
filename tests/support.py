"""Test helpers for building small tables and comparing results."""

import math
from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stridelake.operators import joins
from stridelake.session import session_settings
from stridelake.sources.landing import LANDING_SCHEMAS
from stridelake.sources.tables import StoredTable

SPARK_TYPE_OF = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
}


def _to_arrow_table(rows, schema):
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark, rows, schema):
    """Create a DataFrame from tuples or dicts. `schema` is a StructType, DDL string or landing table name."""
    if isinstance(schema, str):
        schema = LANDING_SCHEMAS.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write_tables(data_dir, **tables):
    """Write each landing table to `data_dir` as three Parquet files. Omitted tables are written empty."""
    for name, schema in LANDING_SCHEMAS.items():
        table_dir = Path(data_dir, f"{name}.parquet")
        table_dir.mkdir(parents=True)
        for part in range(3):
            pq.write_table(
                _to_arrow_table(tables.get(name, [])[part::3], schema),
                table_dir / f"{part}.parquet",
            )
    return str(data_dir)


def read_rows(data_dir, table_name):
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def customer(email, serial="S", consent=1, registered=10, landedat=0, **fields):
    base_fields = {
        "serialnumber": serial,
        "sharewithresearchasofdate": consent,
        "registrationdate": registered,
    }
    return {"email": email, "landedat": landedat, **base_fields, **fields}


def local_path(uri):
    return Path(uri.removeprefix("file:"))


def get_parquet_mtimes(uri):
    """Map each Parquet file under `uri` to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns for path in local_path(uri).rglob("*.parquet")
    }


def read_data_files_as_text(uri):
    return " ".join(
        str(pq.ParquetFile(path).read().to_pylist()) for path in get_parquet_mtimes(uri)
    )


def count_rows_in_files(paths):
    return sum(pq.read_metadata(path).num_rows for path in paths)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def stop_at_commit(table_name, after=False, surfaces_as=InterruptedError):
    """Inject a failure just before or after a table's new files are committed, and expect the block to raise."""
    original_commit = StoredTable._commit

    def failing_commit(table, *args):
        if after or table.name != table_name:
            original_commit(table, *args)
        if table.name == table_name:
            raise InterruptedError("stopped by the test")

    with mock.patch.object(StoredTable, "_commit", failing_commit), pytest.raises(
        surfaces_as, match="stopped by the test"
    ):
        yield


@contextmanager
def as_if_huge(spark):
    """Force large-table code paths by disabling automatic broadcast joins and lowering the hot key threshold."""
    no_broadcasts = session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    with no_broadcasts, mock.patch.object(joins, "HOT_KEY_ROWS", 3):
        yield


def match_greedily(edges):
    """Return a greedy bipartite matching of (left, right, weight) edges, chosen in descending weight order."""
    matched_nodes, matching = set(), []
    for left, right, weight in sorted(
        edges, key=lambda edge: (-edge[2], edge[0], edge[1])
    ):
        if not {("left", left), ("right", right)} & matched_nodes:
            matched_nodes |= {("left", left), ("right", right)}
            matching.append((left, right, weight))
    return matching


def run_sql(statement, data_dir):
    """Run `statement` in DuckDB over the tables in `data_dir`. Return (column name, Spark type) pairs and rows."""
    with duckdb.connect() as connection:
        for name in LANDING_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        result = connection.execute(statement)
        return [
            (name, SPARK_TYPE_OF[str(dtype)]) for name, dtype, *_ in result.description
        ], result.fetchall()


def _normalize_nan(row):
    return tuple(
        "NaN" if isinstance(value, float) and math.isnan(value) else value
        for value in row
    )


def _approximate_sort_key(row):
    return [
        f"{value + 0.0:.5e}" if isinstance(value, float) else repr(value)
        for value in row
    ]


def _is_close(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual, expected):
    """Assert that two DataFrames or lists contain the same multiset of rows, within floating-point tolerance."""
    actual, expected = (
        Counter(
            map(_normalize_nan, data.collect() if hasattr(data, "collect") else data)
        )
        for data in (actual, expected)
    )
    extra = sorted((actual - expected).elements(), key=_approximate_sort_key)
    missing = sorted((expected - actual).elements(), key=_approximate_sort_key)
    assert len(extra) == len(
        missing
    ), f"{len(extra)} extra: {extra[:5]}; {len(missing)} missing: {missing[:5]}"
    for actual_row, expected_row in zip(extra, missing):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"got {actual_row}, wanted {expected_row}"


def assert_matches_sql(result_df, statement, data_dir):
    expected_dtypes, expected_rows = run_sql(statement, data_dir)
    assert result_df.dtypes == expected_dtypes
    assert_same_rows(result_df, expected_rows)
