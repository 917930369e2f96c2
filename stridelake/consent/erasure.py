"""Delete closed accounts' data from every stored table in a lake."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, bool_and, coalesce, col, count, explode, lit

from stridelake.consent.suppression import record_erased_keys, extract_candidate_keys
from stridelake.operators.joins import lookup_join
from stridelake.operators.rows import count_row_occurrences, present, union_all
from stridelake.schemas import BIGINT, STRING, find_owner_column, make_schema
from stridelake.session import run_concurrently
from stridelake.sources.lake import Lake
from stridelake.sources.scratch import materialized
from stridelake.sources.tables import StoredTable

LOG_SCHEMA = make_schema(
    request=STRING,
    table_name=STRING,
    rows_before=BIGINT,
    rows_deleted=BIGINT,
    rows_after=BIGINT,
)

# Fallbacks for tables without an owner column: a key holding either emails or serials, and raw input text columns.
_GENERIC_KEY_COLUMN = "key_value"
_RAW_TEXT_COLUMNS = ("rawline", "object_text")


@dataclass(frozen=True)
class ErasureResult:
    """Per-table row counts for an erasure, and the folders that must be purged to complete it.

    `folders_to_purge` were written by other runs. No table references them anymore, but they may contain erased rows.
    """

    report: DataFrame
    folders_to_purge: list[str]


def find_closed_account_keys(customers: DataFrame, export: DataFrame) -> DataFrame:
    """Return one row per `email` missing from the full `export` and per `serialnumber` used only by those accounts."""
    active_emails = export.select("email").distinct().withColumn("is_open", lit(True))
    accounts = lookup_join(
        customers.select("email", "serialnumber"), active_emails, ["email"], "left"
    )
    is_closed = present("email") & col("is_open").isNull()
    serials = (
        accounts.filter(present("serialnumber"))
        .groupBy("serialnumber")
        .agg(bool_and(is_closed).alias("closed"))
    )
    return union_all(
        [
            accounts.filter(is_closed).select("email").distinct(),
            serials.filter("closed").drop("closed"),
        ]
    )


def compute_closed_account_ratio(customers: DataFrame, export: DataFrame) -> float:
    """Return the fraction of accounts missing from `export`. A high ratio suggests a truncated or incorrect export."""
    accounts = count_row_occurrences(
        known=customers.select("email"), exported=export.select("email")
    )
    is_closed = (col("exported") == 0).cast("double")
    return (
        accounts.filter(present("email") & (col("known") > 0))
        .agg(avg(is_closed))
        .first()[0]
        or 0.0
    )


def _find_identifier_column(table: StoredTable) -> str | None:
    """Return the column that can identify an account, if any: the owner column, a generic key or raw text."""
    fallback_columns = (
        name
        for name in (_GENERIC_KEY_COLUMN, *_RAW_TEXT_COLUMNS)
        if name in table.schema.names
    )
    return find_owner_column(table.schema) or next(fallback_columns, None)


def _find_texts_containing_keys(
    df: DataFrame, text_column: str, keys: DataFrame
) -> DataFrame:
    """Return the values of `text_column` that contain any of `keys` as a JSON string or a standalone token."""
    tokens = df.select(
        text_column, explode(extract_candidate_keys(text_column)).alias("key")
    )
    return lookup_join(tokens, keys.toDF("key"), ["key"], "left_semi").select(
        text_column
    )


def _erase_from_table(table: StoredTable, closed_keys: DataFrame, load_id: str) -> None:
    column = _find_identifier_column(table)
    key_columns = (
        ["serialnumber"]
        if column == "serialnumber"
        else ["email"] if find_owner_column(table.schema) else closed_keys.columns
    )
    keys = closed_keys.select(coalesce(*key_columns).alias(column)).filter(
        present(column)
    )
    if column in _RAW_TEXT_COLUMNS:
        with materialized(
            _find_texts_containing_keys(table.read(), column, keys)
        ) as matching_texts:
            table.patch(remove=matching_texts, load=load_id)
    else:
        table.patch(remove=keys, load=load_id)


def _count_erasure_rows(table: StoredTable, request_id: str, load_id: str) -> DataFrame:
    before_df = table.read(before=load_id)
    after_df = table.read()
    row_markers = union_all(
        [before_df.select(lit(1).alias("was")), after_df.select(lit(1).alias("now"))]
    )
    rows_before = count("was")
    rows_after = count("now")
    return row_markers.select(
        lit(request_id),
        lit(table.name),
        rows_before,
        rows_before - rows_after,
        rows_after,
    ).toDF(*LOG_SCHEMA.names)


def erase_closed_accounts(
    lake: Lake, export: DataFrame, request_id: str
) -> ErasureResult:
    """Delete accounts missing from `export` from every stored table that can identify them.

    This covers tables under the lake root and at external output paths, including quarantined lines and the keys
    in consent_leaks. Trainer readings are deleted if their serial belongs only to closed accounts. No table is
    rebuilt, so duplicates of other rows remain. Row counts are appended to erasure_log. Rerunning with the same
    `request_id` resumes an interrupted erasure and is otherwise a no-op. The erased keys are recorded first, so
    that re-ingesting the source JSON lines does not restore the accounts.
    """
    load_id = f"erasure {request_id}"
    catalog_paths = lake.catalog_paths()
    internal_tables, external_tables = (
        list(filter(_find_identifier_column, candidates))
        for candidates in (lake.stored_tables(), lake.tables_elsewhere())
    )
    tables = internal_tables + external_tables
    erasure_log = lake.growing("erasure_log", LOG_SCHEMA)
    if not erasure_log.has_load(load_id):
        with materialized(
            find_closed_account_keys(
                lake.open("customer_landing").read(before=load_id), export
            )
        ) as closed_keys:
            record_erased_keys(lake, closed_keys, load_id)
            for table in external_tables:
                lake.note_output(table.name, table.path)
            run_concurrently(
                lake.spark,
                lambda table: _erase_from_table(table, closed_keys, load_id),
                internal_tables,
            )
            for table in external_tables:
                _erase_from_table(table, closed_keys, load_id)
        # Tables at different paths can share a name, so restore the original catalog entry.
        for table in tables:
            if (
                catalog_paths.get(table.name) == table.path
                and sum(other.name == table.name for other in tables) > 1
            ):
                table.register()
        erasure_log.append(
            union_all(
                _count_erasure_rows(table, request_id, load_id) for table in tables
            ),
            load_id,
        )
    folders_to_purge = [folder for table in tables for folder in table.vacuum()]
    return ErasureResult(
        erasure_log.read().filter(col("request") == request_id).drop("request"),
        folders_to_purge,
    )
