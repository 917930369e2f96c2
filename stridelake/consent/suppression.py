"""Suppress erased accounts in reprocessed or late-arriving data.

An erasure cannot modify the source files, so it records the SHA-256 digest of each erased email and serial number in
the erased_keys table. The digests can confirm a guessed account, so this table needs the same protection as the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_union,
    coalesce,
    col,
    explode,
    expr,
    sha2,
    split,
    when,
)

from stridelake.functions.instants import DAY
from stridelake.functions.strict_json import extract_string_values
from stridelake.operators.joins import lookup_join
from stridelake.operators.rows import present
from stridelake.schemas import (
    BIGINT,
    FEEDS,
    READING_TIMES,
    STRING,
    Feed,
    find_owner_column,
    make_schema,
)
from stridelake.sources import catalog
from stridelake.sources.lake import Lake
from stridelake.sources.scratch import Store

TABLE = "erased_keys"
SCHEMA = make_schema(kind=STRING, key_sha256=STRING, erased_at=BIGINT)

_NOW_MILLIS_SQL = "unix_millis(current_timestamp())"


def record_erased_keys(lake: Lake, closed_keys: DataFrame, load_id: str) -> None:
    """Append the digests of `closed_keys` once per `load_id`. Each row has either an `email` or a `serialnumber`."""
    kind = when(present("email"), "email").otherwise("serialnumber")
    hashed_keys = closed_keys.select(
        kind, sha2(coalesce("email", "serialnumber"), 256), expr(_NOW_MILLIS_SQL)
    )
    lake.growing(TABLE, SCHEMA).append(hashed_keys.toDF(*SCHEMA.names), load_id)


def erased_keys(lake: Lake) -> DataFrame | None:
    """Return all erased keys, or None if no erasure has been recorded."""
    table = lake.find(TABLE)
    return table.read() if table else None


def extract_candidate_keys(text_col: str) -> Column:
    """Extract possible emails and serial numbers from `text_col`: its JSON strings and delimiter-separated tokens."""
    tokens = split(text_col, r"""[\s"',;:=|<>(){}\[\]\\]+""")
    return array_remove(array_union(expr(extract_string_values(text_col)), tokens), "")


def _get_key_kind(feed: Feed) -> str:
    return (
        "serialnumber" if find_owner_column(feed.schema) == "serialnumber" else "email"
    )


def _post_erasure_predicate(feed: Feed) -> str:
    """Match unerased keys and post-erasure records (new accounts). Dates over a day in the future are not trusted."""
    time_col = READING_TIMES.get(feed.table, "registrationdate")
    return f"erased_at IS NULL OR {time_col} BETWEEN erased_at + 1 AND {_NOW_MILLIS_SQL} + {DAY}"


def _filter_erased_records(
    records: DataFrame, feed: Feed, erasures: DataFrame
) -> DataFrame:
    latest_erasures = (
        erasures.filter(col("kind") == _get_key_kind(feed))
        .groupBy("key_sha256")
        .agg(F.max("erased_at"))
    )
    hashed = records.withColumn("key_sha256", sha2(find_owner_column(feed.schema), 256))
    joined = lookup_join(
        hashed, latest_erasures.toDF("key_sha256", "erased_at"), ["key_sha256"], "left"
    )
    return joined.filter(_post_erasure_predicate(feed)).select(*records.columns)


def _filter_erased_lines(
    lines: DataFrame, erasures: DataFrame, store: Store
) -> DataFrame:
    """Drop rejected `lines` whose `rawline` contains an erased key. Dates in rejected lines cannot be trusted."""
    candidates = lines.select(
        "rawline", explode(extract_candidate_keys("rawline")).alias("key")
    )
    hashed = candidates.select(
        sha2("rawline", 256).alias("line_sha256"), sha2("key", 256).alias("key_sha256")
    )
    matched_lines = store(
        lookup_join(hashed, erasures, ["key_sha256"], "left_semi")
        .select("line_sha256")
        .distinct()
    )
    keyed_lines = lines.withColumn("line_sha256", sha2("rawline", 256))
    return lookup_join(keyed_lines, matched_lines, ["line_sha256"], "left_anti").drop(
        "line_sha256"
    )


def exclude_erased(
    table_name: str, df: DataFrame, erasures: DataFrame, store: Store
) -> DataFrame:
    """Drop rows with erased keys from a landing or quarantine table's data. Other tables pass through unchanged.

    An email or serial number can be reused, so records dated after its latest erasure are kept.
    """
    if feed := next(
        (feed for feed in FEEDS.values() if feed.table == table_name), None
    ):
        return _filter_erased_records(df, feed, erasures)
    return _filter_erased_lines(df, erasures, store) if "rawline" in df.columns else df


def exclude_erased_sql(lake: Lake, records_sql: str, feed: Feed) -> str:
    """Wrap a feed's query in the same filter as `exclude_erased`. Return it unchanged if nothing has been erased."""
    table = lake.find(TABLE)
    if table is None:
        return records_sql
    table.register()
    erasures_sql = f"""SELECT key_sha256, max(erased_at) AS erased_at FROM {catalog.quoted(lake.database, TABLE)}
        WHERE kind = {catalog.literal(_get_key_kind(feed))} GROUP BY key_sha256"""
    return f"""SELECT records.* FROM ({records_sql}) AS records
        LEFT JOIN ({erasures_sql}) ON key_sha256 = sha2({find_owner_column(feed.schema)}, 256) WHERE {_post_erasure_predicate(feed)}"""
