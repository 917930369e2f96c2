"""Validate raw lines against their feed's pinned schema.

A line is valid if it is exactly one strict JSON object whose known keys hold null or their column's type. Keys
match ignoring ASCII case, duplicate keys use the last value, unknown keys are ignored and missing keys yield null.

Nearly all lines are flat objects, which a single regex validates and reads. Only the rest are parsed member by member.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from stridelake.functions import strict_json
from stridelake.schemas import FEEDS, Feed
from stridelake.sources.catalog import literal, quoted

GOOD, BLANK = "good", "blank"


def is_rejected() -> Column:
    """Check whether a line failed validation and should be quarantined."""
    return ~col("verdict").isin(GOOD, BLANK)


def case_by_feed(
    build_expr: Callable[[Feed], str], feeds: Iterable[Feed] = FEEDS.values()
) -> str:
    """Build a SQL CASE expression with a `build_expr` branch for each of `feeds`; null for lines of other feeds."""
    return f"CASE feed {' '.join(f'WHEN {literal(feed.name)} THEN {build_expr(feed)}' for feed in feeds)} END"


def _schema_keys_sql(feed: Feed) -> str:
    """Build a SQL array of structs with the lowercase `name` and column `type` of each of the feed's keys."""
    pairs = zip(feed.keys, feed.types)
    structs = (
        f"named_struct('name', '{key.lower()}', 'type', '{dtype.simpleString()}')"
        for key, dtype in pairs
    )
    return f"array({', '.join(structs)})"


def _is_valid_record_sql(feed: Feed) -> str:
    return f"feed = {literal(feed.name)} AND verdict = '{GOOD}'"


def _record_struct_sql(feed: Feed) -> str:
    values = (
        f"'{field.name}', {strict_json.parse_literal(f'get(_literals, {index})', field.dataType)}"
        for index, field in enumerate(feed.schema)
    )
    return f"CASE WHEN {_is_valid_record_sql(feed)} THEN named_struct({', '.join(values)}) END AS {feed.name}"


def _build_validation_steps(
    columns: Sequence[str], feeds: Sequence[Feed]
) -> list[list[str]]:
    """Build the select lists that validate lines with `columns`. Each is applied to the result of the previous one."""
    schema_keys = case_by_feed(_schema_keys_sql, feeds)
    is_flat = "element_at(_flat, -1) = '}'"
    lower_key = (
        f"translate(member.key, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )
    last_member = "get(_last_first, int(array_position(_names, pin.name) - 1))"
    accepts_integer = "pin.type = 'double' OR (pin.type = 'int' AND try_cast(member.literal AS int) IS NOT NULL)"
    type_matches = f"member.type IN ('null', pin.type) OR (member.type = 'bigint' AND ({accepts_integer}))"
    mismatches = f"zip_with({schema_keys}, _known, (pin, member) -> CASE WHEN NOT ({type_matches}) THEN pin.name END)"
    intermediate_cols = {
        "_flat": case_by_feed(
            lambda feed: strict_json.extract_flat_literals(
                "rawline", feed.keys, feed.types
            ),
            feeds,
        ),
        "_last_first": f"CASE WHEN NOT ({is_flat}) THEN reverse({strict_json.parse_object_members('rawline')}) END",
        "_names": f"transform(_last_first, member -> {lower_key})",
        "_known": f"CASE WHEN _names IS NOT NULL THEN transform({schema_keys}, pin -> {last_member}) END",
        "_mistyped": f"array_join(sort_array({mismatches}), ',')",
    }
    # The generator blocks predicate pushdown for filters on `verdict`, which would otherwise parse each line again.
    validation_sql = f"""inline(array(named_struct(
        'verdict', CASE
            WHEN {is_flat} OR _mistyped = '' THEN '{GOOD}'
            WHEN _mistyped IS NOT NULL THEN 'wrong_type'
            WHEN {strict_json.is_blank("rawline")} THEN '{BLANK}'
            WHEN {strict_json.split_concatenated_objects("rawline")} IS NOT NULL THEN 'multiple_objects'
            WHEN {strict_json.is_one_value("rawline")} THEN 'not_object'
            ELSE 'malformed'
        END,
        'bad_keys', nullif(_mistyped, ''),
        '_literals', CASE WHEN {is_flat} THEN _flat ELSE _known.literal END
    )))"""
    rawline_if_rejected = (
        f"CASE WHEN verdict NOT IN ('{GOOD}', '{BLANK}') THEN rawline END AS rawline"
    )
    passthrough_cols = [
        rawline_if_rejected if name == "rawline" else quoted(name) for name in columns
    ]
    return [
        *(
            ["*", f"{expression} AS {name}"]
            for name, expression in intermediate_cols.items()
        ),
        [*map(quoted, columns), validation_sql],
        [*passthrough_cols, "verdict", "bad_keys", *map(_record_struct_sql, feeds)],
    ]


def validate_lines(
    lines: DataFrame, feeds: Iterable[Feed] = FEEDS.values()
) -> DataFrame:
    """Validate the lines of `feeds` against their pinned schemas and add the results. Other feeds' lines are dropped.

    `verdict` is good, blank, wrong_type, multiple_objects, not_object or malformed, and `bad_keys` lists the keys
    with type mismatches, sorted. A valid line's typed values are in a struct column named after its feed. Only
    rejected lines keep their `rawline`.
    """
    feeds = list(feeds)
    validated = lines.filter(col("feed").isin(*(feed.name for feed in feeds)))
    for step in _build_validation_steps(lines.columns, feeds):
        validated = validated.selectExpr(*step)
    return validated


def valid_records_sql(lines_sql: str, feed: Feed) -> str:
    """Build a query for a feed's valid records (see `get_valid_records`) from a query for `feed` and `rawline`."""
    for step in _build_validation_steps(["feed", "rawline"], [feed]):
        lines_sql = f"SELECT {', '.join(step)} FROM ({lines_sql})"
    return f"SELECT {feed.name}.* FROM ({lines_sql}) WHERE {_is_valid_record_sql(feed)}"


def get_suspect_lines(lines: DataFrame) -> DataFrame:
    """Return the lines of known feeds that fail the fast `is_flat` check, a superset of the rejected lines."""
    return lines.filter(
        ~expr(
            case_by_feed(
                lambda feed: strict_json.is_flat("rawline", feed.keys, feed.types)
            )
        )
    )


def get_valid_records(validated: DataFrame, feed: Feed, *extra_cols: str) -> DataFrame:
    """Return one row per valid line of the feed, with the feed's schema columns followed by `extra_cols`."""
    return validated.filter(_is_valid_record_sql(feed)).select(
        f"{feed.name}.*", *extra_cols
    )


def get_rejected_lines(validated: DataFrame) -> DataFrame:
    """Return the lines that are neither valid nor blank, with their source, `reason`, `bad_keys` and `rawline`."""
    source_cols = [
        name for name in ("filepath", "linenumber", "feed") if name in validated.columns
    ]
    return validated.filter(is_rejected()).select(
        *source_cols, col("verdict").alias("reason"), "bad_keys", "rawline"
    )
