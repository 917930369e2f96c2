"""Reference implementation of the landing line rules, using Python's JSON parser line by line to verify Spark jobs."""

import json
import string
from collections import Counter, defaultdict

from stridelake.schemas import FEEDS

JSON_WHITESPACE = " \t\r\n"
ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def _reject_constant(constant):
    raise ValueError(constant)


DECODER = json.JSONDecoder(object_pairs_hook=tuple, parse_constant=_reject_constant)


def parse_json_values(line):
    """Return the line's top-level (value, raw text) pairs, or None for invalid JSON. Objects are tuples of members."""
    values = []
    remaining = line.strip(JSON_WHITESPACE)
    while remaining:
        try:
            value, end = DECODER.raw_decode(remaining)
        except ValueError:
            return None
        values.append((value, remaining[:end]))
        remaining = remaining[end:].lstrip(JSON_WHITESPACE)
    return values


def parse_object_members(line):
    values = parse_json_values(line)
    return (
        values[0][0]
        if values and len(values) == 1 and isinstance(values[0][0], tuple)
        else None
    )


def split_packed_records(line):
    values = parse_json_values(line) or []
    is_concatenated = len(values) > 1 and all(
        isinstance(value, tuple) for value, _ in values
    )
    return [text for _, text in values] if is_concatenated else []


def infer_type(value):
    type_names = {
        type(None): "null",
        str: "string",
        bool: "boolean",
        list: "array",
        tuple: "struct",
        float: "double",
    }
    return type_names.get(type(value)) or (
        "bigint" if -(2**63) <= value < 2**63 else "double"
    )


def _matches_column_type(value, column_type):
    if column_type == "int" and infer_type(value) == "bigint":
        return -(2**31) <= value < 2**31
    return infer_type(value) in ("null", column_type) or (
        column_type,
        infer_type(value),
    ) == ("double", "bigint")


def validate_line(feed, line):
    """Validate a line against the feed schema and return (status, keys with type mismatches, parsed record)."""
    members = parse_object_members(line)
    values = parse_json_values(line)
    if members is None:
        if values is not None and len(values) <= 1:
            return ("not_object" if values else "blank"), None, None
        return (
            ("multiple_objects" if split_packed_records(line) else "malformed"),
            None,
            None,
        )
    values_by_key = {
        key.translate(ASCII_LOWERCASE_TABLE): value for key, value in members
    }
    column_types = {
        key.lower(): field.dataType.simpleString()
        for key, field in zip(feed.keys, feed.schema)
    }
    mismatched_keys = sorted(
        key
        for key, column_type in column_types.items()
        if not _matches_column_type(values_by_key.get(key), column_type)
    )
    if mismatched_keys:
        return "wrong_type", ",".join(mismatched_keys), None
    cast_values = {
        key: float(value)
        for key, value in values_by_key.items()
        if column_types.get(key) == "double" and value is not None
    }
    return (
        "good",
        None,
        tuple((values_by_key | cast_values).get(key) for key in column_types),
    )


def _validate_lines(lines):
    return [
        (row, *validate_line(FEEDS[row["feed"]], row["rawline"]))
        for row in lines
        if row["feed"] in FEEDS
    ]


def records(lines, feed):
    return [
        record
        for row, status, _, record in _validate_lines(lines)
        if status == "good" and row["feed"] == feed.name
    ]


def quarantine(lines):
    return [
        (
            row["filepath"],
            row["linenumber"],
            row["feed"],
            status,
            mismatched_keys,
            row["rawline"],
        )
        for row, status, mismatched_keys, _ in _validate_lines(lines)
        if status not in ("good", "blank")
    ]


def ledger(lines):
    status_counts = defaultdict(Counter)
    for row, status, _, _ in _validate_lines(lines):
        status_counts[row["feed"], row["filepath"]][
            status if status in ("good", "blank") else "bad"
        ] += 1
    return [
        (*file_key, counts["good"], counts["bad"], counts["blank"])
        for file_key, counts in status_counts.items()
    ]


def packed_objects(lines):
    return [
        (row["filepath"], row["linenumber"], position, row["feed"], text)
        for row in lines
        for position, text in enumerate(split_packed_records(row["rawline"]), start=1)
    ]


def inferred_columns(lines):
    members_by_column = defaultdict(list)
    for row in lines:
        members_by_name = {
            key.translate(ASCII_LOWERCASE_TABLE): (key, infer_type(value))
            for key, value in parse_object_members(row["rawline"]) or ()
        }
        for name, member in members_by_name.items():
            members_by_column[row["feed"], name].append(member)
    columns = []
    for column, members in members_by_column.items():
        raw_keys, types = zip(*members)
        distinct_types = sorted(set(types) - {"null"}) or ["null"]
        inferred_type = (
            distinct_types[-1]
            if len(distinct_types) == 1 or distinct_types == ["bigint", "double"]
            else "mixed"
        )
        columns.append(
            (
                *column,
                inferred_type,
                len(members),
                types.count("null"),
                ",".join(sorted(set(raw_keys))),
            )
        )
    return columns


def drift(lines):
    key_sets_by_file = defaultdict(list)
    for row in lines:
        if (
            row["feed"] in FEEDS
            and (members := parse_object_members(row["rawline"])) is not None
        ):
            key_sets_by_file[row["feed"], row["filepath"]].append(
                {key for key, _ in members}
            )
    findings = Counter()
    for file_key, key_sets in key_sets_by_file.items():
        schema_keys = set(FEEDS[file_key[0]].keys)
        lowercase_schema_keys = {key.lower() for key in schema_keys}
        for keys in key_sets:
            for name in {
                key.translate(ASCII_LOWERCASE_TABLE) for key in keys - schema_keys
            }:
                findings[
                    (
                        *file_key,
                        name,
                        "respelled" if name in lowercase_schema_keys else "unexpected",
                    )
                ] += 1
        for name in lowercase_schema_keys - {
            key.translate(ASCII_LOWERCASE_TABLE) for keys in key_sets for key in keys
        }:
            findings[(*file_key, name, "missing")] = len(key_sets)
    return [(*finding, count) for finding, count in findings.items()]
