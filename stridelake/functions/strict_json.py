"""Strict JSON Lines parsing using Spark's built-in functions.

Spark's JSON reader silently loses data: it matches keys case-sensitively, coerces numbers to strings and
ignores anything after the first value on a line. These expressions use its parser but handle those cases.
Unless noted otherwise, the functions take and return SQL expression strings, so they can also be used in views.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace
from pyspark.sql.types import DataType

from stridelake.sources.catalog import literal

# Java regex fragments. Possessive quantifiers (*+) let them match lines of any length without backtracking.
_AFTER_LAST_MATCH = r"\G"
_SPACE = r"[ \t\r\n]*+"
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_UNESCAPED = r'[^"\\\x00-\x1f]*+'
_INTEGER = r"-?(?:0|[1-9][0-9]*+)"
_NUMBER = _INTEGER + r"(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"

# Integers with too few digits to overflow their type.
_SHORT_BIGINT = r"-?(?:0|[1-9][0-9]{0,17}+)"
_SHORT_INT = r"-?(?:0|[1-9][0-9]{0,8}+)"

# Patterns for values guaranteed to fit each column type, including null. The group captures the value's literal.
_TYPED_VALUE_PATTERNS = {
    "string": f'("{_UNESCAPED}|(?=null))(?:"|null)',
    "bigint": f"({_SHORT_BIGINT}(?!null)|(?=null))(?:null)?+",
    "int": f"({_SHORT_INT}(?!null)|(?=null))(?:null)?+",
    "double": f"({_NUMBER}(?!null)|(?=null))(?:null)?+",
}

_STRING_PREFIX = "s"
_NO_LIMIT = str(2**31 - 1)
_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
    "maxNestingDepth": _NO_LIMIT,
    "maxNumLen": _NO_LIMIT,
    "maxStringLen": _NO_LIMIT,
}


def _matches(text: str, pattern: str) -> str:
    return f"({text} RLIKE {literal(pattern)})"


def is_blank(line: str) -> str:
    """Check whether `line` is empty or contains only JSON whitespace."""
    return _matches(line, rf"\A{_SPACE}\z")


def _null_unless(value: str, alias: str, predicate: str) -> str:
    """Return `value`, bound to `alias`, if it satisfies `predicate`, else null. Unlike CASE, evaluates it only once."""
    return f"get(filter(array({value}), {alias} -> {predicate}), 0)"


def _parse_single_value(text: str, value_type: str) -> str:
    """Parse `text` into the first element of an array; null unless `text` is exactly one value of `value_type`.

    Every string is prefixed to distinguish "12" from 12 once both are read as text. The value is then parsed
    inside an array, followed by an unprefixed sentinel that the input cannot forge. The sentinel is the second
    and last element only if the value has no trailing content.
    """
    string_pattern = literal(rf'(?s)"({_STRING_BODY}"?)')
    replacement = literal(f'"{_STRING_PREFIX}$1')
    opening = literal('{"items":[')
    sentinel = literal('{"end":0}')
    document = f"concat({opening}, regexp_replace({text}, {string_pattern}, {replacement}), ',', {sentinel}, ']}}')"
    options = ", ".join(
        f"{literal(name)}, {literal(value)}" for name, value in _STRICT_OPTIONS.items()
    )
    parsed = f"from_json({document}, 'items array<{value_type}>, corrupt string', map({options}))"
    last_item = "get(parsed.items, 1)"
    has_sentinel = (
        f"{last_item} = {sentinel}"
        if value_type == "string"
        else f"array_contains(map_keys({last_item}), 'end')"
    )
    return (
        _null_unless(
            parsed,
            "parsed",
            f"parsed.corrupt IS NULL AND size(parsed.items) = 2 AND {has_sentinel}",
        )
        + ".items"
    )


def is_one_value(text: str) -> str:
    """Check whether `text` is exactly one JSON value of any type."""
    return f"({_parse_single_value(text, 'string')} IS NOT NULL)"


def _value_type(value: str) -> str:
    first_char = f"substring({value}, 1, 1)"
    is_integer = _matches(value, rf"\A{_INTEGER}\z")
    return f"""CASE
        WHEN {value} IS NULL THEN 'null'
        WHEN {first_char} = '{_STRING_PREFIX}' THEN 'string'
        WHEN {first_char} = '{{' THEN 'struct'
        WHEN {first_char} = '[' THEN 'array'
        WHEN {first_char} IN ('t', 'f') THEN 'boolean'
        WHEN {is_integer} AND try_cast({value} AS bigint) IS NOT NULL THEN 'bigint'
        ELSE 'double'
    END"""


def parse_object_members(text: str) -> str:
    """Parse the top-level members of `text` in order, keeping duplicate keys; null unless it is exactly one object.

    Each member has a `key`, a value `type` (null, string, boolean, array, struct, bigint or double)
    and a `literal` that can be passed to `parse_literal`.
    """
    # Very large numbers overflow to infinity, which the parser wraps in quotes.
    value = f"""if(startswith(pair.value, '{_STRING_PREFIX}'), pair.value, btrim(pair.value, '"'))"""
    member = f"named_struct('key', substr(pair.key, 2), 'type', {_value_type('pair.value')}, 'literal', {value})"
    return f"transform(map_entries(get({_parse_single_value(text, 'map<string,string>')}, 0)), pair -> {member})"


def extract_string_values(text: str) -> str:
    """Extract the values of all JSON strings in `text`, tolerating invalid JSON and a truncated final string."""
    bodies = f"""regexp_extract_all({text}, {literal(f'(?s)"({_STRING_BODY})"?')}, 1)"""
    return f"""transform({bodies}, body -> coalesce(get_json_object(concat('["', body, '"]'), '$[0]'), body))"""


def _build_flat_object_pattern(keys: Sequence[str], types: Sequence[DataType]) -> str:
    """Build the regex for `is_flat`. It captures the last literal of each key, then the closing brace."""
    colon = f'"{_SPACE}:{_SPACE}'
    names = [re.escape(key) for key in keys]
    known = [
        f"(?i:{name}){colon}{_TYPED_VALUE_PATTERNS[dtype.simpleString()]}"
        for name, dtype in zip(names, types)
    ]
    unknown = f'(?!(?i:{"|".join(names)})"){_UNESCAPED}{colon}(?:"{_UNESCAPED}"|{_NUMBER}|true|false|null)'
    comma_or_end = rf'{_SPACE}(?:,{_SPACE}(?=")|(?=\}}))'
    member = f'"(?:{"|".join([*known, unknown])}){comma_or_end}'
    return rf"{_SPACE}\{{{_SPACE}(?:{member})*+(?=\}}{_SPACE}\z)(\}})"


def is_flat(line: str, keys: Sequence[str], types: Sequence[DataType]) -> str:
    """Check whether `line` is a flat object without escapes whose values for `keys` are guaranteed to fit `types`.

    Keys match ignoring ASCII case. One regex can validate and read this common case far more cheaply than a parser.
    """
    return _matches(line, rf"\A{_build_flat_object_pattern(keys, types)}")


def extract_flat_literals(
    line: str, keys: Sequence[str], types: Sequence[DataType]
) -> str:
    """Return an array of each key's last literal followed by "}". If `line` fails `is_flat`, it ends with ""."""
    pattern = rf"(?s)\A(?:{_build_flat_object_pattern(keys, types)})?.*+"
    separator = "\n"
    replacement = separator.join(f"${group}" for group in range(1, len(keys) + 2))
    return f"split(regexp_replace({line}, {literal(pattern)}, {literal(replacement)}), {literal(separator)})"


def parse_literal(text: str, data_type: DataType) -> str:
    """Convert a literal that is known to fit `data_type` to a typed value.

    A numeric literal is the number's text, and a string literal is the unescaped text with a one-character prefix.
    The literal for a null or a missing key is empty.
    """
    type_name = data_type.simpleString()
    value = (
        f"substr({text}, 2)"
        if type_name == "string"
        else f"CAST({text} AS {type_name})"
    )
    return f"CASE WHEN {text} != '' THEN {value} END"


def normalize_values(line: Column) -> Column:
    """Replace the leading simple values in the Column `line` with one placeholder per type: "11", 11 or 1.1.

    This preserves the keys, value types and validity of `line`, and gives the same result for most lines of a feed.
    """
    key_pattern = f'{_SPACE}[{{,]{_SPACE}"{_UNESCAPED}"{_SPACE}:{_SPACE}'
    up_to_next_value = f"(?:{key_pattern}(?:null|true|false))*+{key_pattern}"
    string_pattern = f'(?<quote>"){_UNESCAPED}"'
    number_pattern = _SHORT_BIGINT + r"(?:(?<point>\.)[0-9]++)?(?![0-9.eE])"
    pattern = f"{_AFTER_LAST_MATCH}(?<kept>{up_to_next_value})(?:{string_pattern}|{number_pattern})"
    return regexp_replace(line, pattern, "${kept}${quote}1${point}1${quote}")


def split_concatenated_objects(line: str) -> str:
    """Split a line of two or more valid concatenated objects into their JSON strings; null for any other line.

    Outside strings, "}" is followed by "{" only at the boundary between two top-level objects.
    """
    string_pattern = f'"{_STRING_BODY}"?'
    inner_brace = rf"\}}(?!{_SPACE}(?:\{{|\z))"
    segment_pattern = rf'(?:{string_pattern}|[^"}}]++|{inner_brace})*+\}}?'
    next_segment_pattern = f"(?s){_AFTER_LAST_MATCH}{_SPACE}(?=.)({segment_pattern})"
    has_boundary = _matches(line, rf"\}}{_SPACE}\{{")
    segments = f"CASE WHEN {has_boundary} THEN regexp_extract_all({line}, {literal(next_segment_pattern)}, 1) END"
    are_objects = f"size(pieces) > 1 AND forall(pieces, piece -> startswith(piece, '{{') AND {is_one_value('piece')})"
    return _null_unless(segments, "pieces", are_objects)
