"""Strict JSON parsing on top of `from_json`.

By default, `from_json` accepts single quotes and ignores trailing content after the first value. This
module parses the input as the pair `[text,sentinel]`, where the sentinel contains the input's hash.
An input cannot contain its own hash, so the pair ends in the sentinel only if the input is exactly one
value. The expressions are SQL strings because the lake's catalog view needs them in that form.
"""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    concat,
    expr,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    substr,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from quotelake.functions import ColumnOrName, as_column
from quotelake.functions.sql_text import identifier, quote_literal

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_REST_OF_STRING = r'((?:[^"\\]++|\\.)*+)"'
_STRING_MARKER = "s"
_NON_BRACE_PATTERN = r'[^{}"]++|"(?:[^"\\]++|\\.)*+"'
_MAX_REGEX_DEPTH = 8


def build_string_struct_type(keys: Iterable[str]) -> str:
    """Build the DDL for a struct with a string field per key. Non-string values are read as their JSON text."""
    return f"struct<{', '.join(f'{identifier(key)}: string' for key in keys)}>"


def parse_json_pair_sql(text_sql: str, data_type: str) -> str:
    """Return SQL that parses `text_sql` as `data_type` (string leaves only), for `unwrap_single_value_sql` to unwrap."""
    prefix, suffix, _ = _build_sentinel(DataType.fromDDL(data_type), "")
    pair_sql = f"concat('[', {text_sql}, {quote_literal(f',{prefix}')}, xxhash64({text_sql}), {quote_literal(f'{suffix}]')})"
    return f"from_json({pair_sql}, {quote_literal(f'array<{data_type}>')}, {_STRICT_JSON_OPTIONS})"


def unwrap_single_value_sql(pair_sql: str, text_sql: str, data_type: str) -> str:
    """Return SQL that unwraps a `parse_json_pair_sql` result; null unless the input was a single `data_type` value."""
    *_, hash_sql = _build_sentinel(DataType.fromDDL(data_type), f"get({pair_sql}, 1)")
    return f"if(size({pair_sql}) = 2 and {hash_sql} = string(xxhash64({text_sql})), {pair_sql}[0], null)"


def _build_sentinel(data_type: DataType, sentinel_sql: str) -> tuple[str, str, str]:
    """Return the JSON prefix and suffix around the hash in a `data_type` sentinel, and the SQL to extract the hash."""
    if isinstance(data_type, ArrayType):
        prefix, suffix, hash_sql = _build_sentinel(
            data_type.elementType, f"get({sentinel_sql}, 0)"
        )
        return f"[{prefix}", f"{suffix}]", hash_sql
    if isinstance(data_type, StructType):
        # Access the field by position, since two keys may differ only in case.
        renamed_sql = f"cast({sentinel_sql} as {build_string_struct_type(f'c{index}' for index in range(len(data_type)))})"
        return f'{{{json.dumps(data_type.names[0])}:"', '"}', f"{renamed_sql}.c0"
    return (
        ('{"":"', '"}', f"{sentinel_sql}['']")
        if isinstance(data_type, MapType)
        else ('"', '"', sentinel_sql)
    )


def split_json_array(json_array: ColumnOrName, object_count: Column) -> Column:
    """Split a valid JSON array into the raw text of its `object_count` objects, each collapsed to one line.

    Parsing and re-serializing the objects would lose numeric precision.
    """
    text = regexp_replace(json_array, r"[\r\n]\s*+", "")
    object_pattern = "(?!)"
    for _ in range(_MAX_REGEX_DEPTH):
        object_pattern = rf"\{{(?:{_NON_BRACE_PATTERN}|{object_pattern})*+\}}"
    matches = array(regexp_extract_all(text, lit(rf"\G[^{{]*+({object_pattern})"), 1))
    complete_matches = F.filter(matches, lambda objects: size(objects) == object_count)
    return coalesce(get(complete_matches, 0), _split_by_brace_depth(text))


def _split_by_brace_depth(text: Column) -> Column:
    """Extract the top-level objects from a JSON string, with no limit on nesting depth."""

    def merge_segment(acc: Column, segment: Column) -> Column:
        depth = acc["depth"] + when(segment.endswith("{"), 1).otherwise(-1)
        current_object = when(acc["depth"] == 0, "{").otherwise(
            concat(acc["begun"], segment)
        )
        completed_objects = when(
            depth == 0, array_append(acc["done"], current_object)
        ).otherwise(acc["done"])
        return struct(
            depth.alias("depth"),
            current_object.alias("begun"),
            completed_objects.alias("done"),
        )

    segments = regexp_extract_all(text, lit(rf"\G(?:{_NON_BRACE_PATTERN})*+[{{}}]"), 0)
    initial_state = expr(
        "struct(0 as depth, '' as begun, cast(array() as array<string>) as done)"
    )
    return aggregate(segments, initial_state, merge_segment)["done"]


def mark_strings_sql(text_sql: str) -> str:
    """Return SQL that prefixes every string in a JSON document, including keys, with a marker.

    `1` and `"1"` are otherwise identical once read as strings. The marker lets `get_marked_json_type` distinguish them.
    """
    pattern = '"' + _REST_OF_STRING
    replacement = f'"{_STRING_MARKER}$1"'
    return f"regexp_replace({text_sql}, {quote_literal(pattern)}, {quote_literal(replacement)})"


def get_marked_json_type(value: ColumnOrName) -> Column:
    """Return the JSON type of a marked value: string, null, object, array, boolean or number."""
    value = as_column(value)
    return (
        when(value.startswith(_STRING_MARKER), "string")
        .when(value.isNull(), "null")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def unmark_key(key: ColumnOrName) -> Column:
    """Strip the string marker from a key."""
    return substr(key, lit(len(_STRING_MARKER) + 1))


def unmark_json(value: ColumnOrName) -> Column:
    """Strip the string markers from an object or array to restore its original JSON text."""
    return regexp_replace(value, f'"{_STRING_MARKER}{_REST_OF_STRING}', '"$1"')
