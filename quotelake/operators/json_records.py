"""Parse JSON strings into columns. Each string is parsed once, however the columns are used downstream."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    expr,
    map_entries,
    map_keys,
    size,
    when,
)

from quotelake.functions.json_text import (
    mark_strings_sql,
    unwrap_single_value_sql,
    parse_json_pair_sql,
    build_string_struct_type,
)
from quotelake.functions.sql_text import identifier


def with_json_value(
    df: DataFrame, name: str, text_sql: str, data_type: str
) -> DataFrame:
    """Parse `text_sql` into the column `name`, which is null unless the text is a single JSON value of `data_type`."""
    with_text = df.selectExpr("*", f"string({text_sql}) as _text")
    with_pair = with_text.selectExpr(
        "*", f"{parse_json_pair_sql('_text', data_type)} as _pair"
    )
    return with_pair.select(
        *df.columns,
        expr(
            f"explode(array({unwrap_single_value_sql('_pair', '_text', data_type)})) as {name}"
        ),
    )


def with_object_fields(
    df: DataFrame, text_sql: str, keys: Mapping[str, str]
) -> DataFrame:
    """Add `is_object` and a string column for each of `keys`. Fields are null unless the text is a single JSON object."""
    fields = (f"_object.{identifier(key)} as {name}" for name, key in keys.items())
    parsed = with_json_value(
        df, "_object", text_sql, build_string_struct_type(keys.values())
    )
    return parsed.selectExpr(*df.columns, *fields, "_object is not null as is_object")


def with_object_members(df: DataFrame, text_sql: str) -> DataFrame:
    """Filter to JSON objects and add their `members` with strings marked. Duplicate keys keep the last value."""
    parsed = with_json_value(
        df, "_object", mark_strings_sql(text_sql), "map<string, string>"
    )
    keys = map_keys("_object")
    entries = map_entries("_object")
    has_duplicate_keys = size(array_distinct(keys)) < size(keys)
    deduplicated = F.filter(
        entries,
        lambda entry, i: ~array_contains(
            F.slice(keys, i + 2, size(keys)), entry["key"]
        ),
    )
    members = when(has_duplicate_keys, deduplicated).otherwise(entries)
    return parsed.filter("_object is not null").select(
        *df.columns, members.alias("members")
    )
