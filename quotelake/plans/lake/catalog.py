"""Schema inference for the lake and registration of its SQL views."""

import re
from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    nullif,
    octet_length,
    posexplode_outer,
    schema_of_variant,
    schema_of_variant_agg,
    try_parse_json,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructField, StructType

from quotelake.functions.json_text import (
    get_marked_json_type,
    unwrap_single_value_sql,
    parse_json_pair_sql,
    build_string_struct_type,
    unmark_json,
    unmark_key,
)
from quotelake.functions.sql_text import identifier, quote_literal
from quotelake.operators.json_records import with_object_members
from quotelake.schema import LAKE_KEYS
from quotelake.session import default_settings
from quotelake.sources.lake import Lake, LakeArchive, read_lines
from quotelake.sources.stored import StoredTable
from quotelake.workspace import materialize_as_parquet

DEFAULT_TABLE = "quotes"
# Spark can't plan arbitrarily wide tables. Keys beyond this limit are exposed through a single map column.
MAX_COLUMNS = 1_000
ALL_KEYS = "all_keys"

# If the distinct schemas of an array or object column total more bytes than this, its elements are read as strings.
_MAX_SHAPE_BYTES = 100_000
_FALLBACK_TYPES = {"array": "array<string>", "struct": "map<string, string>"}

# The schema written by the ingest job: twelve string columns.
STORED_SCHEMA = ", ".join(f"{identifier(key)} string" for key in LAKE_KEYS.values())

DAILY_SYMBOL_REPORT = r"""
SELECT dates,
       Symbol AS symbol,
       count(*) AS n_records,
       count(DISTINCT uuid) AS n_quotes,
       min(hours) AS first_hours,
       max(hours) AS last_hours,
       min(CASE WHEN `Rank` RLIKE r'\A *[0-9]{1,9} *\z' THEN int(`Rank`) END) AS best_rank,
       max(struct(hours, uuid, Price)).Price AS last_price
FROM quotes
WHERE dates IS NOT NULL AND Symbol IS NOT NULL
GROUP BY dates, Symbol
"""


def discover_columns(lines: DataFrame) -> DataFrame:
    """Profile every top-level key of the JSON records in `lines` in a single pass, without sampling.

    Returns `column_name`, `data_type`, `filled_records`, `total_records` and `nested_type`, which holds
    the merged schema of an array or struct column, provided its schemas are within the size limit.
    """
    members = (
        with_object_members(lines, "line")
        .select(posexplode_outer("members"))
        .select("pos", "col.*")
    )
    json_type = col("kind")
    nested_variant = when(
        json_type.isin("array", "object"), try_parse_json(unmark_json("value"))
    )
    count_exprs = {
        "filled_records": count("value"),
        "records_begun": count_if(zeroifnull("pos") == 0),
        "n_integer": count(
            when(json_type == "number", col("value").try_cast("bigint"))
        ),
        **{
            f"n_{name}": count_if(json_type == name)
            for name in ("number", "boolean", "array", "object")
        },
    }
    schema_stats = materialize_as_parquet(
        members.withColumn("kind", get_marked_json_type("value"))
        .groupBy("key", schema_of_variant(nested_variant).alias("shape"))
        .agg(
            *(expr.alias(name) for name, expr in count_exprs.items()),
            any_value("value").alias("example"),
        )
    )
    key_stats = schema_stats.groupBy("key").agg(
        *(F.sum(name).alias(name) for name in count_exprs),
        F.sum(octet_length("shape")).alias("shape_bytes"),
    )
    mergeable = schema_stats.filter("shape is not null").join(
        key_stats.filter(f"shape_bytes <= {_MAX_SHAPE_BYTES}"), "key", "semi"
    )
    merged_type = schema_of_variant_agg(try_parse_json(unmark_json("example"))).alias(
        "nested_type"
    )
    profile = key_stats.filter("key is not null").join(
        mergeable.groupBy("key").agg(merged_type), "key", "left"
    )
    sql_types = {
        "integer": "bigint",
        "number": "double",
        "boolean": "boolean",
        "array": "array",
        "object": "struct",
    }
    n_non_null = nullif("filled_records", lit(0))
    data_type = coalesce(
        *(
            when(col(f"n_{name}") == n_non_null, sql_type)
            for name, sql_type in sql_types.items()
        ),
        lit("string"),
    )
    return profile.select(
        unmark_key("key").alias("column_name"),
        data_type.alias("data_type"),
        "filled_records",
        schema_stats.agg(F.sum("records_begun")).scalar().alias("total_records"),
        "nested_type",
    )


def register_lake(
    spark: SparkSession,
    lake: Lake,
    table: str = DEFAULT_TABLE,
    schema: StructType | str = STORED_SCHEMA,
    temporary: bool = False,
) -> None:
    """Register the lake's records in the catalog as `table`, with the columns of `schema`.

    The table is a view, so it never owns the files. Lines that are not JSON objects are skipped.
    """
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    _create_view(
        spark,
        lake,
        table,
        {field.name: _type_sql(field) for field in fields},
        temporary,
    )


def catalog_lake(
    spark: SparkSession,
    lake: Lake,
    table: str = DEFAULT_TABLE,
    temporary: bool = False,
    store: str | None = None,
) -> DataFrame:
    """Infer the lake's schema, register or refresh `table` with it, and return the profile of every column.

    If there are more than `MAX_COLUMNS` keys, the most populated become columns and a trailing `all_keys` column
    maps every key to its string value. If `store` is set, the profile is saved there for `register_from_stored_schema`.
    """
    profile = materialize_as_parquet(discover_columns(read_lines(spark, lake)))
    if store is not None:
        StoredTable(spark, store).replace(profile)
    _register_profile(lake, profile, table, temporary)
    return profile.drop("nested_type")


def register_from_stored_schema(
    spark: SparkSession,
    lake: Lake,
    store: str,
    table: str = DEFAULT_TABLE,
    temporary: bool = False,
) -> None:
    """Register `table` in any session from the schema `catalog_lake` saved in `store`, without scanning the lake."""
    _register_profile(lake, StoredTable(spark, store).read(), table, temporary)


def query_lake(
    spark: SparkSession, lake: Lake, statement: str, table: str = DEFAULT_TABLE
) -> DataFrame:
    """Register the lake as the temporary view `table`, with its stored column names, and run a SQL statement."""
    register_lake(spark, lake, table, temporary=True)
    return spark.sql(statement)


def _register_profile(
    lake: Lake, profile: DataFrame, table: str, temporary: bool
) -> None:
    candidates = profile.orderBy(desc("filled_records"), "column_name").take(
        MAX_COLUMNS + 1
    )
    selected = sorted(candidates[:MAX_COLUMNS])
    column_types = {
        row.column_name: _discovered_type_sql(row.data_type, row.nested_type)
        for row in selected
    }
    ordered_types = {
        key: column_types[key] for key in LAKE_KEYS.values() if key in column_types
    } | column_types
    columns = ordered_types or dict.fromkeys(LAKE_KEYS.values(), "string")
    _create_view(
        profile.sparkSession,
        lake,
        table,
        columns,
        temporary,
        with_all_keys=len(candidates) > MAX_COLUMNS,
    )


def _create_view(
    spark: SparkSession,
    lake: Lake,
    table: str,
    column_types: Mapping[str, str],
    temporary: bool,
    with_all_keys: bool = False,
) -> None:
    """Create a view that parses fields as strings before casting, so one malformed value can't corrupt its record."""
    raw_columns = [f"c{index}" for index in range(len(column_types))]
    cast_exprs = list(map(_cast_sql, raw_columns, column_types.values()))
    if with_all_keys:
        cast_exprs.append(_cast_sql("line", _FALLBACK_TYPES["struct"]))
    columns = (
        f"{expr} AS {identifier(name)}"
        for expr, name in zip(
            cast_exprs, _unique_column_names([*column_types, ALL_KEYS])
        )
    )
    parse_args = "line", build_string_struct_type(column_types)
    statement = f"""
        CREATE OR REPLACE {"TEMPORARY" if temporary else ""} VIEW {".".join(map(identifier, table.split(".")))} AS
        SELECT {", ".join(columns)}
        FROM (SELECT line, {parse_json_pair_sql(*parse_args)} AS pair FROM ({lake.lines_sql(spark)}))
        LATERAL VIEW inline(slice(pair, 1, int({unwrap_single_value_sql("pair", *parse_args)} IS NOT NULL))) AS {", ".join(raw_columns)}
    """
    # Disable variable substitution: column names come from the data, and Spark expands `${...}` even inside quotes.
    with default_settings(spark, {"spark.sql.variable.substitute": "false"}):
        spark.sql(statement)


def _unique_column_names(keys: Iterable[str]) -> Iterator[str]:
    """Yield a valid column name per JSON key, appending `_` until it is non-empty and case-insensitively unique."""
    used_names = {""}
    for name in keys:
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        yield name


def _cast_sql(text: str, data_type: str) -> str:
    is_nested = "<" in data_type
    return (
        f"from_json({text}, {quote_literal(data_type)})"
        if is_nested
        else f"try_cast({text} AS {data_type})"
    )


def _type_sql(field: StructField) -> str:
    return StructType().add("c", field.dataType).toDDL().removeprefix("c ")


def _discovered_type_sql(data_type: str, nested_type: str | None) -> str:
    """Convert an inferred variant schema to a SQL column type, leaving quoted field names unchanged."""
    if data_type not in ("array", "struct"):
        return data_type
    if nested_type is None:
        return _FALLBACK_TYPES[data_type]
    replacements = {"OBJECT<": "STRUCT<", "VOID": "STRING"}
    return re.sub(
        r"`[^`]*`|OBJECT<|\bVOID\b(?!:)",
        lambda match: replacements.get(match[0], match[0]),
        nested_type,
    )


def lake_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the lake's schema, register the `discovered_quotes` view, and list its columns."""
    return catalog_lake(
        spark, LakeArchive(data_dir), "discovered_quotes", temporary=True
    )


def lake_sql_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily per-symbol SQL report against the raw lake records."""
    return query_lake(spark, LakeArchive(data_dir), DAILY_SYMBOL_REPORT)
