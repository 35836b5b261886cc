"""Snapshot parsing. A snapshot is an eligible inbox file containing a single JSON array of objects (records)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    coalesce,
    col,
    expr,
    forall,
    lit,
    posexplode,
    size,
    when,
    zeroifnull,
)

from quotelake.functions.json_text import (
    split_json_array,
    unwrap_single_value_sql,
    parse_json_pair_sql,
    build_string_struct_type,
)
from quotelake.operators.json_records import with_json_value
from quotelake.schema import QUOTE_COLUMNS, QUOTE_KEYS
from quotelake.sources.inbox import is_eligible


def with_records(files: DataFrame, fields: Sequence[str] = QUOTE_COLUMNS) -> DataFrame:
    """Filter to eligible files and add a `records` array with the quote columns `fields`, or null if parsing fails."""
    json_schema = (
        f"array<{build_string_struct_type(QUOTE_KEYS[name] for name in fields)}>"
    )
    parsed = with_json_value(
        files.filter(is_eligible()), "records", "file_text", json_schema
    )
    only_objects = forall("records", lambda record: record.isNotNull())
    return parsed.withColumn(
        "records",
        when(
            only_objects,
            col("records").cast(f"array<{build_string_struct_type(fields)}>"),
        ),
    )


def explode_records(parsed_files: DataFrame, *file_columns: str) -> DataFrame:
    """Return one row per record with `file_columns`, a zero-based `pos` and the record's fields."""
    exploded = parsed_files.select(
        *file_columns, posexplode("records").alias("pos", "_record")
    )
    return exploded.select(*file_columns, "pos", "_record.*")


def records_to_messages(parsed_files: DataFrame) -> DataFrame:
    """Build one message per record in file order, with the coin rank as key and the raw JSON as value."""
    snapshots = parsed_files.filter(col("records").isNotNull()).withColumn(
        "key", col("records.coin_rank")
    )
    snapshots = snapshots.withColumn(
        "value", split_json_array("file_text", size("records"))
    )
    return snapshots.select(
        "file_id", posexplode(arrays_zip("key", "value"))
    ).selectExpr(
        "file_id as partition_id",
        "pos as msg_offset",
        "binary(col.key) as msg_key",
        "binary(col.value) as msg_value",
    )


def build_file_receipts(parsed_files: DataFrame, *extra_columns: str) -> DataFrame:
    """Build one receipt per file. Rejected files get a `reason` and, if readable, their raw bytes in `content`."""
    is_rejected = col("records").isNull()
    read_error = (
        col("read_error") if "read_error" in parsed_files.columns else lit(None)
    )
    return parsed_files.select(
        "file_id",
        "folder",
        "file_name",
        when(is_rejected, "rejected").otherwise("consumed").alias("outcome"),
        zeroifnull(array_size("records")).cast("bigint").alias("n_records"),
        when(is_rejected, coalesce(read_error, _reject_reason())).alias("reason"),
        when(is_rejected, col("file_text").cast("binary")).alias("content"),
        *extra_columns,
    )


def _reject_reason() -> Column:
    text = col("file_text")
    parse_args = ("file_text", "array<string>")
    return (
        when(text.isNull() | ~text.rlike(r"\S"), "empty")
        .when(~text.rlike(r"\A\s*\["), "not_an_array")
        .when(
            expr(
                unwrap_single_value_sql(parse_json_pair_sql(*parse_args), *parse_args)
            ).isNull(),
            "malformed",
        )
        .otherwise("not_only_objects")
    )
