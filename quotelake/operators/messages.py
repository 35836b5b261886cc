"""Convert between topic messages and quotes. All transforms are stateless and work in batch and streaming."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    make_valid_utf8,
    sha2,
    struct,
    to_json,
    unhex,
)

from quotelake.functions import ColumnOrName, as_column
from quotelake.operators.json_records import with_object_fields
from quotelake.schema import QUOTE_COLUMNS, QUOTE_KEYS

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
}


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode `msg_key` and `msg_value` as UTF-8, replacing invalid bytes with U+FFFD."""
    return messages.withColumns(
        {
            name: make_valid_utf8(col(name).cast("string"))
            for name in ("msg_key", "msg_value")
        }
    )


def parse_quotes(
    messages: DataFrame, fields: Sequence[str] = QUOTE_COLUMNS
) -> DataFrame:
    """Parse `msg_value` into the quote columns in `fields`, and add `is_object`.

    Rows whose value is not a single JSON object are kept, with null fields and `is_object` set to false.
    """
    return with_object_fields(
        messages, "string(msg_value)", {name: QUOTE_KEYS[name] for name in fields}
    )


def encode_quotes(
    quotes: DataFrame,
    key: ColumnOrName = "coin_rank",
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Replace the quote columns and `extra_columns` with `msg_key` and a JSON `msg_value`, both UTF-8 bytes.

    Null fields are written as `null`, and dates and timestamps use ISO 8601 format.
    """
    record = struct(
        *(col(name).alias(json_key) for name, json_key in QUOTE_KEYS.items()),
        *extra_columns
    )
    message_columns = {
        "msg_key": as_column(key).cast("string").cast("binary"),
        "msg_value": to_json(record, _JSON_OPTIONS).cast("binary"),
    }
    return quotes.withColumns(message_columns).drop(*QUOTE_COLUMNS, *extra_columns)


def quote_digest() -> Column:
    """Return a 32-byte SHA-256 digest of all ten quote fields, for null-safe equality checks."""
    return unhex(sha2(to_json(array(*QUOTE_COLUMNS)), 256))
