"""Queries that run each quote ingestion step separately, to inspect its effect on real data."""

from pyspark.sql import DataFrame, SparkSession

from quotelake.functions.uuids import extract_uuid_timestamp
from quotelake.operators.cleaning import opened_as_current, scrubbed, with_date_time
from quotelake.operators.messages import decode_messages, encode_quotes, parse_quotes
from quotelake.schema import AMOUNT_COLUMNS, QUOTE_COLUMNS
from quotelake.sources.tables import read_messages, read_quotes, scan_table

_POSITION_COLUMNS = ("partition_id", "msg_offset")


def _fields(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    return parse_quotes(read_messages(spark, data_dir), fields).select(
        *_POSITION_COLUMNS, *fields
    )


def message_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each archived quote as a message and return its key (rank) and value (JSON) as strings."""
    return decode_messages(encode_quotes(read_quotes(spark, data_dir)))


def message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message's key and value as strings."""
    return decode_messages(scan_table(spark, data_dir, "quote_messages")).select(
        *_POSITION_COLUMNS, "msg_key", "msg_value"
    )


def quote_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message's ten raw quote fields; all are null if the value is not a JSON object."""
    return _fields(spark, data_dir, *QUOTE_COLUMNS)


def uuid1_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the timestamp from each message's UUID."""
    return _fields(spark, data_dir, "uuid").withColumn(
        "quote_time", extract_uuid_timestamp("uuid")
    )


def date_time_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the date and time-of-day columns stored with each message."""
    return with_date_time(_fields(spark, data_dir, "uuid")).drop("quote_time")


def scrub_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each message's three amount columns for storage."""
    return scrubbed(_fields(spark, data_dir, *AMOUNT_COLUMNS))


def history_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the columns that mark each message as a new current version in the history table."""
    return opened_as_current(date_time_columns(spark, data_dir)).drop("dates", "hours")
