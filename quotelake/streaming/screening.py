"""Streaming jobs that validate, quarantine and deduplicate topic messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, octet_length, when, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from quotelake.functions.uuids import is_uuid_v1, extract_uuid_timestamp
from quotelake.functions.values import is_amount, label
from quotelake.operators.messages import parse_quotes, quote_digest
from quotelake.operators.repeats import first_seen
from quotelake.schema import QUOTE_COLUMNS
from quotelake.sources.stored import MicroBatchId, StoredTable
from quotelake.sources.topics import MessageSource, RecordedTopic
from quotelake.streaming.runner import (
    DEFAULT_INTERVAL,
    advance_state,
    with_cached_batch,
    replay,
    start_foreach_batch,
)

_ENVELOPE_COLUMNS = ("partition_id", "msg_offset", "msg_time", "msg_key", "msg_value")


def validate_messages(messages: DataFrame) -> DataFrame:
    """Add the quote columns, `value_bytes`, and `reason`: the first failed check, or null for a valid message."""
    value_bytes = zeroifnull(octet_length("msg_value")).cast("bigint")
    reason = (
        when(value_bytes == 0, "empty")
        .when(~col("is_object"), "malformed")
        .when(~is_uuid_v1("uuid"), "no_time")
        .when(label("symbol").isNull(), "no_coin")
        .when(is_amount("price", above_zero=True), None)
        .otherwise("no_price")
    )
    return parse_quotes(messages).withColumns(
        {"reason": reason, "value_bytes": value_bytes}
    )


def start_quarantine(
    spark: SparkSession,
    topic: MessageSource,
    output: str,
    checkpoint: str,
    interval: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Route each message to exactly one of `<output>/accepted` and `<output>/quarantine`.

    Quarantined messages keep their raw payload, so they can be repaired and republished.
    """

    def route_batch(batch_df: DataFrame, batch_id: MicroBatchId) -> None:
        valid_df = batch_df.filter("reason is null").select(
            "partition_id", "msg_offset", "msg_time", *QUOTE_COLUMNS
        )
        StoredTable(spark, f"{output}/accepted").add(valid_df, batch_id)
        invalid_df = batch_df.filter("reason is not null").select(
            *_ENVELOPE_COLUMNS, "reason", "value_bytes"
        )
        StoredTable(spark, f"{output}/quarantine").add(invalid_df, batch_id)

    return start_foreach_batch(
        validate_messages(topic.stream(spark)),
        with_cached_batch(route_batch),
        checkpoint,
        interval,
    )


def start_dedup(
    spark: SparkSession,
    topic: MessageSource,
    output: str,
    checkpoint: str,
    interval: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Deduplicate quotes, appending each first occurrence to `<output>/quotes` no matter how late it arrives.

    A resend that differs in any field is a correction and counts as new. Messages without a quote
    timestamp all go to `<output>/untimed`. The state store holds only a digest of each quote.
    """
    has_quote_time = col("quote_time").isNotNull()
    offset_key = concat_ws("/", "partition_id", "msg_offset").cast("binary")
    keyed_df = (
        parse_quotes(topic.stream(spark))
        .withColumn("quote_time", extract_uuid_timestamp("uuid"))
        .withColumn("msg_value", when(~has_quote_time, col("msg_value")))
        .withColumn(
            "identity", when(has_quote_time, quote_digest()).otherwise(offset_key)
        )
    )

    def route_batch(batch_df: DataFrame, batch_id: MicroBatchId) -> None:
        quotes_table = StoredTable(spark, f"{output}/quotes")
        if quotes_table.holds(batch_id):
            advance_state(batch_df)
        StoredTable(spark, f"{output}/untimed").add(
            batch_df.filter(~has_quote_time).select(*_ENVELOPE_COLUMNS), batch_id
        )
        quotes_table.add(
            batch_df.filter(has_quote_time).select(*QUOTE_COLUMNS, "quote_time"),
            batch_id,
        )

    return start_foreach_batch(
        first_seen(keyed_df, "identity"),
        with_cached_batch(route_batch),
        checkpoint,
        interval,
    )


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the whole topic and return the quarantined messages with their rejection reasons."""
    output = replay(spark, start_quarantine, RecordedTopic(data_dir))
    return (
        StoredTable(spark, f"{output}/quarantine").read().drop("msg_key", "msg_value")
    )


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the at-least-once topic and return the table of distinct quotes."""
    return StoredTable(
        spark, f"{replay(spark, start_dedup, RecordedTopic(data_dir))}/quotes"
    ).read()
