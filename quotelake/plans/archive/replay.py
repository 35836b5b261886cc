"""Replay of archived quotes to a topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from quotelake.functions.uuids import extract_uuid_timestamp
from quotelake.functions.values import label
from quotelake.operators.messages import decode_messages, encode_quotes, parse_quotes
from quotelake.operators.ordered import with_running_aggregates, running_sum
from quotelake.operators.tuning import prevent_filter_pushdown
from quotelake.sources.tables import read_quotes
from quotelake.sources.topics import ParquetTopic, Topic
from quotelake.workspace import new_shared_dir


def republish_by_coin(quotes: DataFrame, topic: Topic) -> None:
    """Publish each distinct quote that has a timestamp and a coin, keyed by coin and in timestamp order."""
    keyed = quotes.withColumns(
        {"coin": label("symbol"), "quote_time": extract_uuid_timestamp("uuid")}
    )
    valid = (
        prevent_filter_pushdown(keyed, "coin", "quote_time")
        .filter("coin is not null and quote_time is not null")
        .distinct()
    )
    with_offsets = with_running_aggregates(
        valid, ["coin"], ["quote_time", "uuid"], msg_offset=running_sum(lit(1))
    )
    messages = encode_quotes(with_offsets, key="coin")
    topic.publish_in_order(
        messages.select(
            xxhash64("coin").alias("partition_id"), "msg_offset", "msg_key", "msg_value"
        )
    )


def quote_republish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive to a new topic partitioned by coin, and return the topic's messages."""
    topic = ParquetTopic(new_shared_dir(spark, "topic"), name="quotes_by_coin")
    republish_by_coin(read_quotes(spark, data_dir), topic)
    received = parse_quotes(decode_messages(topic.read(spark)), ["uuid", "coin_name"])
    return received.select(
        "uuid",
        "msg_key",
        col("msg_offset").alias("send_order"),
        "msg_value",
        "coin_name",
    )
