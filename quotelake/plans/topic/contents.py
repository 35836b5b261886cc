"""Message payload profiling: schema drift, duplicate deliveries and the most frequent coins."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, inline, struct, when

from quotelake.functions.json_text import get_marked_json_type, unmark_key
from quotelake.functions.uuids import is_uuid_v1
from quotelake.functions.values import label
from quotelake.operators.json_records import with_object_members
from quotelake.operators.messages import parse_quotes
from quotelake.schema import LISTING_COLUMNS, QUOTE_KEYS
from quotelake.sources.tables import read_messages

_SKETCH_ITEMS_PER_REPORTED = 50


def profile_keys(messages: DataFrame) -> DataFrame:
    """Count messages per top-level key and JSON type, and validate each pair against the quote schema."""
    members = with_object_members(messages, "string(msg_value)").select(
        "msg_time", inline("members")
    )
    key_stats = members.groupBy(
        unmark_key("key").alias("json_key"),
        get_marked_json_type("value").alias("json_type"),
    ).agg(
        count("*").alias("n_messages"),
        F.min("msg_time").alias("first_seen"),
        F.max("msg_time").alias("last_seen"),
    )
    status = (
        when(~col("json_key").isin(*QUOTE_KEYS.values()), "unknown_key")
        .when(col("json_type").isin("string", "null"), "expected")
        .otherwise("wrong_type")
    )
    return key_stats.withColumn("status", status)


def find_duplicate_deliveries(messages: DataFrame) -> DataFrame:
    """Return each UUIDv1 sent more than once, with its distinct payload count and first delivery."""
    first_delivery = F.min(struct("msg_time", "partition_id", "msg_offset"))
    return (
        parse_quotes(messages)
        .filter(is_uuid_v1("uuid"))
        .groupBy("uuid")
        .agg(
            count("*").alias("n_messages"),
            count_distinct("partition_id").alias("n_partitions"),
            count_distinct(struct(*LISTING_COLUMNS)).alias("n_variants"),
            F.min("msg_time").alias("first_sent"),
            F.max("msg_time").alias("last_sent"),
            first_delivery["partition_id"].alias("first_partition"),
            first_delivery["msg_offset"].alias("first_offset"),
        )
        .filter("n_messages > 1")
    )


def estimate_frequent_coins(messages: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find coins with at least `min_share` of all messages, using a fixed-size frequent-items sketch.

    The sketch error is below `min_share / 20` and the filter threshold is `0.75 * min_share`, so
    every coin above `min_share` is included and every coin below `min_share / 2` is excluded.
    """
    top_k = math.ceil(2 / min_share)
    coins = (
        parse_quotes(messages, ["symbol"])
        .select(label("symbol").alias("coin"))
        .filter("coin is not null")
    )
    sketch = coins.agg(
        expr(
            f"approx_top_k(coin, {top_k}, {top_k * _SKETCH_ITEMS_PER_REPORTED})"
        ).alias("top"),
        count("*").alias("total_messages"),
    )
    counts = sketch.select(
        inline("top").alias("coin", "approx_messages"), "total_messages"
    )
    return counts.filter(
        col("approx_messages") >= 0.75 * min_share * col("total_messages")
    )


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the keys and types that producers send, exposing drift that the fixed schema would hide."""
    return profile_keys(read_messages(spark, data_dir))


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find quotes that were delivered more than once and report whether their payloads differ."""
    return find_duplicate_deliveries(read_messages(spark, data_dir))


def approx_frequent_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the coins that would cause partition skew if the topic were keyed by coin."""
    return estimate_frequent_coins(read_messages(spark, data_dir))
