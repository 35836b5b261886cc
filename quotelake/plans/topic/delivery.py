"""Message delivery metrics: partition load, out-of-order arrival and latency."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    make_valid_utf8,
    octet_length,
    percentile_approx,
    shiftright,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from quotelake.functions.clock import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    period_start,
    seconds_between,
    to_utc_date,
)
from quotelake.functions.uuids import extract_uuid_node, extract_uuid_timestamp
from quotelake.operators.messages import parse_quotes
from quotelake.operators.ordered import with_running_aggregates, running_max
from quotelake.operators.tuning import prevent_filter_pushdown
from quotelake.sources.tables import read_messages, scan_table
from quotelake.workspace import materialize_as_parquet, materialize

WATERMARK_DELAYS = (0, 30, 600, 3_600, 86_400)

_QUANTILES = {"p50_lag": 0.5, "p95_lag": 0.95, "p99_lag": 0.99}


def _select_timed_messages(messages: DataFrame, *columns: str) -> DataFrame:
    timestamped = parse_quotes(messages, ["uuid"]).select(
        *columns, extract_uuid_timestamp("uuid").alias("quote_time")
    )
    return prevent_filter_pushdown(timestamped, "quote_time").filter(
        "quote_time is not null"
    )


def measure_partitions(messages: DataFrame) -> DataFrame:
    """Compute the load, offset gap count and most frequent key of each topic partition."""
    key_stats = messages.groupBy("partition_id", "msg_key").agg(
        count("*").alias("n"),
        F.sum(zeroifnull(octet_length("msg_value"))).alias("bytes"),
        F.min("msg_offset").alias("first"),
        F.max("msg_offset").alias("last"),
    )
    has_key = col("msg_key").isNotNull()
    top_key = F.min(when(has_key, struct(-col("n"), "msg_key")))["msg_key"]
    partition_stats = key_stats.groupBy("partition_id").agg(
        F.sum("n").alias("n_messages"),
        F.sum("bytes").alias("value_bytes"),
        F.min("first").alias("first_offset"),
        F.max("last").alias("last_offset"),
        F.sum(when(has_key, 0).otherwise(col("n"))).alias("n_keyless"),
        make_valid_utf8(top_key.cast("string")).alias("top_key"),
        F.max(when(has_key, col("n")).otherwise(0)).alias("top_key_messages"),
    )
    partition_stats = materialize_as_parquet(partition_stats)
    mean_load = partition_stats.agg(avg("n_messages")).scalar()
    return partition_stats.join(_count_offset_gaps(messages), "partition_id").select(
        "partition_id",
        "n_messages",
        "value_bytes",
        "first_offset",
        "last_offset",
        "n_holes",
        (col("n_messages") / mean_load).alias("load_ratio"),
        "n_keyless",
        "top_key",
        "top_key_messages",
    )


def _count_offset_gaps(messages: DataFrame) -> DataFrame:
    """Count the offsets in each partition whose successor is missing, excluding the last offset.

    Offsets are packed into two 64-bit bitmaps: one marks present offsets, the other marks offsets
    with a successor. This shuffles one row per 64 messages and avoids a sort.
    """
    offset_flags = messages.selectExpr(
        "partition_id",
        "stack(2, msg_offset, true, msg_offset - 1, false) as (position, is_own)",
    )
    bitmaps = offset_flags.groupBy("partition_id", shiftright("position", 6)).agg(
        expr("bit_or(shiftleft(bigint(is_own), int(position & 63))) as present"),
        expr("bit_or(shiftleft(bigint(not is_own), int(position & 63))) as followed"),
    )
    return bitmaps.groupBy("partition_id").agg(
        expr("sum(bit_count(present & ~followed)) - 1 as n_holes")
    )


def profile_lateness(
    messages: DataFrame, watermark_delays: Sequence[int] = WATERMARK_DELAYS
) -> DataFrame:
    """Count late quotes per partition and watermark delay, relative to the running maximum event time."""
    timestamped = materialize(
        _select_timed_messages(messages, "partition_id", "msg_offset")
    )
    with_max_time = with_running_aggregates(
        timestamped, ["partition_id"], ["msg_offset"], newest=running_max("quote_time")
    )
    lateness = unix_micros("newest") - unix_micros("quote_time")
    late_counts = (
        struct(
            lit(delay).alias("wait_seconds"),
            count_if(lateness > delay * MICROS_PER_SECOND).alias("n_late"),
        )
        for delay in watermark_delays
    )
    partition_stats = with_max_time.groupBy("partition_id").agg(
        count("*").alias("n_messages"),
        (F.max(lateness) / MICROS_PER_SECOND).alias("max_lateness_seconds"),
        array(*late_counts).alias("late"),
    )
    return partition_stats.select("*", inline("late")).selectExpr(
        "partition_id",
        "wait_seconds",
        "n_messages",
        "n_late",
        "n_late / n_messages as late_share",
        "max_lateness_seconds",
    )


def estimate_delivery_lag(messages: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate hourly quantiles of scrape-to-send lag in seconds, with a rank error of at most `1 / accuracy`."""
    lag = seconds_between("quote_time", "msg_time")
    quantiles = percentile_approx(lag, list(_QUANTILES.values()), accuracy)
    return (
        _select_timed_messages(messages, "msg_time")
        .groupBy(period_start("msg_time", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("n_messages"),
            count_if(lag < 0).alias("n_negative"),
            F.max(lag).alias("max_lag"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def check_clock_skew(
    messages: DataFrame, tolerance_seconds: int = 1, max_age_seconds: int = 365 * DAY
) -> DataFrame:
    """Detect clock skew per collector and day by comparing scrape times with message timestamps.

    A quote can't be sent before it is scraped, so a clock is `fast` if quotes are over `tolerance_seconds` ahead.
    It is `reset` if they appear older than `max_age_seconds`. A slightly slow clock is indistinguishable from lag.
    """
    lag = seconds_between("quote_time", "msg_time")
    daily_stats = (
        _select_timed_messages(messages, "uuid", "msg_time")
        .groupBy(
            extract_uuid_node("uuid").alias("collector"),
            to_utc_date("msg_time").alias("sent_day"),
        )
        .agg(
            count("*").alias("n_messages"),
            count_if(lag < 0).alias("n_from_future"),
            count_if(lag > max_age_seconds).alias("n_ancient"),
            F.min(lag).alias("least_lag_seconds"),
        )
    )
    clock_status = (
        when(col("n_ancient") > 0, "reset")
        .when(col("least_lag_seconds") < -tolerance_seconds, "fast")
        .otherwise("sound")
    )
    return daily_stats.withColumn("verdict", clock_status)


def topic_partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offset gaps and the topic partition skew caused by keying on rank."""
    return measure_partitions(scan_table(spark, data_dir, "quote_messages"))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far quotes arrive out of order, to help choose a watermark delay."""
    return profile_lateness(read_messages(spark, data_dir))


def approx_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the hourly latency between scraping a quote and publishing it to the topic."""
    return estimate_delivery_lag(read_messages(spark, data_dir))


def collector_clock_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find collectors with clock skew, since each quote's event time comes from its collector's clock."""
    return check_clock_skew(read_messages(spark, data_dir))
