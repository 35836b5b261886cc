"""Live price tables built from streaming aggregations of ticks.

Spark's state store holds the aggregates and merges late ticks into them. Partial aggregation before
the shuffle prevents skew from high-volume coins. Only the groups that change are written.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct
from pyspark.sql.streaming import StreamingQuery

from quotelake.functions.clock import MINUTE, period_start, to_utc_date
from quotelake.functions.values import differs_by_at_least, ratio
from quotelake.operators.lookup import Lookup
from quotelake.operators.messages import parse_quotes, quote_digest
from quotelake.operators.repeats import first_seen
from quotelake.operators.ticks import (
    TICK_ORDER,
    by_day,
    ohlc_aggregates,
    select_typed_ticks,
    parse_quote_fields,
)
from quotelake.sources.stored import StoredTable
from quotelake.sources.tables import read_quotes
from quotelake.sources.topics import MessageSource, RecordedTopic
from quotelake.streaming.runner import DEFAULT_INTERVAL, replay, start_upserts

WINDOW_KEY = ("coin", "window_start")
BREAKOUT_KEY = ("coin", "quote_day", "side")

_LATEST_FIELDS = ("coin_rank", "market_cap", "volume_24h", "change_24h")


def _parse_ticks_with_digest(messages: DataFrame) -> DataFrame:
    return select_typed_ticks(parse_quotes(messages), quote_digest().alias("digest"))


def start_latest_quotes(
    spark: SparkSession,
    topic: MessageSource,
    table: str,
    checkpoint: str,
    interval: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Upsert each coin's latest tick by quote time into `table`. Equal ticks resolve to the highest partition and offset."""
    ticks = select_typed_ticks(
        parse_quotes(topic.stream(spark)), "partition_id", "msg_offset", *_LATEST_FIELDS
    )
    latest_ticks = ticks.groupBy("coin").agg(
        F.max(struct(*TICK_ORDER, "partition_id", "msg_offset", *_LATEST_FIELDS)).alias(
            "tick"
        )
    )
    quotes = parse_quote_fields(
        latest_ticks.select("coin", "tick.*"), *_LATEST_FIELDS
    ).select(
        "coin",
        "uuid",
        "quote_time",
        "coin_rank",
        "price",
        "market_cap",
        "volume_24h",
        "change_24h",
    )
    return start_upserts(quotes, table, ["coin"], checkpoint, interval)


def start_candles(
    spark: SparkSession,
    topic: MessageSource,
    table: str,
    checkpoint: str,
    interval: str | None = DEFAULT_INTERVAL,
    minutes: int = 5,
) -> StreamingQuery:
    """Upsert an OHLC candle per coin and `minutes`-long quote time window into `table`, ignoring exact duplicates."""
    ticks = first_seen(_parse_ticks_with_digest(topic.stream(spark)), "digest")
    candles = ticks.groupBy(
        "coin", period_start("quote_time", minutes * MINUTE).alias("window_start")
    ).agg(*ohlc_aggregates())
    return start_upserts(
        candles.withColumn("quote_day", to_utc_date("window_start")),
        table,
        WINDOW_KEY,
        checkpoint,
        interval,
    )


def start_swing_alerts(
    spark: SparkSession,
    topic: MessageSource,
    table: str,
    checkpoint: str,
    interval: str | None = DEFAULT_INTERVAL,
    basis_points: int = 200,
    window: str = "1 hour",
    slide: str = "15 minutes",
) -> StreamingQuery:
    """Upsert alerts into `table` for sliding windows where a coin's high is at least `basis_points` above its low.

    A price range can only widen, so alerts are updated but never retracted, and duplicates have no effect.
    """
    ticks = select_typed_ticks(
        parse_quotes(topic.stream(spark), ["uuid", "symbol", "price"])
    )
    price_ranges = ticks.groupBy("coin", F.window("quote_time", window, slide)).agg(
        F.min("price").alias("low"), F.max("price").alias("high")
    )
    alerts = price_ranges.filter(
        differs_by_at_least("high", "low", basis_points)
    ).select(
        "coin",
        col("window.start").alias("window_start"),
        col("low").cast("double").alias("low_price"),
        col("high").cast("double").alias("high_price"),
        (ratio("high", "low") - 1).alias("swing"),
        to_utc_date("window.start").alias("quote_day"),
    )
    return start_upserts(alerts, table, WINDOW_KEY, checkpoint, interval)


def start_breakouts(
    spark: SparkSession,
    topic: MessageSource,
    archive: DataFrame,
    output: str,
    checkpoint: str,
    interval: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Aggregate ticks outside their coin's price range in `archive` into `<output>/breakouts`, by coin, day and side.

    The ranges are written to `<output>/ranges` on the first run and stay fixed across restarts.
    """
    ranges_table = StoredTable(spark, f"{output}/ranges")
    if not ranges_table.exists:
        ranges_table.add(
            select_typed_ticks(archive)
            .groupBy("coin")
            .agg(F.min("price").alias("low"), F.max("price").alias("high"))
        )
    range_lookup = Lookup.of(ranges_table.read(), "coin")
    ticks_with_range = range_lookup.join(
        _parse_ticks_with_digest(topic.stream(spark)),
        keys_like=select_typed_ticks(archive),
    )
    breakout_ticks = first_seen(
        ticks_with_range.filter("price not between low and high"), "digest"
    ).withColumn("side", expr("if(price > high, 'high', 'low')"))
    breakouts = breakout_ticks.groupBy("coin", by_day(), "side").agg(
        expr("double(if(side = 'high', max(high), min(low))) as archive_price"),
        F.min("quote_time").alias("first_time"),
        expr("double(if(side = 'high', max(price), min(price))) as extreme_price"),
        count("*").alias("n_ticks"),
    )
    return start_upserts(
        breakouts, f"{output}/breakouts", BREAKOUT_KEY, checkpoint, interval
    )


def latest_quote_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the whole topic and return the latest quote for each coin."""
    return StoredTable(
        spark, replay(spark, start_latest_quotes, RecordedTopic(data_dir))
    ).read()


def stream_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the whole topic and return five-minute candles, including late-arriving quotes."""
    return (
        StoredTable(spark, replay(spark, start_candles, RecordedTopic(data_dir)))
        .read()
        .drop("quote_day")
    )


def stream_swing_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the whole topic and return one-hour sliding windows with a price swing of two percent or more."""
    return (
        StoredTable(spark, replay(spark, start_swing_alerts, RecordedTopic(data_dir)))
        .read()
        .drop("quote_day")
    )


def stream_range_breakouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the whole topic and return daily breakouts from each coin's price range in the archive."""
    output = replay(
        spark, start_breakouts, RecordedTopic(data_dir), read_quotes(spark, data_dir)
    )
    return StoredTable(spark, f"{output}/breakouts").read()
