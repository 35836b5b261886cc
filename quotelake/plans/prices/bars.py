"""Resample irregular ticks into daily OHLC bars, hourly prices and daily time-weighted average prices."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    explode,
    greatest,
    lead,
    least,
    lit,
    sequence,
    struct,
    timestamp_micros,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
    zeroifnull,
)

from quotelake.functions.clock import DAY, HOUR, MICROS_PER_SECOND, to_utc_date
from quotelake.functions.values import DOUBLE_TYPE
from quotelake.operators.ordered import with_running_aggregates, running_min
from quotelake.operators.series import daily_offset_value
from quotelake.operators.ticks import (
    TICK_ORDER,
    by_day,
    by_hour,
    ohlc_aggregates,
    distinct_ticks,
    select_typed_ticks,
    parse_quote_fields,
)
from quotelake.sources.stored import StoredTable
from quotelake.sources.tables import read_quotes
from quotelake.workspace import new_shared_dir


def update_daily_bars(
    quotes: DataFrame, path: str, late_days: Sequence[date] | None = None
) -> DataFrame:
    """Update the daily bars table at `path` from `quotes` and return it.

    If `late_days` (the days with late-arriving quotes) is given, recompute and overwrite only those
    days and the day after each, whose `day_change` depends on the updated close.
    """
    ticks = select_typed_ticks(
        quotes, "market_cap", "volume_24h", number_type=DOUBLE_TYPE
    ).select("*", by_day())
    days_to_overwrite = None
    if late_days is not None:
        days_to_overwrite = _with_adjacent_days(late_days, 1)
        ticks = ticks.filter(
            col("quote_day").isin(*_with_adjacent_days(days_to_overwrite, -1))
        )
    last_tick = F.max(struct(*TICK_ORDER, "market_cap", "volume_24h"))
    bars = (
        ticks.distinct()
        .groupBy("coin", "quote_day")
        .agg(
            *ohlc_aggregates(),
            last_tick["market_cap"].alias("market_cap"),
            last_tick["volume_24h"].alias("volume_24h")
        )
    )
    bars = parse_quote_fields(
        bars, "market_cap", "volume_24h", number_type=DOUBLE_TYPE
    ).withColumn(
        "day_change", col("close_price") / daily_offset_value("close_price", -1) - 1
    )
    table = StoredTable(quotes.sparkSession, path)
    table.replace(bars, days_to_overwrite)
    return table.read()


def _with_adjacent_days(days: Sequence[date], offset: int) -> list[date]:
    return sorted({*days, *(day + timedelta(days=offset) for day in days)})


def resample_hourly(quotes: DataFrame, max_fill_hours: int = 24) -> DataFrame:
    """Return each coin's hourly closes, forward-filling gaps for up to `max_fill_hours`."""
    closes = (
        distinct_ticks(quotes, number_type=DOUBLE_TYPE)
        .groupBy("coin", by_hour())
        .agg(*ohlc_aggregates())
    )
    epoch_seconds = unix_seconds("hour_start")
    gap_hours = (
        lead(epoch_seconds).over(Window.partitionBy("coin").orderBy("hour_start"))
        - epoch_seconds
    ) / HOUR - 1
    fill_spans = closes.withColumn(
        "span", least(zeroifnull(gap_hours).cast("int"), lit(max_fill_hours))
    )
    hours_carried = col("hours_carried")
    return fill_spans.withColumn(
        "hours_carried", explode(sequence(lit(0), "span"))
    ).select(
        "coin",
        timestamp_seconds(epoch_seconds + hours_carried * HOUR).alias("hour_start"),
        col("close_price").alias("price"),
        hours_carried,
        when(hours_carried == 0, col("n_ticks")).otherwise(0).alias("n_ticks"),
    )


def weight_by_time(quotes: DataFrame, max_hold_seconds: int = HOUR) -> DataFrame:
    """Compute each coin's daily mean price, weighted by time to the next tick (at most `max_hold_seconds`)."""
    last_price = F.max(struct("uuid", "price"))["price"].alias("price")
    deduplicated = (
        select_typed_ticks(quotes, number_type=DOUBLE_TYPE)
        .groupBy("coin", "quote_time")
        .agg(last_price)
    )
    next_tick_micros = running_min(
        unix_micros("quote_time"), include_own_row=False
    ).backwards()
    with_next_tick = with_running_aggregates(
        deduplicated, ["coin"], ["quote_time"], next=next_tick_micros
    )
    start_micros = unix_micros("quote_time")
    intervals = with_next_tick.withColumn(
        "end", least("next", start_micros + max_hold_seconds * MICROS_PER_SECOND)
    )

    days = sequence(
        unix_date(to_utc_date("quote_time")),
        unix_date(to_utc_date(timestamp_micros(col("end") - 1))),
    )
    day_start_micros = col("day").cast("long") * DAY * MICROS_PER_SECOND
    duration_micros = least(
        "end", day_start_micros + DAY * MICROS_PER_SECOND
    ) - greatest(start_micros, day_start_micros)
    return (
        intervals.withColumn("day", explode(days))
        .groupBy("coin", date_from_unix_date("day").alias("quote_day"))
        .agg(
            (F.sum(duration_micros) / MICROS_PER_SECOND).alias("covered_seconds"),
            (F.sum(duration_micros * col("price")) / F.sum(duration_micros)).alias(
                "weighted_price"
            ),
        )
    )


def daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of daily OHLC bars per coin, with closing market cap, volume and daily change."""
    return update_daily_bars(
        read_quotes(spark, data_dir), new_shared_dir(spark, "bars")
    )


def hourly_price_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each coin to one price per hour, forward-filling gaps for up to a day."""
    return resample_hourly(read_quotes(spark, data_dir))


def daily_time_weighted_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's daily time-weighted average price (TWAP), which isn't biased by crawl frequency."""
    return weight_by_time(read_quotes(spark, data_dir))
