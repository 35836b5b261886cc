"""Hourly and daily time series per coin.

A series has at most one row per calendar period, regardless of how often the coin was quoted, so
windows partitioned only by coin stay small.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import datediff, lead, log, unix_seconds, when

from quotelake.functions import ColumnOrName
from quotelake.functions.clock import HOUR
from quotelake.functions.values import ratio
from quotelake.operators.ticks import by_day, by_hour, latest_ticks
from quotelake.operators.tuning import prevent_filter_pushdown


def hourly_offset_value(value: ColumnOrName, offset: int) -> Column:
    """Return the coin's `value` in the previous (`offset` -1) or next (1) hour, or null if that hour is missing."""
    window = Window.partitionBy("coin").orderBy("hour_start")
    gap = unix_seconds(lead("hour_start", offset).over(window)) - unix_seconds(
        "hour_start"
    )
    return when(gap == offset * HOUR, lead(value, offset).over(window))


def daily_offset_value(value: ColumnOrName, offset: int) -> Column:
    """Return the coin's `value` on the previous (`offset` -1) or next (1) day, or null if that day is missing."""
    window = Window.partitionBy("coin").orderBy("quote_day")
    gap = datediff(lead("quote_day", offset).over(window), "quote_day")
    return when(gap == offset, lead(value, offset).over(window))


def hourly_closes(quotes: DataFrame) -> DataFrame:
    """Return the exact `price` of each coin's last tick per `hour_start`."""
    return latest_ticks(quotes, by_hour()).select("coin", "hour_start", "price")


def hourly_returns(quotes: DataFrame) -> DataFrame:
    """Compute `log_return` per coin and `hour_start`, where the previous hour also has a close."""
    returns = with_log_return(hourly_closes(quotes), hourly_offset_value("price", -1))
    return returns.filter("log_return is not null").select(
        "coin", "hour_start", "log_return"
    )


def daily_returns(quotes: DataFrame) -> DataFrame:
    """Compute `log_return` per coin and `quote_day`, where the previous day also has a close."""
    returns = with_log_return(
        latest_ticks(quotes, by_day()), daily_offset_value("price", -1)
    )
    return returns.filter("log_return is not null").select(
        "coin", "quote_day", "log_return"
    )


def with_log_return(closes: DataFrame, previous_price: Column) -> DataFrame:
    """Add the `log_return` of `price` relative to `previous_price`, which may be a window expression."""
    returns = closes.withColumn("_previous", previous_price).withColumn(
        "log_return", log(ratio("price", "_previous"))
    )
    return prevent_filter_pushdown(returns.drop("_previous"), "log_return")
