"""Ticks: quotes with a timestamp, a coin and a positive price. They are the input to all price analysis."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct, when

from quotelake.functions import ColumnOrName
from quotelake.functions.clock import HOUR, period_start, to_utc_date
from quotelake.functions.uuids import extract_uuid_timestamp
from quotelake.functions.values import DECIMAL_TYPE, parse_quote_field, is_amount, label
from quotelake.operators.tuning import prevent_filter_pushdown

TICK_ORDER = ("quote_time", "uuid", "price")


def by_day() -> Column:
    """Return the UTC date of a tick, aliased as `quote_day`."""
    return to_utc_date("quote_time").alias("quote_day")


def by_hour() -> Column:
    """Return the UTC hour of a tick, aliased as `hour_start`."""
    return period_start("quote_time", HOUR).alias("hour_start")


def parse_quote_fields(
    df: DataFrame, *fields: str, number_type: str = DECIMAL_TYPE
) -> DataFrame:
    """Parse the quote columns `fields` from raw strings into typed values."""
    return df.withColumns(
        {name: parse_quote_field(name, number_type) for name in fields}
    )


def select_raw_ticks(
    quotes: DataFrame, *extra: ColumnOrName, having: Column | None = None
) -> DataFrame:
    """Select `uuid`, `quote_time`, `coin`, the unparsed `price` and `extra` columns for ticks matching `having`.

    Strings shuffle and sort much faster than high-precision decimals. Quotes are not deduplicated,
    which saves a shuffle wherever duplicates can't affect the result.
    """
    has_price = is_amount("price", above_zero=True)
    coin = when(has_price if having is None else has_price & having, label("symbol"))
    parsed = quotes.select(
        "uuid",
        "price",
        *extra,
        extract_uuid_timestamp("uuid").alias("quote_time"),
        coin.alias("coin"),
    )
    return prevent_filter_pushdown(parsed, "quote_time", "coin").filter(
        "quote_time is not null and coin is not null"
    )


def select_typed_ticks(
    quotes: DataFrame, *extra: ColumnOrName, number_type: str = DECIMAL_TYPE
) -> DataFrame:
    """Like `select_raw_ticks`, but with `price` parsed as `number_type`."""
    return parse_quote_fields(
        select_raw_ticks(quotes, *extra), "price", number_type=number_type
    )


def distinct_ticks(
    quotes: DataFrame, *fields: str, number_type: str = DECIMAL_TYPE
) -> DataFrame:
    """Return deduplicated ticks with `price` and `fields` parsed. Assumes rows sharing a uuid are identical."""
    return parse_quote_fields(
        select_raw_ticks(quotes, *fields), "price", *fields, number_type=number_type
    ).distinct()


def latest_ticks(
    quotes: DataFrame, period: Column | None, *fields: str, having: Column | None = None
) -> DataFrame:
    """Return each coin's latest tick per `period` (overall if None), with `price` and `fields` parsed.

    Only quotes matching `having` are considered. Partial aggregation before the shuffle keeps hot
    keys from causing skew, and numbers are parsed only for the selected ticks.
    """
    candidates = select_raw_ticks(quotes, *fields, having=having)
    grouped = (
        candidates.groupBy("coin")
        if period is None
        else candidates.groupBy("coin", period)
    )
    latest = grouped.agg(F.max(struct(*TICK_ORDER, *fields)).alias("_tick"))
    return parse_quote_fields(
        latest.select("*", "_tick.*").drop("_tick"), "price", *fields
    )


def latest_market_caps(quotes: DataFrame, period: Column | None) -> DataFrame:
    """Return each coin's latest tick with a positive market cap per `period` (overall if None)."""
    return latest_ticks(
        quotes, period, "market_cap", having=is_amount("market_cap", above_zero=True)
    )


def ohlc_aggregates() -> list[Column]:
    """Return aggregate expressions for the open, high, low, close and count of deduplicated ticks."""
    tick = struct(*TICK_ORDER)
    prices = {
        "open": F.min(tick)["price"],
        "high": F.max("price"),
        "low": F.min("price"),
        "close": F.max(tick)["price"],
    }
    return [
        *(
            price.cast("double").alias(f"{name}_price")
            for name, price in prices.items()
        ),
        count("*").alias("n_ticks"),
    ]
