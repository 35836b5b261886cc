"""Market indices weighted by market cap."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    greatest,
    lit,
    product,
)

from quotelake.functions.values import ratio
from quotelake.operators.lookup import Lookup
from quotelake.operators.ticks import by_day, latest_market_caps, latest_ticks
from quotelake.operators.top import top_n_per_group
from quotelake.sources.tables import read_quotes
from quotelake.workspace import materialize


def _largest_per_day(coins: DataFrame, top_n: int) -> DataFrame:
    return top_n_per_group(coins, ["quote_day"], [desc("market_cap"), "coin"], top_n)


def compute_chain_linked_index(
    quotes: DataFrame, n_constituents: int = 20, base_level: float = 1_000.0
) -> DataFrame:
    """Compound the daily returns of the previous day's largest coins. Unquoted constituents have a zero return."""
    closes = materialize(
        latest_ticks(quotes, by_day(), "market_cap").select(
            "quote_day", "coin", "price", "market_cap"
        )
    )
    constituents = _largest_per_day(
        closes.filter("market_cap > 0"), n_constituents
    ).selectExpr(
        "quote_day + 1 as quote_day",
        "coin",
        "price as bought_at",
        "double(market_cap) as weight",
    )
    baskets = Lookup.of(constituents, "quote_day", "coin")
    basket_totals = baskets.table.groupBy("quote_day").agg(
        count("*").alias("n_members"), F.sum("weight").alias("invested")
    )
    daily_gains = (
        baskets.join(closes, "left")
        .groupBy("quote_day")
        .agg(
            count("weight").alias("n_quoted"),
            F.sum(col("weight") * (ratio("price", "bought_at") - 1)).alias("gained"),
        )
    )
    daily_growth = daily_gains.join(basket_totals, "quote_day", "left").selectExpr(
        "quote_day",
        "int(coalesce(n_members, 0)) as n_members",
        "int(coalesce(n_members - n_quoted, 0)) as n_unquoted",
        "1 + coalesce(gained / invested, 0) as growth",
    )
    # The unpartitioned window is safe: it holds only one row per calendar day.
    return daily_growth.withColumn(
        "index_level", base_level * product("growth").over(Window.orderBy("quote_day"))
    )


def compute_capped_weights(quotes: DataFrame, max_weight: float = 0.1) -> DataFrame:
    """Compute daily market cap weights, capped at `max_weight` and rescaled to sum to 1.

    Excess weight is redistributed without iteration. If the j largest coins are at the limit, the others
    share 1 - j * limit proportionally, and the correct j maximizes their scale factor. Only the
    `1 / max_weight` largest coins can reach the limit, so the rest are aggregated into one bucket.
    """
    market_caps = materialize(
        latest_market_caps(quotes, by_day()).selectExpr(
            "quote_day", "coin", "double(market_cap) as market_cap"
        )
    )
    max_capped_coins = math.ceil(1 / max_weight)
    top_coins = Lookup.of(
        _largest_per_day(market_caps, max_capped_coins).drop("market_cap"),
        "quote_day",
        "coin",
    )
    rank_buckets = (
        top_coins.join(market_caps, "left")
        .groupBy(
            "quote_day", coalesce("place", lit(max_capped_coins + 1)).alias("place")
        )
        .agg(F.sum("market_cap").alias("size"), count("*").alias("n_coins"))
    )
    day_window = Window.partitionBy("quote_day")
    rank_buckets = rank_buckets.withColumns(
        {
            "limit": greatest(lit(max_weight), 1 / F.sum("n_coins").over(day_window)),
            "from_here": F.sum("size").over(day_window.orderBy(desc("place"))),
        }
    )
    scale_factors = rank_buckets.groupBy("quote_day", "limit").agg(
        F.max("from_here").alias("total"),
        expr("max((1 - (place - 1) * `limit`) / from_here) as scale"),
    )
    return (
        Lookup.of(scale_factors, "quote_day")
        .join(market_caps)
        .selectExpr(
            "quote_day",
            "coin",
            "market_cap",
            "market_cap / total as raw_weight",
            "least(`limit`, scale * market_cap) as capped_weight",
        )
    )


def cap_weighted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chain-linked index of the 20 largest coins, rebalanced daily."""
    return compute_chain_linked_index(read_quotes(spark, data_dir))


def capped_index_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily weights of a total market index with each coin capped at 10%."""
    return compute_capped_weights(read_quotes(spark, data_dir))
