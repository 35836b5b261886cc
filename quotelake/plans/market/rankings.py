"""Daily market rankings: top movers, dominance and top-N turnover."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when, zeroifnull

from quotelake.functions.values import is_percent, is_rank
from quotelake.operators.lookup import Lookup
from quotelake.operators.ordered import with_running_aggregates, running_sum
from quotelake.operators.ticks import by_day, latest_market_caps, latest_ticks
from quotelake.operators.top import top_n_per_group
from quotelake.sources.tables import read_quotes
from quotelake.workspace import materialize


def find_top_movers(quotes: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's top gainers and losers by their latest reported 24-hour change."""
    closes = latest_ticks(
        quotes, by_day(), "change_24h", having=is_percent("change_24h")
    )
    movers = closes.filter("change_24h != 0").withColumn(
        "side", expr("if(change_24h > 0, 'gainer', 'loser')")
    )
    top_movers = top_n_per_group(
        movers, ["quote_day", "side"], [F.abs("change_24h").desc(), "coin"], top_n
    )
    return top_movers.selectExpr(
        "quote_day",
        "side",
        "place",
        "coin",
        "double(change_24h) as change_24h",
        "double(price) as price",
    )


def measure_dominance(quotes: DataFrame) -> DataFrame:
    """Rank each day's coins by market cap, with their market shares and the day's Herfindahl index.

    A daily partition contains every coin, so it is split into market cap ranges that are sorted independently.
    """
    market_caps = latest_market_caps(quotes, by_day()).selectExpr(
        "quote_day", "coin", "market_cap", "double(market_cap) as size"
    )
    market_caps = materialize(market_caps)
    daily_totals = market_caps.groupBy("quote_day").agg(
        F.sum("size").alias("total"), expr("sum(size * size) as squares")
    )
    sort_keys = [-col("market_cap"), "coin"]
    ranked = with_running_aggregates(
        market_caps,
        ["quote_day"],
        sort_keys,
        place=running_sum(lit(1)),
        so_far=running_sum("size"),
    )
    return (
        Lookup.of(daily_totals, "quote_day")
        .join(ranked, keys_like=market_caps)
        .selectExpr(
            "quote_day",
            "coin",
            "size as market_cap",
            "place",
            "size / total as market_share",
            "least(so_far / total, 1) as cumulative_share",
            "squares / (total * total) as concentration",
        )
    )


def find_turnover(quotes: DataFrame, top_n: int = 20) -> DataFrame:
    """Return coins that entered or left ranks 1 to `top_n` between consecutive days that both have such ranks."""
    ranks = latest_ticks(quotes, by_day(), "coin_rank", having=is_rank("coin_rank"))
    ranks = materialize(ranks.select("coin", "quote_day", "coin_rank"))
    # Emit each rank twice: as `coin_rank` on its own day and as `previous_rank` on the next.
    stacked_ranks = ranks.selectExpr(
        "coin",
        "stack(2, quote_day, coin_rank, null, quote_day + 1, null, coin_rank) as (quote_day, coin_rank, previous_rank)",
    )
    is_member = zeroifnull("coin_rank").between(1, top_n)
    was_member = zeroifnull("previous_rank").between(1, top_n)
    days = stacked_ranks.groupBy("quote_day").agg(
        (F.max(is_member) & F.max(was_member)).alias("is_compared")
    )
    rank_pairs = stacked_ranks.groupBy("quote_day", "coin").agg(
        F.max("coin_rank").alias("coin_rank"),
        F.max("previous_rank").alias("previous_rank"),
    )
    membership_changes = Lookup.of(days.filter("is_compared"), "quote_day").join(
        rank_pairs.filter(is_member != was_member), "semi"
    )
    movement = when(is_member, "entered").otherwise("left").alias("movement")
    return membership_changes.select(
        "quote_day", "coin", movement, "coin_rank", "previous_rank"
    )


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each day's ten biggest gainers and losers."""
    return find_top_movers(read_quotes(spark, data_dir))


def market_dominance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each coin's daily market share and the overall market concentration."""
    return measure_dominance(read_quotes(spark, data_dir))


def top20_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the coins that entered or left the top 20 from one day to the next."""
    return find_turnover(read_quotes(spark, data_dir))
