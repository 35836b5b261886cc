"""Market-wide aggregates for dashboards."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    expr,
    lit,
    pmod,
    stddev_samp,
    weekday,
    when,
)

from quotelake.functions.clock import DAY, HOUR, period_number, to_utc_date
from quotelake.functions.values import is_percent
from quotelake.operators.medians import median_bounds
from quotelake.operators.series import hourly_returns
from quotelake.operators.ticks import by_day, by_hour, latest_ticks
from quotelake.sources.tables import read_quotes
from quotelake.workspace import materialize


def measure_breadth(quotes: DataFrame) -> DataFrame:
    """Compute hourly up/down/flat counts, median change and advance-decline line from the latest reported changes."""
    changes = latest_ticks(
        quotes, by_hour(), "change_1h", having=is_percent("change_1h")
    )
    histogram = materialize(changes.groupBy("hour_start", "change_1h").count())
    conditions = {"n_up": "> 0", "n_down": "< 0", "n_flat": "= 0"}
    counts = histogram.groupBy("hour_start").agg(
        *(
            expr(f"sum(if(change_1h {condition}, count, 0))").alias(name)
            for name, condition in conditions.items()
        )
    )
    # The unpartitioned window is safe: it holds only one row per calendar hour.
    advance_decline = F.sum(col("n_up") - col("n_down")).over(
        Window.orderBy("hour_start")
    )
    median = (col("lower").cast("double") + col("upper").cast("double")) / 2
    hourly_stats = counts.join(
        median_bounds(histogram, ["hour_start"], "change_1h", "count"), "hour_start"
    )
    return hourly_stats.select(
        "hour_start",
        *conditions,
        median.alias("median_change"),
        advance_decline.alias("advance_decline"),
    )


def roll_up_tiers(quotes: DataFrame) -> DataFrame:
    """Summarise the daily closing ticks by day and rank tier, with subtotals marked `all`."""
    tier = (
        when(col("coin_rank").isNull(), "unranked")
        .when(col("coin_rank") <= 20, "top20")
        .when(col("coin_rank") <= 1_000, "mid")
        .otherwise("small")
    )
    metrics = ("market_cap", "volume_24h", "change_24h")
    closes = latest_ticks(quotes, by_day(), "coin_rank", *metrics).select(
        "coin",
        col("quote_day").cast("string"),
        tier.alias("tier"),
        *(col(name).cast("double") for name in metrics),
    )
    weight = when(
        col("change_24h").isNotNull() & (col("market_cap") > 0), col("market_cap")
    )
    cube = closes.cube("quote_day", "tier").agg(
        count("*").alias("n_closes"),
        count_distinct("coin").alias("n_coins"),
        F.sum("volume_24h").alias("total_volume"),
        avg("market_cap").alias("mean_market_cap"),
        (F.sum(weight * col("change_24h")) / F.sum(weight)).alias("weighted_change"),
    )
    return cube.fillna("all", ["quote_day", "tier"])


def profile_weekly_seasonality(quotes: DataFrame) -> DataFrame:
    """Aggregate hourly returns across all coins by UTC day of week (Monday = 1) and hour of day."""
    day_of_week = (weekday(to_utc_date("hour_start")) + 1).alias("day_of_week")
    hour_of_day = (
        pmod(period_number("hour_start", HOUR), lit(DAY // HOUR))
        .cast("int")
        .alias("hour_of_day")
    )
    return (
        hourly_returns(quotes)
        .groupBy(day_of_week, hour_of_day)
        .agg(
            count("*").alias("n_returns"),
            count_distinct("coin").alias("n_coins"),
            avg(F.abs("log_return")).alias("mean_abs_return"),
            avg((col("log_return") > 0).cast("double")).alias("up_share"),
            stddev_samp("log_return").alias("return_stddev"),
        )
    )


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of advancing and declining coins per hour."""
    return measure_breadth(read_quotes(spark, data_dir))


def rank_tier_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise market cap, liquidity and performance by day and rank tier."""
    return roll_up_tiers(read_quotes(spark, data_dir))


def hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report price volatility by hour of the week."""
    return profile_weekly_seasonality(read_quotes(spark, data_dir))
