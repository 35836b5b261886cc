"""Per-tick trailing window statistics and as-of cross rates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, explode, lit, struct, when

from quotelake.functions.clock import HOUR, period_number, add_seconds
from quotelake.functions.values import DOUBLE_TYPE
from quotelake.operators.asof import fill_nearest_event
from quotelake.operators.ordered import (
    with_running_aggregates,
    running_max,
    running_min,
    running_sum,
)
from quotelake.operators.ticks import distinct_ticks
from quotelake.sources.tables import read_quotes
from quotelake.workspace import materialize_as_parquet


def trailing_statistics(quotes: DataFrame, hours: int = 24) -> DataFrame:
    """For each tick, compute its coin's tick count and mean, low and high price over the trailing `hours`.

    A sliding frame would rescan the whole window for every tick. To keep the cost linear, time is bucketed
    into window-length periods, so each window is a suffix of one period plus a prefix of the next: two running
    aggregates. Each tick is duplicated `hours` later so that both aggregates fall in the same partition.
    """
    is_tick = col("is_tick")
    timeline = (
        distinct_ticks(quotes, number_type=DOUBLE_TYPE)
        .withColumn("is_tick", explode(lit([True, False])))
        .withColumn("uuid", when(is_tick, col("uuid")))
        .withColumn(
            "quote_time",
            when(is_tick, col("quote_time")).otherwise(
                add_seconds("quote_time", hours * HOUR)
            ),
        )
        .withColumn("period", period_number("quote_time", hours * HOUR))
    )
    aggregates = {}
    for part, in_part in (("new", is_tick), ("old", ~is_tick)):
        price = when(in_part, col("price"))
        statistics = {
            "n": running_sum(in_part.cast("int")),
            "sum": running_sum(price),
            "low": running_min(price),
            "high": running_max(price),
        }
        aggregates |= {
            f"{part}_{name}": agg if part == "new" else agg.backwards()
            for name, agg in statistics.items()
        }
    return (
        with_running_aggregates(
            timeline, ["coin", "period"], ["quote_time", "is_tick"], **aggregates
        )
        .filter(is_tick)
        .selectExpr(
            "uuid",
            "coin",
            "quote_time",
            "price",
            "old_n + new_n as n_ticks",
            "(old_sum + new_sum) / (old_n + new_n) as mean_price",
            "least(old_low, new_low) as low_price",
            "greatest(old_high, new_high) as high_price",
        )
    )


def cross_rates(quotes: DataFrame, max_age_seconds: int = HOUR) -> DataFrame:
    """Divide each tick's price by the as-of price of the leader (the coin most often ranked first)."""
    ticks = materialize_as_parquet(
        distinct_ticks(quotes, "coin_rank", number_type=DOUBLE_TYPE)
    )
    leader = (
        ticks.filter("coin_rank = 1")
        .groupBy("coin")
        .count()
        .orderBy(desc("count"), "coin")
        .first()
    )
    leader_tick = when(
        col("coin") == lit(leader["coin"] if leader else None), struct("uuid", "price")
    )
    timeline = (
        ticks.drop("coin_rank")
        .filter(lit(leader is not None))
        .withColumn("event", leader_tick)
    )
    return fill_nearest_event(timeline, [], "quote_time", max_age_seconds).selectExpr(
        "uuid",
        "coin",
        "quote_time",
        "event.uuid as leader_uuid",
        "event.price as leader_price",
        "price / event.price as cross_rate",
    )


def moving_average_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's trailing 24-hour mean, low and high price at every tick."""
    return trailing_statistics(read_quotes(spark, data_dir))


def leader_cross_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each tick's price to units of the leading coin, using the leader's price as of that tick."""
    return cross_rates(read_quotes(spark, data_dir))
