"""Per-coin risk metrics: realized volatility, maximum drawdown and volume spikes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    min_by,
    size,
    sort_array,
    sqrt,
    struct,
    unix_date,
    unix_micros,
    when,
)

from quotelake.functions.clock import to_utc_date
from quotelake.functions.values import is_amount, ratio, weighted_sum
from quotelake.operators.ordered import (
    SLICE_COLUMN,
    with_running_aggregates,
    running_max,
)
from quotelake.operators.series import hourly_returns
from quotelake.operators.ticks import TICK_ORDER, by_day, distinct_ticks, latest_ticks
from quotelake.sources.tables import read_quotes


def measure_volatility(quotes: DataFrame) -> DataFrame:
    """Compute realized and downside volatility per coin and day as the root sum of squared hourly log returns."""
    log_return = col("log_return")
    return (
        hourly_returns(quotes)
        .groupBy("coin", to_utc_date("hour_start").alias("quote_day"))
        .agg(
            count("*").alias("n_returns"),
            sqrt(F.sum(log_return * log_return)).alias("volatility"),
            sqrt(
                F.sum(when(log_return < 0, log_return * log_return).otherwise(0.0))
            ).alias("downside_volatility"),
            F.min(log_return).alias("worst_return"),
        )
    )


def find_max_drawdowns(quotes: DataFrame) -> DataFrame:
    """Return each coin's maximum drawdown with its peak, trough and recovery time.

    A price has recovered when it equals the running maximum again. Each slice yields its own maximum
    drawdown and its first time at the running maximum, which resolves unrecovered drawdowns from earlier slices.
    """
    running_peak = running_max(
        struct("price", (-unix_micros("quote_time")).alias("earliness"))
    )
    ticks_with_peak = with_running_aggregates(
        distinct_ticks(quotes), ["coin"], TICK_ORDER, peak=running_peak
    )

    time_at_peak = when(col("price") == col("peak.price"), col("quote_time"))
    rest_of_slice_window = Window.partitionBy("coin", SLICE_COLUMN).orderBy(
        *map(desc, TICK_ORDER)
    )
    drawdown = struct(
        ratio("price", "peak.price").alias("kept"), *TICK_ORDER, "peak", "recovery"
    )
    slice_drawdowns = (
        ticks_with_peak.withColumn(
            "recovery", F.min(time_at_peak).over(rest_of_slice_window)
        )
        .groupBy("coin", SLICE_COLUMN)
        .agg(
            F.min(when(time_at_peak.isNull(), drawdown)).alias("fall"),
            F.min(time_at_peak).alias("first_high"),
        )
    )
    later_slices_window = (
        Window.partitionBy("coin")
        .orderBy(desc(SLICE_COLUMN))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    max_drawdowns = (
        slice_drawdowns.withColumn(
            "recovery_time",
            coalesce("fall.recovery", F.min("first_high").over(later_slices_window)),
        )
        .groupBy("coin")
        .agg(
            F.min("fall").alias("fall"),
            min_by("recovery_time", "fall").alias("recovery_time"),
        )
    )
    return max_drawdowns.selectExpr(
        "coin",
        "coalesce(1 - fall.kept, 0) as max_drawdown",
        "timestamp_micros(-fall.peak.earliness) as peak_time",
        "double(fall.peak.price) as peak_price",
        "fall.quote_time as trough_time",
        "double(fall.price) as trough_price",
        "recovery_time",
    )


def find_volume_spikes(
    quotes: DataFrame, lookback_days: int = 7, min_days: int = 3, factor: int = 2
) -> DataFrame:
    """Find days when a coin's closing volume is at least `factor` times its median over the prior `lookback_days`."""
    volumes = latest_ticks(
        quotes, by_day(), "volume_24h", having=is_amount("volume_24h")
    )
    lookback_window = (
        Window.partitionBy("coin")
        .orderBy(unix_date("quote_day"))
        .rangeBetween(-lookback_days, -1)
    )
    with_history = volumes.withColumn(
        "recent", sort_array(collect_list("volume_24h").over(lookback_window))
    )
    with_history = with_history.filter(size("recent") >= min_days).withColumns(
        {
            "lower": expr("get(recent, int((size(recent) - 1) / 2))"),
            "upper": expr("get(recent, int(size(recent) / 2))"),
        }
    )
    volume = col("volume_24h").cast("double")
    baseline = expr("(double(lower) + upper) / 2")
    meets_threshold = (
        weighted_sum((2, "volume_24h"), (-factor, "lower"), (-factor, "upper")) >= 0
    )
    is_spike = (col("upper") > 0) & meets_threshold
    return with_history.filter(is_spike).select(
        "coin",
        "quote_day",
        volume,
        baseline.alias("baseline_volume"),
        size("recent").alias("n_days"),
        (volume / baseline).alias("spike_ratio"),
    )


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's daily realized volatility from its hourly returns."""
    return measure_volatility(read_quotes(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each coin's maximum drawdown and its recovery time."""
    return find_max_drawdowns(read_quotes(spark, data_dir))


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a coin's trading volume was at least twice its trailing median."""
    return find_volume_spikes(read_quotes(spark, data_dir))
