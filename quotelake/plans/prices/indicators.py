"""EWMA-based technical indicators on hourly closes. Missing hours are skipped and the averages never reset."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, row_number, unix_seconds, when

from quotelake.functions.values import SCALE_FACTOR, to_unscaled
from quotelake.operators.series import hourly_closes
from quotelake.operators.smoothing import EwmaSpec, with_ewma
from quotelake.sources.tables import read_quotes


def moving_average_convergence(
    quotes: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9
) -> DataFrame:
    """Compute the fast and slow EMAs of the closes and the MACD signal line (the EMA of their difference).

    An EMA is linear, so the signal line can be computed by smoothing each EMA again and subtracting.
    """
    closes = hourly_closes(quotes).selectExpr(
        "coin", "unix_seconds(hour_start) as second", "double(price) as close_price"
    )
    ema_specs = [
        EwmaSpec(f"ema_{span}", "close_price", 2 / (span + 1)) for span in (fast, slow)
    ]
    signal_specs = [
        EwmaSpec(f"signal_{span}", f"ema_{span}", 2 / (signal + 1))
        for span in (fast, slow)
    ]
    return with_ewma(closes, "coin", "second", ema_specs + signal_specs).selectExpr(
        "coin",
        "timestamp_seconds(second) as hour_start",
        "close_price",
        f"ema_{fast}",
        f"ema_{slow}",
        f"signal_{fast} - signal_{slow} as macd_signal",
    )


def relative_strength_index(quotes: DataFrame, periods: int = 14) -> DataFrame:
    """Compute Wilder's RSI from smoothed gains and losses, each seeded with a simple average."""
    coin_window = Window.partitionBy("coin").orderBy("hour_start")
    change = (to_unscaled("price") - lag(to_unscaled("price")).over(coin_window)).cast(
        "double"
    ) / SCALE_FACTOR
    changes = hourly_closes(quotes).withColumns(
        {"change": change, "change_no": row_number().over(coin_window) - 1}
    )

    def build_seeded_move(sign: int) -> Column:
        move = when(sign * col("change") > 0, F.abs("change")).otherwise(0.0)
        return when(
            col("change_no") == periods, F.sum(move).over(coin_window) / periods
        ).otherwise(move)

    gains_and_losses = (
        changes.withColumns(
            {"gain": build_seeded_move(1), "loss": build_seeded_move(-1)}
        )
        .filter(col("change_no") >= periods)
        .select("coin", unix_seconds("hour_start").alias("second"), "gain", "loss")
    )
    ema_specs = [
        EwmaSpec(f"average_{name}", name, 1 / periods) for name in ("gain", "loss")
    ]
    return with_ewma(gains_and_losses, "coin", "second", ema_specs).selectExpr(
        "coin",
        "timestamp_seconds(second) as hour_start",
        "average_gain",
        "average_loss",
        "100 * try_divide(average_gain, average_gain + average_loss) as rsi",
    )


def trend_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's 12- and 26-hour EMAs and MACD signal line."""
    return moving_average_convergence(read_quotes(spark, data_dir))


def relative_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-hour relative strength index to identify overbought and oversold coins."""
    return relative_strength_index(read_quotes(spark, data_dir))
