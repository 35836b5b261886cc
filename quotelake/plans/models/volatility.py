"""Forecast each coin's next-day move (absolute log return) by regressing its log on historical volatility."""

import logging
import math
from dataclasses import replace
from datetime import date, timedelta

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    exp,
    greatest,
    lag,
    least,
    lit,
    log,
    percentile_approx,
    when,
)

from quotelake.operators.series import daily_offset_value, with_log_return
from quotelake.operators.ticks import by_day, latest_ticks
from quotelake.plans.models.linear import FIRST_TEST_DAY, LinearModel
from quotelake.sources.documents import REPORT_FILE, write_document
from quotelake.sources.tables import read_quotes
from quotelake.workspace import materialize, new_shared_dir

FEATURES = ("usual_move", "usual_hourly_move")

# Avoids log(0) when the price is unchanged.
_LOG_OFFSET = 0.001
# A close further than this from both previous closes is treated as a bad tick that reverts the next day.
_MAX_MOVE = math.log(3)
_log = logging.getLogger(__name__)


def _to_log_scale(move: Column) -> Column:
    return log(least(move, lit(_MAX_MOVE)) + _LOG_OFFSET)


def build_move_examples(quotes: DataFrame) -> DataFrame:
    """Build the features, `today_move` and `next_move` (if known) for each coin and day that has a return."""
    expanding_window = Window.partitionBy("coin").orderBy("quote_day")
    daily_returns = with_log_return(
        latest_ticks(quotes, by_day(), "change_1h"), daily_offset_value("price", -1)
    )
    move = F.abs("log_return")
    log_price = log("price")
    mean_log_move = avg(when(move.isNotNull(), _to_log_scale(move))).over(
        expanding_window
    )
    scaled_hourly_move = avg(
        F.abs(col("change_1h").cast("double")) / 100 * math.sqrt(24)
    ).over(expanding_window)
    return daily_returns.select(
        "coin",
        "quote_day",
        move.alias("today_move"),
        daily_offset_value(move, 1).alias("next_move"),
        mean_log_move.alias("usual_move"),
        when(scaled_hourly_move.isNotNull(), _to_log_scale(scaled_hourly_move))
        .otherwise(mean_log_move)
        .alias("usual_hourly_move"),
        (
            least(move, F.abs(log_price - lag(log_price, 2).over(expanding_window)))
            > _MAX_MOVE
        ).alias("looks_misread"),
    ).filter("today_move is not null")


def train_move_forecast(examples: DataFrame, model_dir: str) -> None:
    """Fit and save the model, adding the median residual to the intercept to minimise absolute error."""
    model = LinearModel()
    if not examples.isEmpty():
        label = _to_log_scale(col("next_move"))
        model = LinearModel.fit(
            LinearRegression(solver="normal", regParam=0.01), examples, FEATURES, label
        )
        median_residual = examples.agg(
            percentile_approx(label - model.score(), 0.5)
        ).first()[0]
        model = replace(model, intercept=model.intercept + median_residual)
    model.save(examples.sparkSession, model_dir)


def forecast_moves(examples: DataFrame, model_dir: str) -> DataFrame:
    """Add the saved model's `forecast_move`, falling back to `today_move` for bad ticks or an untrained model."""
    model = LinearModel.load(examples.sparkSession, model_dir)
    prediction = greatest(
        least(exp(model.score()) - _LOG_OFFSET, lit(_MAX_MOVE)), lit(0.0)
    )
    use_fallback = col("looks_misread") | lit(not model.weights)
    return examples.withColumn(
        "forecast_move", when(use_fallback, col("today_move")).otherwise(prediction)
    )


def backtest_move_forecast(
    quotes: DataFrame, model_dir: str, first_test_day: date = FIRST_TEST_DAY
) -> DataFrame:
    """Train on ticks before `first_test_day` and forecast from that day onwards.

    Save the model to `model_dir` with a report comparing its mean absolute error against two
    baselines: today's move and the median move of the training set.
    """
    examples = materialize(build_move_examples(quotes).filter("next_move is not null"))
    training = examples.filter(col("quote_day") < first_test_day - timedelta(days=1))
    train_move_forecast(training, model_dir)
    forecasts = forecast_moves(
        examples.filter(col("quote_day") >= first_test_day), model_dir
    )
    predictions = {
        "model_error": col("forecast_move"),
        "today_move_error": col("today_move"),
        "training_median_error": training.agg(
            percentile_approx("next_move", 0.5)
        ).scalar(),
    }
    errors = forecasts.agg(
        *(
            avg(F.abs(pred - col("next_move"))).alias(name)
            for name, pred in predictions.items()
        )
    )
    report = errors.first().asDict()
    write_document(quotes.sparkSession, model_dir, REPORT_FILE, report)
    _log.info("volatility model in %s: %s", model_dir, report)
    return forecasts.select(
        "coin", "quote_day", "today_move", "next_move", "forecast_move"
    )


def volatility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model to forecast each coin's next-day move and evaluate it on held-out days."""
    return backtest_move_forecast(
        read_quotes(spark, data_dir), new_shared_dir(spark, "volatility")
    )
