"""Logistic regression on recent returns to predict whether a coin's price will rise in the next hour."""

import logging
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    exp,
    expr,
    greatest,
    least,
    lit,
    tanh,
    zeroifnull,
)

from quotelake.functions.clock import HOUR, add_seconds, to_utc_date
from quotelake.operators.ordered import magnitude_slice
from quotelake.operators.series import hourly_offset_value, with_log_return
from quotelake.operators.ticks import by_hour, latest_ticks
from quotelake.plans.models.linear import FIRST_TEST_DAY, LinearModel
from quotelake.sources.documents import REPORT_FILE, write_document
from quotelake.sources.tables import read_quotes
from quotelake.workspace import materialize, new_shared_dir

FEATURES = ("move", "move_before", "stated_move", "stood_still")

_TYPICAL_MOVE = 0.01
_MAX_LOG_ODDS = 30.0
_log = logging.getLogger(__name__)


def build_direction_examples(quotes: DataFrame) -> DataFrame:
    """Build features for each coin and hour with a return. The `went_up` label is null if the next hour is missing."""

    def scale_return(hourly_return: Column) -> Column:
        """Scale a return and bound it with tanh, so a bad price has no more influence than a large real move."""
        return tanh(zeroifnull(hourly_return) / _TYPICAL_MOVE)

    hourly_ticks = with_log_return(
        latest_ticks(quotes, by_hour(), "change_1h"), hourly_offset_value("price", -1)
    )
    return hourly_ticks.filter("log_return is not null").select(
        "coin",
        "hour_start",
        "log_return",
        (hourly_offset_value("log_return", 1) > 0).alias("went_up"),
        scale_return(col("log_return")).alias("move"),
        scale_return(hourly_offset_value("log_return", -1)).alias("move_before"),
        scale_return(col("change_1h").cast("double") / 100).alias("stated_move"),
        (col("log_return") == 0).cast("double").alias("stood_still"),
    )


def train_direction(examples: DataFrame, model_dir: str) -> None:
    """Fit and save the model. Unless both classes are present, the saved model always predicts a probability of 0.5."""
    model = LinearModel()
    if examples.agg(F.min("went_up") != F.max("went_up")).first()[0]:
        model = LinearModel.fit(
            LogisticRegression(regParam=0.001, tol=1e-4),
            examples,
            FEATURES,
            col("went_up"),
        )
    model.save(examples.sparkSession, model_dir)


def predict_direction(examples: DataFrame, model_dir: str) -> DataFrame:
    """Add `up_probability` using the model saved in `model_dir`."""
    score = LinearModel.load(examples.sparkSession, model_dir).score()
    log_odds = greatest(least(score, lit(_MAX_LOG_ODDS)), lit(-_MAX_LOG_ODDS))
    return examples.withColumn("up_probability", 1 / (1 + exp(-log_odds)))


def area_under_roc(
    predictions: DataFrame, *score_columns: str
) -> dict[str, float | None]:
    """Compute the ROC AUC of each score column against `went_up`. Scores within 0.1% of each other may count as tied."""
    scores = predictions.unpivot("went_up", list(score_columns), "score", "value")
    bins = scores.groupBy(
        "score", magnitude_slice("value", resolution=1_000).alias("bin")
    ).agg(
        count_if("went_up").cast("double").alias("ups"),
        count_if(~col("went_up")).cast("double").alias("downs"),
    )
    negatives_below = (
        F.sum("downs").over(Window.partitionBy("score").orderBy("bin"))
        - col("downs") / 2
    )
    auc_by_score = (
        bins.withColumn("beaten", negatives_below)
        .groupBy("score")
        .agg(expr("try_divide(sum(ups * beaten), sum(ups) * sum(downs))"))
    )
    return dict.fromkeys(score_columns) | dict(auc_by_score.collect())


def backtest_direction(
    quotes: DataFrame, model_dir: str, first_test_day: date = FIRST_TEST_DAY
) -> DataFrame:
    """Train on the ticks before `first_test_day` and predict the hours from that day onward.

    Writes the model to `model_dir`, along with a report comparing its AUC to a momentum baseline
    that expects the last return to continue.
    """
    examples = materialize(
        build_direction_examples(quotes).filter("went_up is not null")
    )
    train_direction(
        examples.filter(to_utc_date(add_seconds("hour_start", HOUR)) < first_test_day),
        model_dir,
    )
    predictions = predict_direction(
        examples.filter(to_utc_date("hour_start") >= first_test_day), model_dir
    )
    auc_by_score = area_under_roc(predictions, "up_probability", "log_return")
    report = {
        "model_auc": auc_by_score["up_probability"],
        "last_return_auc": auc_by_score["log_return"],
    }
    write_document(quotes.sparkSession, model_dir, REPORT_FILE, report)
    _log.info("direction model in %s: %s", model_dir, report)
    return predictions.select("coin", "hour_start", "went_up", "up_probability")


def next_hour_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model of the probability that a price rises in the next hour, and evaluate it on held-out days."""
    return backtest_direction(
        read_quotes(spark, data_dir), new_shared_dir(spark, "direction")
    )
