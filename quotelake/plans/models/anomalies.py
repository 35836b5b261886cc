"""Anomaly scores for ticks whose price, market cap, volume and rank are inconsistent or stale.

Each feature is a log-scale deviation from the coin's daily baseline. The model is the covariance
matrix of these deviations over inlier ticks, and the score is the Mahalanobis distance. Price and
market cap rising together is therefore normal, while either one rising alone is anomalous.

A stale page yields normal-looking values that never change, so the score also includes a staleness term:
how unlikely it is that a collector observed the same price and volume so many times in a row.
"""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    lit,
    log,
    percentile_approx,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from quotelake.functions.uuids import extract_uuid_node
from quotelake.functions.values import DOUBLE_TYPE
from quotelake.operators.lookup import Lookup
from quotelake.operators.runs import with_run_numbers
from quotelake.operators.ticks import by_day, distinct_ticks
from quotelake.sources.documents import MODEL_FILE, read_document, write_document
from quotelake.sources.tables import read_quotes
from quotelake.workspace import materialize_as_parquet, new_shared_dir

# Supply is the number of coins implied by price and market cap, and should be nearly constant. Ranks are
# offset so that a swap between ranks 1 and 2 does not count as a doubling.
FEATURE_EXPRESSIONS = {
    "price": "ln(price)",
    "supply": "ln(market_cap) - ln(price)",
    "volume": "ln(volume_24h)",
    "rank": "ln(coin_rank + 10)",
}
ANOMALY_THRESHOLD = 15.0

_RUN_KEY = ("collector", "coin", "run_no")
# Even a volatile coin can report the same values twice in a row.
_MIN_REPEAT_PROBABILITY = 0.01
# A run with this probability reaches the anomaly threshold on staleness alone.
_STALE_PROBABILITY = 0.002
_INLIER_FRACTION = 0.99
# Source pages show few significant digits, so assume at least 0.5% noise in every feature.
_NOISE_FLOOR = 0.005
_SKETCH_ACCURACY = 1_000


def tick_deviations(quotes: DataFrame) -> DataFrame:
    """Return each tick's `FEATURE_EXPRESSIONS` minus the coin's baseline, and its run's staleness (`stillness`).

    The baseline is the daily median. The medians of the previous and next calendar days are each included
    as one extra observation, so they only matter on days with few ticks.
    """

    def compute_daily_medians(df: DataFrame) -> DataFrame:
        median_exprs = (
            percentile_approx(name, 0.5, _SKETCH_ACCURACY).alias(name)
            for name in FEATURE_EXPRESSIONS
        )
        return df.groupBy("coin", "quote_day").agg(*median_exprs)

    raw_ticks = distinct_ticks(
        quotes, "market_cap", "volume_24h", "coin_rank", number_type=DOUBLE_TYPE
    )
    raw_ticks = with_run_numbers(
        raw_ticks.withColumn("collector", extract_uuid_node("uuid")),
        _RUN_KEY[:2],
        ["price", "volume_24h"],
    )
    feature_columns = (
        expr(formula).alias(name) for name, formula in FEATURE_EXPRESSIONS.items()
    )
    ticks = materialize_as_parquet(
        raw_ticks.select("uuid", *_RUN_KEY, "quote_time", by_day(), *feature_columns)
    )
    features = ticks.select("coin", "quote_day", *FEATURE_EXPRESSIONS)
    adjacent_medians = compute_daily_medians(features).withColumn(
        "quote_day", expr("explode(array(quote_day - 1, quote_day + 1))")
    )
    baselines = compute_daily_medians(
        features.unionByName(adjacent_medians)
    ).withColumnsRenamed({name: f"usual_{name}" for name in FEATURE_EXPRESSIONS})
    ticks_with_baseline = Lookup.of(baselines, "coin", "quote_day").join(ticks)
    return (
        Lookup.of(_score_staleness(ticks), *_RUN_KEY)
        .join(ticks_with_baseline, "left", keys_like=ticks)
        .select(
            "uuid",
            "coin",
            "quote_time",
            *(
                zeroifnull(col(name) - col(f"usual_{name}")).alias(name)
                for name in FEATURE_EXPRESSIONS
            ),
            zeroifnull("stillness").alias("stillness"),
        )
    )


def _score_staleness(ticks: DataFrame) -> DataFrame:
    """Compute the negative log-probability of each run of identical ticks, estimated from the coin's other ticks."""
    runs = ticks.groupBy(*_RUN_KEY).agg((count("*") - 1).alias("repeats"))
    coin_totals = runs.groupBy("coin").agg(
        F.sum("repeats").alias("all_repeats"), count("*").alias("all_runs")
    )
    other_repeats = col("all_repeats") - col("repeats")
    repeat_probability = greatest(
        other_repeats / (other_repeats + col("all_runs")), lit(_MIN_REPEAT_PROBABILITY)
    )
    runs_with_totals = Lookup.of(coin_totals, "coin").join(runs.filter("repeats > 0"))
    return runs_with_totals.select(
        *_RUN_KEY, (-col("repeats") * log(repeat_probability)).alias("stillness")
    )


def train_anomaly_model(deviations: DataFrame, model_dir: str) -> None:
    """Fit and save the covariance of the deviations, excluding outliers that would inflate it and go undetected."""
    quantiles = (
        percentile_approx(F.abs(name), _INLIER_FRACTION, _SKETCH_ACCURACY)
        for name in FEATURE_EXPRESSIONS
    )
    inliers = deviations
    for name, cutoff in zip(FEATURE_EXPRESSIONS, deviations.agg(*quantiles).first()):
        inliers = inliers.filter(F.abs(name) <= cutoff)
    moments = inliers.agg(
        *(
            expr(f"coalesce(avg({a} * {b}), 0)")
            for a in FEATURE_EXPRESSIONS
            for b in FEATURE_EXPRESSIONS
        )
    ).first()
    covariance = np.reshape(
        moments, (len(FEATURE_EXPRESSIONS),) * 2
    ) + _NOISE_FLOOR**2 * np.eye(len(FEATURE_EXPRESSIONS))
    write_document(
        deviations.sparkSession,
        model_dir,
        MODEL_FILE,
        {"figures": list(FEATURE_EXPRESSIONS), "covariance": covariance.tolist()},
    )


def score_anomalies(
    deviations: DataFrame, model_dir: str, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Score ticks with the saved model, flagging those above `threshold` with their top contributing feature."""
    precision = np.linalg.inv(
        read_document(deviations.sparkSession, model_dir, MODEL_FILE)["covariance"]
    ).tolist()
    contributions = {
        name: expr(
            f"{name} * ({' + '.join(f'{weight:e} * {other}' for weight, other in zip(row, FEATURE_EXPRESSIONS))})"
        )
        for name, row in zip(FEATURE_EXPRESSIONS, precision)
    }
    contributions["stillness"] = col("stillness") * float(
        ANOMALY_THRESHOLD**2 / -np.log(_STALE_PROBABILITY)
    )
    score = sqrt(greatest(sum(contributions.values()), lit(0.0)))
    top_contributor = greatest(
        *(
            struct(contribution.alias("share"), lit(name).alias("figure"))
            for name, contribution in contributions.items()
        )
    )
    return deviations.select(
        "uuid",
        "coin",
        "quote_time",
        score.alias("anomaly_score"),
        (score > threshold).alias("is_anomaly"),
        when(score > threshold, top_contributor["figure"]).alias("main_cause"),
    )


def quote_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the covariance model and score each tick for signs of manipulation or data errors."""
    deviations = materialize_as_parquet(tick_deviations(read_quotes(spark, data_dir)))
    model_dir = new_shared_dir(spark, "anomalies")
    train_anomaly_model(deviations, model_dir)
    return score_anomalies(deviations, model_dir)
