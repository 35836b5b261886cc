"""K-means segmentation of coins by size, liquidity and volatility."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, log, log1p, stddev_pop

from quotelake.functions.values import DOUBLE_TYPE
from quotelake.operators.kmeans import fit_centres, nearest_centre
from quotelake.operators.ticks import distinct_ticks
from quotelake.operators.tuning import prevent_filter_pushdown
from quotelake.sources.documents import MODEL_FILE, read_document, write_document
from quotelake.sources.tables import read_quotes
from quotelake.workspace import materialize, new_shared_dir

FEATURES = ("log_size", "log_turnover", "log_move")

_SCALED_FEATURES = tuple(f"scaled_{name}" for name in FEATURES)
_CONSTANT_FEATURE_TOLERANCE = 1e-12


def coin_features(quotes: DataFrame) -> DataFrame:
    """Average each coin's log-scaled market cap, turnover (volume / market cap) and absolute daily change."""
    ticks = distinct_ticks(
        quotes, "market_cap", "volume_24h", "change_24h", number_type=DOUBLE_TYPE
    )
    return (
        prevent_filter_pushdown(ticks, "market_cap", "volume_24h", "change_24h")
        .filter("market_cap > 0 and volume_24h > 0 and change_24h is not null")
        .groupBy("coin")
        .agg(
            avg(log("market_cap")).alias("log_size"),
            avg(log("volume_24h") - log("market_cap")).alias("log_turnover"),
            avg(log1p(F.abs("change_24h"))).alias("log_move"),
        )
    )


def fit_segments(features: DataFrame, model_dir: str, k: int = 5) -> None:
    """Fit the feature scaling and `k` centres, numbered by ascending `log_size`, and save them to `model_dir`."""
    means, stddevs = features.agg(
        array(*map(avg, FEATURES)), array(*map(stddev_pop, FEATURES))
    ).first()
    model = {
        "means": [mean or 0.0 for mean in means],
        "factors": [
            1 / stddev if stddev and stddev > _CONSTANT_FEATURE_TOLERANCE else 0.0
            for stddev in stddevs
        ],
    }
    model["centres"] = fit_centres(
        _scale_features(features, model).select(*_SCALED_FEATURES), k
    ) or [[0.0] * len(FEATURES)]
    write_document(features.sparkSession, model_dir, MODEL_FILE, model)


def assign_segments(features: DataFrame, model_dir: str) -> DataFrame:
    """Add the `segment` of the nearest saved centre, including for coins not seen in training."""
    model = read_document(features.sparkSession, model_dir, MODEL_FILE)
    segment = nearest_centre(_SCALED_FEATURES, model["centres"])["number"]
    return _scale_features(features, model).select(
        *features.columns, segment.alias("segment")
    )


def _scale_features(features: DataFrame, model: dict) -> DataFrame:
    columns = (
        (col(name) - mean) * factor
        for name, mean, factor in zip(FEATURES, model["means"], model["factors"])
    )
    return features.withColumns(dict(zip(_SCALED_FEATURES, columns)))


def coin_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the coins into five segments by size, liquidity and volatility."""
    features = materialize(coin_features(read_quotes(spark, data_dir)))
    model_dir = new_shared_dir(spark, "segments")
    fit_segments(features, model_dir)
    return assign_segments(features, model_dir)
