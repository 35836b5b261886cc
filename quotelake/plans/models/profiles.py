"""Market factor analysis and similarity search on the coins' daily returns."""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import aggregate, col, lit, zip_with

from quotelake.operators.neighbours import nearest_neighbours
from quotelake.operators.singular import leading_singular_vectors
from quotelake.operators.vectors import ReturnProfiles, build_return_profiles
from quotelake.sources.documents import MODEL_FILE, read_document, write_document
from quotelake.sources.tables import read_quotes
from quotelake.workspace import new_shared_dir


def fit_factors(profiles: ReturnProfiles, model_dir: str, n_factors: int = 3) -> None:
    """Save the leading right singular vectors of the coin-by-day matrix as daily factor values."""
    factors = np.zeros((n_factors, len(profiles.days)))
    for factor, vector in zip(
        factors,
        leading_singular_vectors(profiles.vectors, len(profiles.days), n_factors),
    ):
        factor[:] = vector * np.sign(vector[np.abs(vector).round(12).argmax()])
    model = {
        "days": [day.isoformat() for day in profiles.days],
        "factors": factors.tolist(),
    }
    write_document(profiles.vectors.sparkSession, model_dir, MODEL_FILE, model)


def factor_exposures(profiles: ReturnProfiles, model_dir: str) -> DataFrame:
    """Return each coin's exposure to the saved factors and the share of its squared returns they explain."""
    model = read_document(profiles.vectors.sparkSession, model_dir, MODEL_FILE)

    def dot(other: Column) -> Column:
        return aggregate(
            zip_with("vector", other, lambda a, b: a * b),
            lit(0.0),
            lambda acc, x: acc + x,
        )

    exposures = {}
    for factor_no, factor in enumerate(model["factors"], start=1):
        factor_by_day = dict(zip(model["days"], factor))
        exposures[f"exposure_{factor_no}"] = dot(
            lit(
                np.array(
                    [factor_by_day.get(day.isoformat(), 0.0) for day in profiles.days]
                )
            )
        )
    explained_share = sum(col(name) * col(name) for name in exposures) / dot(
        col("vector")
    )
    return profiles.vectors.withColumns(exposures).select(
        "coin", *exposures, explained_share.alias("explained_share")
    )


def market_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit three common factors to the daily returns and return each coin's exposure to them."""
    profiles = build_return_profiles(read_quotes(spark, data_dir))
    model_dir = new_shared_dir(spark, "factors")
    fit_factors(profiles, model_dir)
    return factor_exposures(profiles, model_dir)


def approx_similar_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each coin's five approximate nearest neighbours by daily returns."""
    return nearest_neighbours(
        build_return_profiles(read_quotes(spark, data_dir)).vectors, k=5
    )
