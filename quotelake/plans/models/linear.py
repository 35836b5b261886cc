"""Linear models fitted with MLlib, stored as plain coefficients, and scored as a Spark expression."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from datetime import date

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit

from quotelake.sources.documents import MODEL_FILE, read_document, write_document

# Default train/test split: train on ticks before this UTC date and test on the rest.
FIRST_TEST_DAY = date(2025, 3, 26)


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one weight per feature column. Empty weights mean the model is untrained."""

    intercept: float = 0.0
    weights: dict[str, float] = field(default_factory=dict)

    @classmethod
    def fit(
        cls,
        estimator: Estimator,
        examples: DataFrame,
        feature_cols: Sequence[str],
        label: Column,
    ) -> "LinearModel":
        """Fit a linear or logistic MLlib estimator."""
        feature_vector = array_to_vector(array(*feature_cols)).alias(
            "features", metadata={"ml_attr": {"num_attrs": len(feature_cols)}}
        )
        fitted = estimator.fit(
            examples.select(feature_vector, label.cast("double").alias("label"))
        )
        return cls(
            fitted.intercept,
            dict(zip(feature_cols, fitted.coefficients.toArray().tolist())),
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "LinearModel":
        """Load the model from `model_dir`."""
        return cls(**read_document(spark, model_dir, MODEL_FILE))

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model to `model_dir`."""
        write_document(spark, model_dir, MODEL_FILE, asdict(self))

    def score(self) -> Column:
        """Return the intercept plus the weighted sum of the feature columns."""
        return sum(
            (col(name) * weight for name, weight in self.weights.items()),
            lit(self.intercept),
        )
