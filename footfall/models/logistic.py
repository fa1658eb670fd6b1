"""Logistic regression: trained by MLlib, saved as named weights and applied as a column expression."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.storage.files import Location
from footfall.storage.scratch import store_with_metrics


def sigmoid(value: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-value))


def log_odds(probability: Column) -> Column:
    """Convert a probability to log-odds (the inverse of ``sigmoid``). Returns null for 0 and 1."""
    return F.log(probability) - F.log1p(-probability)


def smoothed_log_odds(positives: int, total: int) -> float:
    """Return Laplace-smoothed log-odds, which are finite even when ``total`` is 0."""
    return math.log((positives + 1) / (total - positives + 1))


@dataclass(frozen=True)
class LogisticModel:
    """A logistic regression model with an intercept and one weight per feature column."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(
        cls, train_df: DataFrame, feature_cols: Sequence[str], label_col: str
    ) -> LogisticModel:
        """Fit a boolean label on non-null numeric features. The model is intercept-only unless both classes occur."""
        train_df = train_df.select(
            *feature_cols, F.col(label_col).cast("double").alias("label")
        )
        stored, (total, positives) = store_with_metrics(
            train_df, F.count("*"), F.count_if(F.col("label") == 1)
        )
        if positives in (0, total):
            return cls(smoothed_log_odds(positives, total), {})
        vectors = VectorAssembler(
            inputCols=list(feature_cols), outputCol="features"
        ).transform(stored.rows)
        model = LogisticRegression(regParam=0.01, tol=1e-4).fit(vectors)
        return cls(
            model.intercept,
            dict(zip(feature_cols, model.coefficients.toArray().tolist())),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LogisticModel:
        """Load the model from ``model.json`` under ``path``."""
        return cls(**Location(spark, f"{path}/model.json").read_json())

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to ``model.json`` under ``path``."""
        Location(spark, f"{path}/model.json").write_json(asdict(self))

    def probability(self) -> Column:
        """Return the predicted probability as an expression over the feature columns."""
        terms = (F.col(feature) * weight for feature, weight in self.weights.items())
        return sigmoid(sum(terms, F.lit(self.intercept))).alias("probability")
