"""An additive model over categorical id columns: an intercept plus one learned effect per id in each column.

Effects are stored as tables rather than a coefficient vector, so columns can have any cardinality.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.models.logistic import log_odds, sigmoid
from footfall.operators.joins import lookup_join
from footfall.plans.events import with_known
from footfall.sinks.tables import replace_table
from footfall.storage.files import Location
from footfall.storage.scratch import StoredTable


@dataclass(frozen=True)
class EffectsModel:
    """An additive model saved under ``path``. If ``logistic`` is set, ``base`` and the effects are log-odds."""

    path: str
    base: float
    factors: Sequence[str]
    logistic: bool

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        factors: Sequence[str],
        label_col: str,
        path: str,
        *,
        base: float,
        shrinkage: float,
        logistic: bool = False,
    ) -> EffectsModel:
        """Fit each factor in turn to the residuals of the preceding factors, and save the model.

        ``shrinkage`` is a pseudo-count of zero-residual examples added to each id, which shrinks the effects of
        rare ids towards zero.
        """
        model = cls(path, base, [], logistic)
        expected = F.avg("predicted")
        observed = (F.sum(F.col(label_col).cast("double")) + shrinkage * expected) / (
            F.count("*") + shrinkage
        )
        effect = (
            log_odds(observed) - log_odds(expected) if logistic else observed - expected
        )
        for factor in factors:
            effects = (
                model.predict(with_known(examples, factor))
                .groupBy(factor)
                .agg(effect.alias(f"{factor}_effect"))
            )
            replace_table(effects, f"{path}/{factor}")
            model = replace(model, factors=[*model.factors, factor])
        metadata = {"base": base, "factors": model.factors, "logistic": logistic}
        Location(examples.sparkSession, f"{path}/model.json").write_json(metadata)
        return model

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> EffectsModel:
        """Load the model saved under ``path``."""
        return cls(path, **Location(spark, f"{path}/model.json").read_json())

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``predicted`` column. Null and unseen ids contribute zero effect."""
        spark = df.sparkSession
        joined = df
        raw_score = F.lit(self.base)
        for factor in self.factors:
            effects = StoredTable.open(spark, f"{self.path}/{factor}")
            joined = lookup_join(joined, effects, [factor], "left", sized_like=df)
            raw_score += F.coalesce(f"{factor}_effect", F.lit(0.0))
        return joined.select(
            *df.columns,
            (sigmoid(raw_score) if self.logistic else raw_score).alias("predicted"),
        )
