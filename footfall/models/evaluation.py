"""The train/test cutoff, and helpers for computing and reporting evaluation metrics."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.ordered import order_within_keys
from footfall.storage.files import Location

logger = logging.getLogger(__name__)

# 2024-03-08 00:00 UTC.
DEFAULT_CUTOFF_S = 1_709_856_000


def area_under_roc(predictions: DataFrame, label_col: str) -> float | None:
    """Compute ROC AUC: the chance that a positive row has a higher ``probability`` than a negative one.

    Ties count as half, and rows with a null label are ignored. Returns None unless both classes are present.
    """
    label_counts = predictions.groupBy("probability").agg(
        F.count_if(label_col).alias("hits"),
        F.count_if(~F.col(label_col)).alias("misses"),
    )
    cumulative = (
        order_within_keys(label_counts, [], ["probability"])
        .with_running_sum("misses_so_far", "misses")
        .rows
    )
    negatives_below = F.col("misses_so_far") - F.col("misses") / 2
    u_stat, n_pos, n_neg = cumulative.agg(
        F.sum(F.col("hits") * negatives_below), F.sum("hits"), F.sum("misses")
    ).first()
    return u_stat / (n_pos * n_neg) if n_pos and n_neg else None


def report_metrics(
    spark: SparkSession, model_path: str, **metrics: float | None
) -> None:
    """Log the metrics and write them to ``metrics.json`` under ``model_path``."""
    logger.info("%s: %s", model_path, metrics)
    Location(spark, f"{model_path}/metrics.json").write_json(metrics)
