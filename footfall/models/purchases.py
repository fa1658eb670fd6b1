"""Purchase propensity model based on the volume, frequency and recency of user activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.commands import command
from footfall.functions.behaviors import BEHAVIORS, COUNTER_NAMES, behavior_counts
from footfall.functions.clock import DAY_S, floor_div
from footfall.models.evaluation import DEFAULT_CUTOFF_S, area_under_roc, report_metrics
from footfall.models.logistic import LogisticModel
from footfall.plans.events import read_events, with_known
from footfall.storage.scratch import materialize, create_scratch_folder

HORIZON_DAYS = 3
FEATURES = (*COUNTER_NAMES.values(), "active_days", "idle_s")


def predict_purchases(events: DataFrame, model_path: str, cut_s: int) -> DataFrame:
    """Return each known user's purchase ``probability`` and ``bought`` label for the three days from the cutoff.

    The training set is built as of three days earlier, so its labels only use events before the cutoff.
    """
    spark = events.sparkSession
    daily_activity = materialize(
        with_known(events, "user_id", "ts_s")
        .groupBy("user_id", floor_div(F.col("ts_s") - cut_s, DAY_S).alias("day"))
        .agg(*behavior_counts(*BEHAVIORS), (F.max("ts_s") - cut_s).alias("last_s"))
    )
    LogisticModel.fit(
        _build_user_features(daily_activity, -HORIZON_DAYS), FEATURES, "bought"
    ).save(spark, model_path)
    probability = LogisticModel.load(spark, model_path).probability()
    predictions = materialize(
        _build_user_features(daily_activity, 0).select("user_id", "bought", probability)
    )
    report_metrics(
        spark, model_path, area_under_roc=area_under_roc(predictions, "bought")
    )
    return predictions


def _build_user_features(daily_activity: DataFrame, as_of_day: int) -> DataFrame:
    """Build log-scaled features and labels for users active before ``as_of_day``, an offset from the cutoff."""
    in_history = F.col("day") < as_of_day
    in_horizon = F.col("day").between(as_of_day, as_of_day + HORIZON_DAYS - 1)
    features = daily_activity.groupBy("user_id").agg(
        *[
            F.log1p(F.sum(F.when(in_history, F.col(name)))).alias(name)
            for name in COUNTER_NAMES.values()
        ],
        F.log(F.count_if(in_history)).alias("active_days"),
        F.log(as_of_day * DAY_S - F.max(F.when(in_history, F.col("last_s")))).alias(
            "idle_s"
        ),
        F.bool_or(in_horizon & (F.col("buys") > 0)).alias("bought"),
    )
    return with_known(features, "idle_s")


@command
def purchase_propensity(
    spark: SparkSession,
    data_dir: str,
    *,
    model_path: str | None = None,
    cut_s: int = DEFAULT_CUTOFF_S,
) -> DataFrame:
    """Predict which users will buy something in the next three days."""
    return predict_purchases(
        read_events(spark, data_dir),
        model_path or create_scratch_folder(spark, "model"),
        cut_s,
    )
