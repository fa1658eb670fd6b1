"""Ad click prediction from the ad, page and channel of each impression."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.commands import command
from footfall.functions.behaviors import is_behavior
from footfall.functions.clock import MINUTE_S
from footfall.models.effects import EffectsModel
from footfall.models.evaluation import DEFAULT_CUTOFF_S, area_under_roc, report_metrics
from footfall.models.logistic import smoothed_log_odds
from footfall.operators.temporal import with_event_count_in_range
from footfall.plans.events import with_known
from footfall.sources.tables import read_table
from footfall.storage.scratch import materialize, create_scratch_folder

ATTRIBUTION_WINDOW_S = 10 * MINUTE_S
FACTORS = ("page_url", "ad_id", "channel")

# Smoothing pseudo-count: each page, ad and channel gets this many extra impressions with zero effect.
PRIOR_IMPRESSIONS = 40.0


def label_impressions(promo_events: DataFrame) -> DataFrame:
    """Label each impression with whether the user ``clicked`` the same ad within ten minutes."""
    valid_events = with_known(promo_events, "user_id", "ad_id", "ts_s")
    impressions = valid_events.where(is_behavior("show")).drop("behavior")
    clicks = valid_events.where(is_behavior("click"))
    click_counts = with_event_count_in_range(
        impressions,
        clicks,
        ["user_id", "ad_id"],
        "clicks",
        before_s=0,
        after_s=ATTRIBUTION_WINDOW_S,
    )
    return click_counts.select(
        "seq", "ts_s", *FACTORS, (F.col("clicks") > 0).alias("clicked")
    )


def predict_clicks(promo_events: DataFrame, model_path: str, cut_s: int) -> DataFrame:
    """Train on impressions whose attribution window closed before the cutoff, save the model, and score those after."""
    spark = promo_events.sparkSession
    impressions = materialize(label_impressions(promo_events))
    train_set = impressions.where(F.col("ts_s") < cut_s - ATTRIBUTION_WINDOW_S)
    intercept = smoothed_log_odds(
        *train_set.agg(F.count_if("clicked"), F.count("*")).first()
    )
    EffectsModel.fit(
        train_set,
        FACTORS,
        "clicked",
        model_path,
        base=intercept,
        shrinkage=PRIOR_IMPRESSIONS,
        logistic=True,
    )

    predictions = EffectsModel.load(spark, model_path).predict(
        impressions.where(F.col("ts_s") >= cut_s)
    )
    scored = materialize(
        predictions.select("seq", "clicked", F.col("predicted").alias("probability"))
    )
    report_metrics(spark, model_path, area_under_roc=area_under_roc(scored, "clicked"))
    return scored


@command
def ad_click_model(
    spark: SparkSession,
    data_dir: str,
    *,
    model_path: str | None = None,
    cut_s: int = DEFAULT_CUTOFF_S,
) -> DataFrame:
    """Predict the click probability of ad impressions."""
    promo_events = read_table(spark, data_dir, "promo_events")
    return predict_clicks(
        promo_events, model_path or create_scratch_folder(spark, "model"), cut_s
    )
