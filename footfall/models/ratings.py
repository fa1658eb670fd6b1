"""Rating prediction from the global mean plus item and user biases."""

from __future__ import annotations

from statistics import mean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.commands import command
from footfall.models.effects import EffectsModel
from footfall.models.evaluation import DEFAULT_CUTOFF_S, report_metrics
from footfall.plans.events import VALID_RATINGS, is_valid_rating, with_known
from footfall.sources.tables import read_table
from footfall.storage.scratch import materialize, create_scratch_folder

# Shrinkage strength: each item and user is treated as having this many extra ratings with zero bias.
PRIOR_RATING_COUNT = 2.0


def predict_ratings(feedback: DataFrame, model_path: str, cut_s: int) -> DataFrame:
    """Train on ratings before the cutoff, save the model, and predict the ratings at or after the cutoff."""
    spark = feedback.sparkSession
    ratings = with_known(
        feedback.where(is_valid_rating()), "user_id", "item_id", "ts_s"
    )
    train_df = ratings.where(F.col("ts_s") < cut_s)
    mean_rating = train_df.agg(F.avg("rating")).first()[0] or float(mean(VALID_RATINGS))
    EffectsModel.fit(
        train_df,
        ["item_id", "user_id"],
        "rating",
        model_path,
        base=mean_rating,
        shrinkage=PRIOR_RATING_COUNT,
    )

    test_df = ratings.where(F.col("ts_s") >= cut_s).select(
        "seq", "user_id", "item_id", "rating"
    )
    clipped = F.least(
        F.greatest("predicted", F.lit(VALID_RATINGS[0])), F.lit(VALID_RATINGS[-1])
    )
    predictions = materialize(
        EffectsModel.load(spark, model_path)
        .predict(test_df)
        .withColumn("predicted", clipped)
    )
    errors = predictions.agg(
        F.sqrt(F.avg((F.col("rating") - F.col("predicted")) ** 2)).alias("rmse"),
        F.sqrt(F.avg((F.col("rating") - mean_rating) ** 2)).alias("baseline_rmse"),
    )
    report_metrics(spark, model_path, **errors.first().asDict())
    return predictions


@command
def rating_model(
    spark: SparkSession,
    data_dir: str,
    *,
    model_path: str | None = None,
    cut_s: int = DEFAULT_CUTOFF_S,
) -> DataFrame:
    """Train on past ratings and predict how users will rate items."""
    feedback = read_table(spark, data_dir, "item_feedback")
    return predict_ratings(
        feedback, model_path or create_scratch_folder(spark, "model"), cut_s
    )
