"""Fake order detection, trained on the review labels of earlier orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.commands import command
from footfall.functions.clock import HOUR_S
from footfall.models.evaluation import DEFAULT_CUTOFF_S, area_under_roc, report_metrics
from footfall.models.logistic import LogisticModel
from footfall.operators.joins import lookup_join
from footfall.operators.temporal import with_event_count_in_range
from footfall.plans.events import earliest_creation, earliest_event_time, with_known
from footfall.sources.tables import read_table
from footfall.storage.scratch import materialize, create_scratch_folder

LABEL = "reviewed_fake"
ORDER_GROUPS = {"orders": ["user_id"], "item_orders": ["user_id", "item_id"]}
ORDER_COUNTS = ("nearby_orders", "all_orders", "nearby_item_orders", "all_item_orders")
FEATURES = (*ORDER_COUNTS, "payment_delay_s", "paid", "cancelled")


def build_order_features(order_events: DataFrame) -> DataFrame:
    """Build one feature row per order, with log-scaled counts and durations.

    Features cover the order's outcome and the user's order counts, both overall and for the same item. Orders are
    counted within an hour either side and over all time, to distinguish bursts from consistently active accounts.
    """
    lifecycles = order_events.groupBy("order_id").agg(
        earliest_creation("user_id", "item_id", LABEL).alias("created"),
        earliest_event_time("pay").alias("paid_s"),
        earliest_event_time("cancel").alias("cancelled_s"),
    )
    orders = materialize(
        with_known(lifecycles, "created").select(
            "order_id", "created.*", "paid_s", "cancelled_s"
        )
    )
    features = orders
    for name, keys in ORDER_GROUPS.items():
        features = with_event_count_in_range(
            features, orders, keys, f"nearby_{name}", before_s=HOUR_S, after_s=HOUR_S
        )
        totals = orders.groupBy(*keys).agg(F.count("*").alias(f"all_{name}"))
        features = materialize(
            lookup_join(features, totals, keys, "left", sized_like=orders)
        )
    features = features.withColumn("payment_delay_s", F.col("paid_s") - F.col("ts_s"))
    # Counts default to 1 when the order's user or item key is null.
    log_scaled = [
        F.log(F.greatest(name, F.lit(1))).alias(name)
        for name in (*ORDER_COUNTS, "payment_delay_s")
    ]
    status_flags = [
        F.col(f"{name}_s").isNotNull().cast("double").alias(name)
        for name in ("paid", "cancelled")
    ]
    return features.select("order_id", "ts_s", LABEL, *log_scaled, *status_flags)


def score_orders(order_events: DataFrame, model_path: str, cut_s: int) -> DataFrame:
    """Train on labelled orders before the cutoff, save the model, and score all orders at or after the cutoff."""
    spark = order_events.sparkSession
    features = build_order_features(order_events)
    train_df = with_known(features, LABEL).where(F.col("ts_s") < cut_s)
    LogisticModel.fit(train_df, FEATURES, LABEL).save(spark, model_path)
    probability = LogisticModel.load(spark, model_path).probability()
    predictions = features.where(F.col("ts_s") >= cut_s).select(
        "order_id", LABEL, probability
    )
    report_metrics(spark, model_path, area_under_roc=area_under_roc(predictions, LABEL))
    return predictions


@command
def fake_order_model(
    spark: SparkSession,
    data_dir: str,
    *,
    model_path: str | None = None,
    cut_s: int = DEFAULT_CUTOFF_S,
) -> DataFrame:
    """Train on reviewed orders and predict the probability that each new order is fake."""
    order_events = read_table(spark, data_dir, "order_events")
    return score_orders(
        order_events, model_path or create_scratch_folder(spark, "model"), cut_s
    )
