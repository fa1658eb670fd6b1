"""User journey analysis: sessionization, cohort retention and the purchase funnel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.commands import command
from footfall.functions.behaviors import (
    BEHAVIORS,
    BUY,
    CART,
    FAVOURITE,
    VIEW,
    behavior_counts,
    is_behavior,
)
from footfall.functions.clock import DAY_S, MINUTE_S, day_number, format_day
from footfall.operators.ordered import order_within_keys
from footfall.operators.temporal import summarize_sessions
from footfall.plans.events import read_events, views, with_known

SESSION_GAP_S = 30 * MINUTE_S

# Purchase funnel steps. Their order breaks ties between events in the same second.
VIEWED, WANTED, BOUGHT = range(3)


def sessionize_events(events: DataFrame, gap_s: int = SESSION_GAP_S) -> DataFrame:
    """Aggregate events of all behaviour types into one row per user session."""
    activity = with_known(events, "user_id", "ts_s").select(
        "user_id", "ts_s", "behavior", "item_id"
    )
    return summarize_sessions(
        activity,
        ["user_id"],
        gap_s,
        F.max("ts_s").alias("end_s"),
        F.count("*").alias("events"),
        *behavior_counts(VIEW, BUY),
        F.count_distinct("item_id").alias("distinct_items"),
    )


def compute_retention(events: DataFrame) -> DataFrame:
    """Compute day-N retention from view events, with cohorts defined by each user's first view date."""
    visits = (
        views(events, "user_id", "ts_s")
        .select("user_id", day_number("ts_s").alias("day"))
        .distinct()
    )
    cohorts = (
        visits.withColumn("cohort", F.min("day").over(Window.partitionBy("user_id")))
        .groupBy(
            "cohort", (F.col("day") - F.col("cohort")).cast("int").alias("days_later")
        )
        .agg(F.count("*").alias("visitors"))
        .withColumn("cohort_size", F.max("visitors").over(Window.partitionBy("cohort")))
    )
    retention = (F.col("visitors") / F.col("cohort_size")).alias("retention")
    return cohorts.select(
        format_day("cohort").alias("cohort_day"),
        "days_later",
        "visitors",
        "cohort_size",
        retention,
    )


def compute_conversion_funnel(
    events: DataFrame, conversion_window_s: int = DAY_S
) -> DataFrame:
    """Count the (user, item) pairs that reach each step (view, cart or favourite, purchase) by first view date.

    Steps must occur in order and within ``conversion_window_s`` of the first view, but may share a timestamp.
    """
    funnel_keys = ["user_id", "item_id"]
    step = (
        F.when(is_behavior(VIEW), VIEWED)
        .when(is_behavior(CART, FAVOURITE), WANTED)
        .otherwise(BOUGHT)
    )
    funnel_events = with_known(events, *funnel_keys, "ts_s").where(
        is_behavior(*BEHAVIORS)
    )
    has_intent = F.col("wanted_s") >= F.col("viewed_s")
    # Exactly one event advances a pair to each step it reaches, so counting those avoids a per-pair aggregation.
    step_entries = (
        order_within_keys(
            funnel_events.select(*funnel_keys, "ts_s", step.alias("step")),
            funnel_keys,
            ["ts_s", "step"],
        )
        .with_running_min("viewed_s", F.when(_is_step(VIEWED), F.col("ts_s")))
        .with_running_max("wanted_s", F.when(_is_step(WANTED), F.col("ts_s")))
        .where(F.col("ts_s") <= F.col("viewed_s") + conversion_window_s)
        .where(has_intent | _is_step(VIEWED))
        .with_max_before("reached", "step")
        .where(F.col("reached").isNull() | (F.col("step") > F.col("reached")))
        .rows
    )
    daily_counts = step_entries.groupBy(day_number("viewed_s").alias("day")).agg(
        F.count_if(_is_step(VIEWED)).alias("viewed"),
        F.count_if(_is_step(WANTED)).alias("interested"),
        F.count_if(_is_step(BOUGHT)).alias("bought"),
    )
    return daily_counts.select(
        format_day("day").alias("day_utc"), "viewed", "interested", "bought"
    )


def _is_step(step: int) -> Column:
    return F.col("step") == step


@command
def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each user's events into sessions separated by more than 30 minutes of inactivity."""
    return sessionize_events(read_events(spark, data_dir))


@command
def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report day-N retention for each daily cohort of new visitors."""
    return compute_retention(read_events(spark, data_dir))


@command
def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the funnel from first view through cart or favourite to purchase, with a one-day conversion window."""
    return compute_conversion_funnel(read_events(spark, data_dir))
