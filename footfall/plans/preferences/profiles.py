"""Build user profiles from shop events, feedback and payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.commands import command
from footfall.functions.behaviors import BEHAVIORS, COUNTER_NAMES, behavior_counts
from footfall.functions.clock import day_number
from footfall.operators.ranking import top_n
from footfall.plans.events import read_events, with_known
from footfall.sinks.tables import replace_table
from footfall.sources.tables import read_table
from footfall.storage.scratch import create_scratch_folder


def build_user_profiles(
    events: DataFrame, feedback: DataFrame, order_events: DataFrame
) -> DataFrame:
    """Compute activity, top category, liked item count and total spend for every user with a shop event.

    Each source is aggregated to one row per user first, so high-volume users such as crawlers cannot skew the joins.
    """
    events = with_known(events, "user_id")
    daily_activity = events.groupBy("user_id", day_number("ts_s").alias("day")).agg(
        *behavior_counts(*BEHAVIORS),
        F.min("ts_s").alias("first_s"),
        F.max("ts_s").alias("last_s"),
    )
    activity = daily_activity.groupBy("user_id").agg(
        *[F.sum(name).alias(name) for name in COUNTER_NAMES.values()],
        F.min("first_s").alias("first_seen_s"),
        F.max("last_s").alias("last_seen_s"),
        F.count("day").alias("active_days"),
    )
    category_counts = (
        with_known(events, "category_id").groupBy("user_id", "category_id").count()
    )
    top_category = top_n(category_counts, ["user_id"], "count", "category_id", 1)
    likes_by_user = feedback.where(F.col("kind") == "like").groupBy("user_id")
    payments = (
        order_events.where(F.col("event_type") == "pay")
        .select("seq", "user_id", "amount_cents")
        .distinct()
    )
    return (
        activity.join(
            top_category.select(
                "user_id", F.col("category_id").alias("top_category_id")
            ),
            "user_id",
            "left",
        )
        .join(
            likes_by_user.agg(F.count_distinct("item_id").alias("liked_items")),
            "user_id",
            "left",
        )
        .join(
            payments.groupBy("user_id").agg(F.sum("amount_cents").alias("paid_cents")),
            "user_id",
            "left",
        )
        .fillna({"liked_items": 0, "paid_cents": 0})
    )


@command
def user_profiles(
    spark: SparkSession, data_dir: str, *, table_path: str | None = None
) -> DataFrame:
    """Overwrite the user profile table with each user's activity, top category, feedback and total spend."""
    profiles = build_user_profiles(
        read_events(spark, data_dir),
        read_table(spark, data_dir, "item_feedback"),
        read_table(spark, data_dir, "order_events"),
    )
    return replace_table(
        profiles, table_path or create_scratch_folder(spark, "profiles")
    )
