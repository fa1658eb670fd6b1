"""Abandoned cart detection for reminder campaigns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.commands import command
from footfall.functions.behaviors import BUY, CART, is_behavior
from footfall.functions.clock import DAY_S
from footfall.plans.events import read_events, with_known


def find_abandoned_carts(events: DataFrame, wait_s: int = DAY_S) -> DataFrame:
    """Return (user, item) pairs last added to a cart over ``wait_s`` before the latest event and not bought since.

    A purchase in the same second as the cart event counts as a conversion. ``bought_before`` flags earlier purchases.
    Duplicate events do not affect the result, and rows are partially aggregated by user and item before the shuffle.
    """

    def latest_timestamp(behavior: str) -> Column:
        return F.max(F.when(is_behavior(behavior), F.col("ts_s")))

    cart_and_buy_events = with_known(
        events.where(is_behavior(CART, BUY)), "user_id", "item_id", "ts_s"
    )
    return (
        cart_and_buy_events.groupBy("user_id", "item_id")
        .agg(
            latest_timestamp(CART).alias("carted_s"),
            latest_timestamp(BUY).alias("bought_s"),
        )
        .withColumn("idle_s", events.agg(F.max("ts_s")).scalar() - F.col("carted_s"))
        .where(F.col("idle_s") > wait_s)
        .where("bought_s is null or bought_s < carted_s")
        .select(
            "user_id",
            "item_id",
            "carted_s",
            "idle_s",
            F.col("bought_s").isNotNull().alias("bought_before"),
        )
    )


@command
def abandoned_carts(
    spark: SparkSession, data_dir: str, *, wait_s: int = DAY_S
) -> DataFrame:
    """List items left in a user's cart without a purchase for longer than the wait period (one day by default)."""
    return find_abandoned_carts(read_events(spark, data_dir), wait_s)
