"""Last-click install attribution, channel conversion and click fraud detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.commands import command
from footfall.functions.behaviors import is_behavior
from footfall.functions.clock import DAY_S, day_number, format_day
from footfall.operators.temporal import with_latest_event
from footfall.plans.events import with_known
from footfall.sources.tables import read_table

UNKNOWN_CHANNEL = "(unknown)"


def attribute_installs(promo_events: DataFrame, lookback_s: int = DAY_S) -> DataFrame:
    """Attribute each install to the user's last click within ``lookback_s``. Unattributed installs get nulls."""
    installs = promo_events.where(is_behavior("install")).select(
        "seq", "user_id", "ts_s"
    )
    clicks = promo_events.where(is_behavior("click")).select(
        "user_id", "ts_s", "seq", "channel", "ad_id"
    )
    return with_latest_event(
        installs, clicks, ["user_id"], "click", within_s=lookback_s
    ).select(
        "seq",
        "user_id",
        F.col("click.seq").alias("click_seq"),
        "click.channel",
        "click.ad_id",
        (F.col("ts_s") - F.col("click.ts_s")).alias("delay_s"),
    )


def compute_channel_conversion(
    promo_events: DataFrame, lookback_s: int = DAY_S
) -> DataFrame:
    """Compute impressions, clicks, attributed installs, click-through rate and install rate per channel."""
    attributed_installs = with_known(
        attribute_installs(promo_events, lookback_s), "click_seq"
    )
    ad_events = promo_events.where(is_behavior("show", "click")).select(
        "channel", "behavior"
    )
    return (
        ad_events.union(attributed_installs.select("channel", F.lit("install")))
        .fillna({"channel": UNKNOWN_CHANNEL})
        .groupBy("channel")
        .agg(
            *[
                F.count_if(is_behavior(behavior)).alias(f"{behavior}s")
                for behavior in ("show", "click", "install")
            ]
        )
        .withColumn("click_rate", F.try_divide("clicks", "shows"))
        .withColumn("install_rate", F.try_divide("installs", "clicks"))
    )


def find_click_abuse(promo_events: DataFrame, daily_limit: int = 20) -> DataFrame:
    """Find each day, user and ad with more than ``daily_limit`` clicks, and the time the limit was exceeded.

    Clicks are pre-aggregated per second, which bounds each window partition to one row per second of the day.
    """
    clicks = with_known(
        promo_events.where(is_behavior("click")), "user_id", "ad_id", "ts_s"
    )
    clicks_per_second = (
        clicks.groupBy("user_id", "ad_id", "ts_s")
        .count()
        .withColumn("day", day_number("ts_s"))
    )
    running_count = F.sum("count").over(
        Window.partitionBy("day", "user_id", "ad_id").orderBy("ts_s")
    )
    return (
        clicks_per_second.withColumn("so_far", running_count)
        .where(F.col("so_far") > daily_limit)
        .groupBy("day", "user_id", "ad_id")
        .agg(
            F.max("so_far").alias("click_count"), F.min("ts_s").alias("blocked_from_s")
        )
        .select(
            format_day("day").alias("day_utc"),
            "user_id",
            "ad_id",
            "click_count",
            (F.col("click_count") - daily_limit).alias("excess_clicks"),
            "blocked_from_s",
        )
    )


@command
def install_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each app install to the user's last ad click in the preceding 24 hours."""
    return attribute_installs(read_table(spark, data_dir, "promo_events"))


@command
def channel_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare marketing channels by click-through rate and click-to-install rate."""
    return compute_channel_conversion(read_table(spark, data_dir, "promo_events"))


@command
def ad_click_abuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """List users who click one ad more than twenty times in a day, with their non-billable click counts."""
    return find_click_abuse(read_table(spark, data_dir, "promo_events"))
