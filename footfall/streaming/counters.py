"""Running counts per marketing channel, per page and ad, and per user.

These aggregations have no watermark because late rows must always be counted. They also work on batch DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.commands import command
from footfall.functions.behaviors import BEHAVIORS, behavior_counts, is_behavior
from footfall.functions.clock import window_end_ms
from footfall.operators.windows import (
    SlidingWindows,
    explode_windows,
    with_window_spans,
)
from footfall.plans.events import with_known
from footfall.plans.marketing.ads import UNKNOWN_CHANNEL
from footfall.plans.traffic.totals import TRAFFIC_WINDOWS
from footfall.sources.replay import DELIVERIES, replay_stream
from footfall.sources.tables import read_table_stream
from footfall.streaming.jobs import Until, UpsertJob

APP_BEHAVIORS = ("click", "download", "install", "uninstall")


def count_app_events(
    promo_events: DataFrame, windows: SlidingWindows = TRAFFIC_WINDOWS
) -> DataFrame:
    """Count clicks, downloads, installs and uninstalls per sliding window and marketing channel."""
    events = (
        with_known(promo_events, "ts_s")
        .where(is_behavior(*APP_BEHAVIORS))
        .fillna({"channel": UNKNOWN_CHANNEL})
    )
    windowed_df = explode_windows(with_window_spans(events, windows), windows)
    return windowed_df.groupBy("window_end_ms", "channel", "behavior").agg(
        F.count("*").alias("events")
    )


def count_ad_clicks(promo_events: DataFrame) -> DataFrame:
    """Compute hourly impressions, clicks and click-through rate (null without impressions) per page and ad."""
    return (
        with_known(promo_events, "page_url", "ad_id", "ts_s")
        .where(is_behavior("show", "click"))
        .groupBy(window_end_ms("ts_s"), "page_url", "ad_id")
        .agg(
            F.count_if(is_behavior("show")).alias("show_count"),
            F.count_if(is_behavior("click")).alias("click_count"),
        )
        .withColumn("click_rate", F.try_divide("click_count", "show_count"))
    )


def count_user_totals(events: DataFrame) -> DataFrame:
    """Count each user's events by behaviour, and include the timestamp and item of their latest event."""
    latest_event = F.max(
        F.when(F.col("ts_s").isNotNull(), F.struct("ts_s", "seq", "item_id"))
    )
    return (
        with_known(events, "user_id")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("events"),
            *behavior_counts(*BEHAVIORS),
            latest_event.alias("latest"),
        )
        .withColumns(
            {
                "last_seen_s": F.col("latest.ts_s"),
                "last_item_id": F.col("latest.item_id"),
            }
        )
        .drop("latest")
    )


def create_app_marketing_job(spark: SparkSession, path: str | None = None) -> UpsertJob:
    """Create a job that upserts the results of ``count_app_events``."""
    return UpsertJob(
        spark, path, count_app_events, ["window_end_ms", "channel", "behavior"]
    )


def create_ad_clicks_job(spark: SparkSession, path: str | None = None) -> UpsertJob:
    """Create a job that upserts the results of ``count_ad_clicks``."""
    return UpsertJob(
        spark, path, count_ad_clicks, ["window_end_ms", "page_url", "ad_id"]
    )


def user_totals_job(spark: SparkSession, path: str | None = None) -> UpsertJob:
    """Create a job that upserts the results of ``count_user_totals``."""
    return UpsertJob(spark, path, count_user_totals, ["user_id"])


@command
def live_app_marketing(
    spark: SparkSession, source: str, job_path: str, *, until: Until = "stopped"
) -> DataFrame | None:
    """Maintain app event counts per marketing channel from a Parquet stream of promotion events."""
    return create_app_marketing_job(spark, job_path).run(
        read_table_stream(spark, source, "promo_events"), until
    )


@command
def live_ad_clicks(
    spark: SparkSession, source: str, job_path: str, *, until: Until = "stopped"
) -> DataFrame | None:
    """Maintain impression and click counts per page and ad from a Parquet stream of promotion events."""
    return create_ad_clicks_job(spark, job_path).run(
        read_table_stream(spark, source, "promo_events"), until
    )


@command
def live_user_totals(
    spark: SparkSession, source: str, job_path: str, *, until: Until = "stopped"
) -> DataFrame | None:
    """Maintain per-user counters from a Parquet stream of shop events."""
    return user_totals_job(spark, job_path).run(
        read_table_stream(spark, source, "behavior_events"), until
    )


@command
def app_marketing_stream(
    spark: SparkSession, data_dir: str, *, deliveries: int = DELIVERIES
) -> DataFrame:
    """Replay the promotion events into a table of app event counts per one-hour sliding window and channel."""
    return create_app_marketing_job(spark).replay(
        replay_stream(spark, data_dir, "promo_events", deliveries)
    )


@command
def ad_clicks_stream(
    spark: SparkSession, data_dir: str, *, deliveries: int = DELIVERIES
) -> DataFrame:
    """Replay the promotion events into a table of hourly impressions, clicks and click-through rate per page and ad."""
    return create_ad_clicks_job(spark).replay(
        replay_stream(spark, data_dir, "promo_events", deliveries)
    )


@command
def user_totals_stream(
    spark: SparkSession, data_dir: str, *, deliveries: int = DELIVERIES
) -> DataFrame:
    """Replay the shop events into a table of each user's profile counters."""
    return user_totals_job(spark).replay(
        replay_stream(spark, data_dir, "behavior_events", deliveries)
    )
