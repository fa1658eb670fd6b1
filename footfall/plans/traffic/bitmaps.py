"""Approximate unique visitor counts from fixed-size bitmaps, and the error caused by hash collisions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.commands import command
from footfall.functions.bits import BITMAP_MULTIPLIER, VisitorHash
from footfall.functions.clock import day_number, format_day, window_end_ms
from footfall.operators.bitmaps import count_bits, merge_bitmaps, build_bitmaps
from footfall.operators.joins import lookup_join, explode_values
from footfall.operators.ordered import order_within_keys
from footfall.plans.events import read_events, views, with_known
from footfall.sinks.tables import replace_table
from footfall.storage.scratch import materialize, create_scratch_folder

CANDIDATE_SIZES_LOG2 = (6, 12, 18, 27, 29)
DAYS_PER_WEEK = 7


def assign_bit_offsets(
    events: DataFrame, visitor_hash: VisitorHash = VisitorHash()
) -> DataFrame:
    """Return each user's ``bit_offset`` and the total number of users that hash to it (``users_on_bit``)."""
    users = with_known(events, "user_id").select("user_id").distinct()
    offsets = materialize(
        users.withColumn("bit_offset", visitor_hash.offset("user_id"))
    )
    collisions = (
        offsets.groupBy("bit_offset")
        .agg(F.count("*").alias("users_on_bit"))
        .where("users_on_bit > 1")
    )
    offsets_with_counts = lookup_join(
        offsets, collisions, ["bit_offset"], "left"
    ).fillna({"users_on_bit": 1})
    return offsets_with_counts.select("user_id", "bit_offset", "users_on_bit")


def build_hourly_bitmaps(
    events: DataFrame, visitor_hash: VisitorHash = VisitorHash()
) -> DataFrame:
    """Build a visitor bitmap per hour. Views are deduplicated first, so each user is hashed once per hour."""
    visitors = (
        views(events, "user_id", "ts_s")
        .select(window_end_ms("ts_s"), "user_id")
        .distinct()
    )
    return build_bitmaps(visitors, ["window_end_ms"], visitor_hash.offset("user_id"))


def roll_up_bitmaps(hourly_bitmaps: DataFrame) -> DataFrame:
    """Roll up hourly bitmaps into daily and trailing seven-day unique visitor counts."""
    day = day_number(F.expr("window_end_ms div 1000") - 1)
    daily_bitmaps = merge_bitmaps(hourly_bitmaps.withColumn("day", day), ["day"])
    current_day_bits = F.when(F.col("day") == F.col("week_end"), F.col("bits"))
    return (
        daily_bitmaps.withColumn(
            "week_end", F.explode(F.sequence("day", F.col("day") + (DAYS_PER_WEEK - 1)))
        )
        .groupBy("week_end", "word")
        .agg(
            F.bit_or(current_day_bits).alias("day_bits"),
            F.bit_or("bits").alias("week_bits"),
        )
        .groupBy("week_end")
        .agg(
            count_bits("day_bits").alias("uv_day"),
            count_bits("week_bits").alias("uv_week"),
        )
        .where("uv_day is not null")
        .select(format_day("week_end").alias("day_utc"), "uv_day", "uv_week")
    )


def compare_bitmap_sizes(
    events: DataFrame,
    sizes_log2: Sequence[int] = CANDIDATE_SIZES_LOG2,
    multiplier: int = BITMAP_MULTIPLIER,
) -> DataFrame:
    """Compare exact and bitmap visitor counts per hour and bitmap size. ``missed`` is the collision undercount."""
    visitors = (
        views(events, "user_id", "ts_s")
        .select(window_end_ms("ts_s"), "user_id")
        .distinct()
    )
    # An offset in a smaller bitmap is the low-order bits of the offset in the largest, so one hash covers all sizes.
    offsets = visitors.withColumn(
        "offset", VisitorHash(1 << max(sizes_log2), multiplier).offset("user_id")
    )
    bit_offset = F.col("offset") % F.expr("shiftleft(1L, size_log2)")
    return (
        explode_values(offsets, "size_log2", sizes_log2)
        .groupBy("window_end_ms", "size_log2")
        .agg(
            F.count("*").alias("exact_uv"),
            F.count_distinct(bit_offset).alias("bitmap_uv"),
        )
        .withColumn("missed", F.col("exact_uv") - F.col("bitmap_uv"))
    )


def find_first_view_per_bit(
    view_events: DataFrame, visitor_hash: VisitorHash
) -> DataFrame:
    """Return the ``seq`` of the first view to set each ``bit`` in each hour."""
    first_views = view_events.groupBy(window_end_ms("ts_s"), "user_id").agg(
        F.min("seq").alias("seq")
    )
    bit_offset = visitor_hash.offset("user_id").alias("bit")
    return first_views.groupBy("window_end_ms", bit_offset).agg(
        F.min("seq").alias("seq")
    )


def add_running_uv(view_events: DataFrame, uv_increments: DataFrame) -> DataFrame:
    """Compute ``uv`` for each view as the running sum of new ``visitors`` within its hour, ordered by ``seq``."""
    view_events = view_events.select(
        window_end_ms("ts_s"),
        "seq",
        F.lit(0).alias("visitors"),
        F.lit(True).alias("is_view"),
    )
    timeline = view_events.union(
        uv_increments.select("window_end_ms", "seq", "visitors", F.lit(False))
    )
    ordered = order_within_keys(
        timeline, ["window_end_ms"], ["seq", "is_view"], sized_like=view_events
    )
    return (
        ordered.with_running_sum("uv", "visitors")
        .rows.where("is_view")
        .select("seq", "window_end_ms", "uv")
    )


def count_running_visitors(
    events: DataFrame, visitor_hash: VisitorHash = VisitorHash()
) -> DataFrame:
    """Return the number of bits set in the hourly bitmap after each view, in arrival order."""
    view_events = views(events, "user_id", "ts_s")
    first_views = materialize(
        find_first_view_per_bit(view_events, visitor_hash).drop("bit")
    )
    return add_running_uv(view_events, first_views.withColumn("visitors", F.lit(1)))


@command
def visitor_bit_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each user's offset in the visitor bitmap and report hash collisions."""
    return assign_bit_offsets(read_events(spark, data_dir))


@command
def daily_visitors_from_bitmaps(
    spark: SparkSession, data_dir: str, *, bitmap_path: str | None = None
) -> DataFrame:
    """Store hourly visitor bitmaps and roll them up into daily and seven-day counts."""
    bitmaps = build_hourly_bitmaps(read_events(spark, data_dir))
    return roll_up_bitmaps(
        replace_table(bitmaps, bitmap_path or create_scratch_folder(spark, "bitmaps"))
    )


@command
def bitmap_size_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare bitmap and exact visitor counts across five bitmap sizes to help choose a size."""
    return compare_bitmap_sizes(read_events(spark, data_dir))


@command
def running_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the running bitmap count of hourly unique visitors at each stored view."""
    return count_running_visitors(read_events(spark, data_dir))
