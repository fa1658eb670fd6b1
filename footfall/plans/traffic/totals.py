"""Site-wide page views and exact unique visitor counts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.commands import command
from footfall.functions.behaviors import BUY, VIEW, behavior_counts, is_behavior
from footfall.functions.clock import (
    DAY_S,
    HOUR_S,
    MINUTE_S,
    day_number,
    format_day,
    floor_to,
    hour_of_day,
    hour_text,
    window_end_ms,
)
from footfall.operators.joins import explode_values
from footfall.operators.ranking import top_n
from footfall.operators.windows import (
    SlidingWindows,
    deduplicate_spans,
    explode_windows,
    with_window_spans,
    sum_spans,
)
from footfall.plans.events import read_events, views, with_known
from footfall.sinks.console import print_rows
from footfall.sinks.tables import replace_table
from footfall.sources.lines import BEHAVIOR_FORMAT
from footfall.sources.replay import replay_files
from footfall.sources.text import summarize_files
from footfall.storage.scratch import create_scratch_folder

TRAFFIC_WINDOWS = SlidingWindows(size_s=HOUR_S, slide_s=5 * MINUTE_S)
PAGE_VIEW_LABEL = "pv count"
VISITOR_LABEL = "uv count"


def count_page_views(events: DataFrame, window_s: int = HOUR_S) -> DataFrame:
    """Count page views (``pv``) per non-empty tumbling window."""
    return (
        views(events, "ts_s")
        .groupBy(window_end_ms("ts_s", window_s))
        .agg(F.count("*").alias("pv"))
    )


def count_visitors(events: DataFrame, window_s: int = HOUR_S) -> DataFrame:
    """Compute the exact unique visitor count (``uv``) per non-empty tumbling window."""
    view_events = views(events, "user_id", "ts_s")
    return view_events.groupBy(window_end_ms("ts_s", window_s)).agg(
        F.count_distinct("user_id").alias("uv")
    )


def count_sliding_traffic(
    events: DataFrame, windows: SlidingWindows = TRAFFIC_WINDOWS
) -> DataFrame:
    """Count page views and exact unique visitors per sliding window.

    Views with a null ``user_id`` count towards ``pv`` only.
    """
    spans = with_window_spans(views(events, "ts_s"), windows)
    view_spans = spans.select(
        "first_end", "last_end", F.lit(1).alias("pv"), F.lit(0).alias("uv")
    )
    visitor_spans = deduplicate_spans(
        with_known(spans, "user_id"), windows, ["user_id"]
    )
    combined_spans = view_spans.union(
        visitor_spans.select("first_end", "last_end", F.lit(0), F.lit(1))
    )
    totals = sum_spans(combined_spans, windows, [], pv=F.col("pv"), uv=F.col("uv"))
    return explode_windows(totals, windows).select("window_end_ms", "pv", "uv")


def flag_anomalous_hours(events: DataFrame, factor: float = 2.0) -> DataFrame:
    """Flag spikes and drops in hourly page views against the median for the same hour of day.

    Covers every hour from the first view to the last, filling gaps with zero.
    """
    counts = (
        views(events, "ts_s")
        .groupBy(floor_to("ts_s", HOUR_S).alias("hour_s"))
        .agg(F.count("*").alias("pv"))
    )
    time_range = counts.agg(
        F.min("hour_s").alias("first_s"), F.max("hour_s").alias("last_s")
    )
    days = time_range.withColumn(
        "day", F.explode(F.sequence(day_number("first_s"), day_number("last_s")))
    )
    hour_spine = (
        explode_values(days, "hour", range(24))
        .withColumn("hour_s", F.col("day") * DAY_S + F.col("hour") * HOUR_S)
        .where("hour_s between first_s and last_s")
        .select("hour_s", F.lit(0).alias("pv"))
    )
    filled_counts = (
        counts.union(hour_spine).groupBy("hour_s").agg(F.sum("pv").alias("pv"))
    )
    with_baseline = filled_counts.withColumn(
        "usual_pv", F.median("pv").over(Window.partitionBy(hour_of_day("hour_s")))
    )
    status = (
        F.when(F.col("pv") > F.col("usual_pv") * factor, "spike")
        .when(F.col("pv") < F.col("usual_pv") / factor, "drop")
        .otherwise("normal")
    )
    return with_baseline.select(
        window_end_ms("hour_s"), "pv", "usual_pv", status.alias("status")
    )


def build_dashboard(events: DataFrame) -> DataFrame:
    """Aggregate views, visitors, purchases, buyers and the most viewed item per hour, per day and overall."""
    views_and_buys = with_known(events, "ts_s").where(is_behavior(VIEW, BUY))
    user_counts = _roll_up_by_period(
        views_and_buys, "user_id", behavior_counts(VIEW, BUY)
    )
    has_user_id = F.col("user_id").isNotNull()
    totals = user_counts.groupBy("day", "hour_s").agg(
        F.sum("views").alias("pv"),
        F.count_if(has_user_id & (F.col("views") > 0)).alias("uv"),
        F.sum("buys").alias("buys"),
        F.count_if(has_user_id & (F.col("buys") > 0)).alias("buyers"),
    )
    item_counts = _roll_up_by_period(
        views(views_and_buys, "item_id"), "item_id", behavior_counts(VIEW)
    )
    top_items = top_n(item_counts, ["day", "hour_s"], "views", "item_id", 1)
    top_items = top_items.select("day", "hour_s", F.col("item_id").alias("top_item_id"))
    return _label_periods(totals).join(
        _label_periods(top_items), ["grain", "period_utc"], "left"
    )


def _roll_up_by_period(
    events: DataFrame, key: str, count_exprs: list[Column]
) -> DataFrame:
    """Aggregate counts per key and hour, with daily (null ``hour_s``) and overall (also null ``day``) rollups."""
    hourly = events.groupBy(key, floor_to("ts_s", HOUR_S).alias("hour_s")).agg(
        *count_exprs
    )
    sum_exprs = [F.sum(name).alias(name) for name in hourly.drop(key, "hour_s").columns]
    grains = [[key, "day", "hour_s"], [key, "day"], [key]]
    return (
        hourly.withColumn("day", day_number("hour_s"))
        .groupingSets(grains, *grains[0])
        .agg(*sum_exprs)
    )


def _label_periods(df: DataFrame) -> DataFrame:
    is_hour = F.col("hour_s").isNotNull()
    is_day = F.col("day").isNotNull()
    return df.select(
        F.when(is_hour, "hour").when(is_day, "day").otherwise("all").alias("grain"),
        F.when(is_hour, hour_text("hour_s"))
        .when(is_day, format_day("day"))
        .otherwise("all")
        .alias("period_utc"),
        *df.drop("day", "hour_s").columns,
    )


@command
def page_views_from_files(
    spark: SparkSession,
    input_path: str,
    *,
    window_s: int = HOUR_S,
    strict: bool = False,
) -> DataFrame:
    """Count and print the page views per window in behaviour text files."""
    count_fn = partial(count_page_views, window_s=window_s)
    counts = summarize_files(
        spark, input_path, BEHAVIOR_FORMAT, count_fn, strict=strict
    )
    print_rows(counts.orderBy("window_end_ms"), PAGE_VIEW_LABEL)
    return counts


@command
def unique_visitors_from_files(
    spark: SparkSession,
    input_path: str,
    *,
    window_s: int = HOUR_S,
    strict: bool = False,
) -> DataFrame:
    """Count and print the exact unique visitors per window in behaviour text files."""
    count_fn = partial(count_visitors, window_s=window_s)
    counts = summarize_files(
        spark, input_path, BEHAVIOR_FORMAT, count_fn, strict=strict
    )
    print_rows(counts.orderBy("window_end_ms"), VISITOR_LABEL)
    return counts


@command
def page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the page views per hour in the stored raw behaviour lines."""
    return page_views_from_files(spark, replay_files(spark, data_dir, "behavior_lines"))


@command
def unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the exact unique visitors per hour in the stored raw behaviour lines."""
    return unique_visitors_from_files(
        spark, replay_files(spark, data_dir, "behavior_lines")
    )


@command
def sliding_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page views and exact unique visitors over a one-hour window sliding every five minutes."""
    return count_sliding_traffic(read_events(spark, data_dir))


@command
def traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hours with more than twice or less than half the median views for that hour of day, including outages."""
    return flag_anomalous_hours(read_events(spark, data_dir))


@command
def traffic_dashboard(
    spark: SparkSession, data_dir: str, *, table_path: str | None = None
) -> DataFrame:
    """Overwrite the dashboard table of views, visitors, purchases and top items by hour, day and overall."""
    dashboard = build_dashboard(read_events(spark, data_dir))
    return replace_table(
        dashboard, table_path or create_scratch_folder(spark, "dashboard")
    )
