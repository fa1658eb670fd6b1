"""Item view counts, rankings and popularity scores."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.commands import command
from footfall.functions.clock import DAY_S, HOUR_S, MINUTE_S, window_end_ms
from footfall.operators.ranking import top_n
from footfall.operators.reports import ReportStyle, render_reports
from footfall.operators.windows import (
    SlidingWindows,
    deduplicate_spans,
    explode_windows,
    with_window_spans,
    top_n_by_frequency,
    sum_spans,
    top_n_per_window,
    apply_per_time_bucket,
)
from footfall.plans.events import read_events, views
from footfall.sinks.reports import publish_reports
from footfall.sources.lines import BEHAVIOR_FORMAT
from footfall.sources.replay import replay_files
from footfall.sources.tables import read_table
from footfall.sources.text import summarize_files
from footfall.storage.scratch import create_scratch_folder

ITEM_WINDOWS = SlidingWindows(size_s=HOUR_S, slide_s=5 * MINUTE_S)
TOP_ITEMS = 3

# The item report labels are Chinese for "time", "item id" and "views". The live report uses a full-width colon.
ITEM_REPORT = ReportStyle(
    time_label="时间: ", key_label="商品ID=", count_label="浏览量=", rule="=" * 40
)
LIVE_ITEM_REPORT = ReportStyle(
    time_label="时间：", key_label="商品ID=", count_label="浏览量=", rule="=" * 40
)


def count_item_views(
    events: DataFrame, windows: SlidingWindows = ITEM_WINDOWS
) -> DataFrame:
    """Compute ``view_count`` per item and window, omitting windows where the item has no views."""
    spans = with_window_spans(views(events, "item_id", "ts_s"), windows)
    counts = explode_windows(
        sum_spans(spans, windows, ["item_id"], view_count=F.lit(1)), windows
    )
    return counts.select("item_id", "window_end_ms", "view_count")


def rank_items(
    events: DataFrame, windows: SlidingWindows = ITEM_WINDOWS, n: int = TOP_ITEMS
) -> DataFrame:
    """Return the ``n`` most viewed items per window, counting repeated and late-arriving views."""
    return top_n_by_frequency(
        with_window_spans(views(events, "item_id", "ts_s"), windows),
        windows,
        "item_id",
        n,
    )


def rank_items_by_category(
    events: DataFrame, windows: SlidingWindows = ITEM_WINDOWS, n: int = TOP_ITEMS
) -> DataFrame:
    """Return the ``n`` most viewed items per window and category, using each event's own ``category_id``."""
    spans = with_window_spans(views(events, "item_id", "category_id", "ts_s"), windows)
    return top_n_by_frequency(spans, windows, "item_id", n, groups=["category_id"])


def rank_items_by_visitors(
    events: DataFrame, windows: SlidingWindows = ITEM_WINDOWS, n: int = TOP_ITEMS
) -> DataFrame:
    """Return the top ``n`` items per window by exact unique visitor count (``visitors``)."""
    spans = with_window_spans(views(events, "user_id", "item_id", "ts_s"), windows)

    def rank_bucket(bucket_spans: DataFrame) -> DataFrame:
        visitor_spans = deduplicate_spans(bucket_spans, windows, ["item_id", "user_id"])
        totals = sum_spans(visitor_spans, windows, ["item_id"], visitors=F.lit(1))
        return top_n_per_window(totals, windows, "item_id", "visitors", n)

    # Each view is sorted once for deduplication, twice for aggregation and at least once more for ranking.
    candidates = apply_per_time_bucket(
        spans, windows, ["item_id"], rank_bucket, rows_per_span=4
    )
    # Hot keys too large for one task were ranked separately, so re-rank the combined results.
    return top_n(candidates, ["window_end_ms"], "visitors", "item_id", n)


def find_ranking_streaks(
    ranking: DataFrame, windows: SlidingWindows = ITEM_WINDOWS
) -> DataFrame:
    """Return one row per streak of consecutive windows in which an item is ranked."""
    row_number = F.row_number().over(
        Window.partitionBy("item_id").orderBy("window_end_ms")
    )
    # Gaps and islands: the window end minus row_number * slide is constant within a streak.
    streak_id = F.col("window_end_ms") - row_number.cast("bigint") * (
        windows.slide_s * 1000
    )
    return (
        ranking.withColumn("run", streak_id)
        .groupBy("item_id", "run")
        .agg(
            F.min("window_end_ms").alias("first_end_ms"),
            F.max("window_end_ms").alias("last_end_ms"),
            F.count("*").alias("windows"),
            F.min("rank").alias("best_rank"),
            F.max("view_count").alias("peak_views"),
        )
        .drop("run")
    )


def rank_rising_items(events: DataFrame, n: int = TOP_ITEMS) -> DataFrame:
    """Return the top ``n`` items per hour by hour-over-hour increase in views."""
    hourly_groups = views(events, "item_id", "ts_s").groupBy(
        "item_id", window_end_ms("ts_s")
    )
    item_window = Window.partitionBy("item_id").orderBy("window_end_ms")
    is_consecutive_hour = (
        F.lag("window_end_ms").over(item_window)
        == F.col("window_end_ms") - HOUR_S * 1000
    )
    gains = (
        hourly_groups.agg(F.count("*").alias("view_count"))
        .withColumn(
            "previous_count",
            F.when(
                is_consecutive_hour, F.lag("view_count").over(item_window)
            ).otherwise(0),
        )
        .withColumn("gain", F.col("view_count") - F.col("previous_count"))
        .where("gain > 0")
    )
    ranked = top_n(gains, ["window_end_ms"], "gain", "item_id", n)
    return ranked.select(
        "window_end_ms", "rank", "item_id", "view_count", "previous_count", "gain"
    )


def compute_decayed_popularity(
    events: DataFrame, half_life_s: int = DAY_S
) -> DataFrame:
    """Compute each item's exponentially decayed view count (``heat``).

    A view's weight halves every ``half_life_s`` seconds, with age measured from the latest view across all items.
    """
    view_events = views(events, "item_id", "ts_s")
    age_s = view_events.agg(F.max("ts_s")).scalar() - F.col("ts_s")
    return (
        view_events.withColumn("weight", F.pow(F.lit(0.5), age_s / half_life_s))
        .groupBy("item_id")
        .agg(
            F.count("*").alias("view_count"),
            F.max("ts_s").alias("last_view_s"),
            F.sum("weight").alias("heat"),
        )
    )


@command
def hot_items_from_files(
    spark: SparkSession,
    input_path: str,
    *,
    report_path: str | None = None,
    window_s: int = ITEM_WINDOWS.size_s,
    slide_s: int = ITEM_WINDOWS.slide_s,
    top: int = TOP_ITEMS,
    strict: bool = False,
) -> DataFrame:
    """Rank the most viewed items in behaviour text files, and write or print one report per window."""
    rank_fn = partial(rank_items, windows=SlidingWindows(window_s, slide_s), n=top)
    ranking = summarize_files(
        spark, input_path, BEHAVIOR_FORMAT, rank_fn, strict=strict
    )
    publish_reports(ranking, "item_id", ITEM_REPORT, report_path)
    return ranking


@command
def hot_items(
    spark: SparkSession, data_dir: str, *, report_path: str | None = None
) -> DataFrame:
    """Rank the three most viewed items per one-hour sliding window in the stored raw behaviour lines."""
    input_path = replay_files(spark, data_dir, "behavior_lines")
    return hot_items_from_files(
        spark,
        input_path,
        report_path=report_path or create_scratch_folder(spark, "reports"),
    )


@command
def hot_items_report(
    spark: SparkSession,
    data_dir: str,
    *,
    time_label: str = ITEM_REPORT.time_label,
    key_label: str = ITEM_REPORT.key_label,
    count_label: str = ITEM_REPORT.count_label,
    rule: str = ITEM_REPORT.rule,
) -> DataFrame:
    """Render the top items per one-hour sliding window as a text report."""
    ranking = rank_items(
        BEHAVIOR_FORMAT.parse(read_table(spark, data_dir, "behavior_lines"))
    )
    return render_reports(
        ranking, "item_id", ReportStyle(time_label, key_label, count_label, rule)
    )


@command
def item_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views per item and one-hour sliding window, as the base table for rankings."""
    return count_item_views(read_events(spark, data_dir))


@command
def hot_items_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the three most viewed items per category and one-hour sliding window."""
    return rank_items_by_category(read_events(spark, data_dir))


@command
def hot_items_by_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank items by unique visitors, so that reloads and crawlers cannot inflate an item's rank."""
    return rank_items_by_visitors(read_events(spark, data_dir))


@command
def hot_item_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show when each item entered the top three and how long it stayed."""
    return find_ranking_streaks(rank_items(read_events(spark, data_dir)))


@command
def rising_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top three items per hour by hour-over-hour increase in views."""
    return rank_rising_items(read_events(spark, data_dir))


@command
def item_heat_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each item's recent popularity, decaying views with a one-day half-life."""
    return compute_decayed_popularity(read_events(spark, data_dir))
