"""Simulate the effect of allowed lateness on URL windows, row by row, from a stored access log.

Lateness is evaluated per request and window: the same request can be dropped from its earliest windows,
late but counted in the next ones, and on time for the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.commands import command
from footfall.functions.clock import floor_div
from footfall.operators.arrival import LatenessPolicy
from footfall.operators.joins import explode_values
from footfall.operators.ordered import order_within_keys
from footfall.operators.windows import (
    SlidingWindows,
    explode_windows,
    clip_spans_after,
    clip_spans_until,
    with_window_spans,
    top_n_by_frequency,
    sum_spans,
)
from footfall.plans.events import read_requests
from footfall.plans.lateness.disorder import add_stream_clock
from footfall.plans.trending.urls import TOP_URLS, URL_WINDOWS
from footfall.storage.scratch import materialize

ACCESS_LATENESS = LatenessPolicy(disorder_s=1, allowed_s=60)
ALLOWED_LATENESS_CANDIDATES_S = (0, 10, 30, 60, 120, 300, 900, 3600)


def audit_lateness(
    requests: DataFrame,
    windows: SlidingWindows = URL_WINDOWS,
    lateness: LatenessPolicy = ACCESS_LATENESS,
) -> DataFrame:
    """Count the ``on_time``, ``late_counted`` and ``dropped`` requests in each window.

    Each request expands to three nested spans: all its windows, those that count it, and those it is on time for.
    """
    spans = with_window_spans(add_stream_clock(requests), windows)
    first_open_end = windows.first_end(F.col("clock_s") - lateness.total_s)
    first_on_time_end = windows.first_end(F.col("clock_s") - lateness.disorder_s)
    span_starts = {
        "arrived": F.col("first_end"),
        "counted": first_open_end,
        "on_time": first_on_time_end,
    }
    span_structs = [
        F.struct(
            F.lit(name).alias("part"), F.greatest("first_end", start).alias("first_end")
        )
        for name, start in span_starts.items()
    ]
    nested_spans = spans.select("last_end", F.inline(F.array(*span_structs))).where(
        "first_end <= last_end"
    )
    totals = sum_spans(
        nested_spans,
        windows,
        [],
        **{name: (F.col("part") == name).cast("int") for name in span_starts},
    )
    return explode_windows(totals, windows).select(
        "window_end_ms",
        "on_time",
        (F.col("counted") - F.col("on_time")).alias("late_counted"),
        (F.col("arrived") - F.col("counted")).alias("dropped"),
    )


def compare_allowed_lateness(
    requests: DataFrame,
    windows: SlidingWindows = URL_WINDOWS,
    candidates_s: Sequence[int] = ALLOWED_LATENESS_CANDIDATES_S,
    disorder_s: int = ACCESS_LATENESS.disorder_s,
) -> DataFrame:
    """For each allowed lateness, count requests dropped from any or all windows and compute the share of counts lost."""
    spans = with_window_spans(add_stream_clock(requests), windows)
    lateness_histogram = spans.groupBy(
        (F.col("clock_s") - F.col("first_end") - disorder_s).alias("overdue_s"),
        (floor_div(F.col("last_end") - F.col("first_end"), windows.slide_s) + 1).alias(
            "windows"
        ),
    ).count()
    closed_windows = (
        floor_div(F.col("overdue_s") - F.col("allowed_s"), windows.slide_s) + 1
    )
    missed_windows = F.least(F.greatest(closed_windows, F.lit(0)), "windows")
    request_count = F.col("count")
    return (
        explode_values(lateness_histogram, "allowed_s", candidates_s)
        .groupBy("allowed_s")
        .agg(
            F.sum(F.when(missed_windows > 0, request_count).otherwise(0)).alias(
                "requests_affected"
            ),
            F.sum(
                F.when(missed_windows == F.col("windows"), request_count).otherwise(0)
            ).alias("requests_lost"),
            (
                F.sum(missed_windows * request_count)
                / F.sum(F.col("windows") * request_count)
            ).alias("share_of_counts_lost"),
        )
    )


def replay_url_ranking(
    requests: DataFrame,
    windows: SlidingWindows = URL_WINDOWS,
    lateness: LatenessPolicy = ACCESS_LATENESS,
    n: int = TOP_URLS,
) -> DataFrame:
    """Return the top ``n`` URLs per window, counting only requests that arrived before the window closed."""
    spans = with_window_spans(add_stream_clock(requests, "url"), windows)
    return top_n_by_frequency(
        clip_spans_after(spans, windows, F.col("clock_s") - lateness.total_s),
        windows,
        "url",
        n,
    )


def list_revisions(
    requests: DataFrame,
    windows: SlidingWindows = URL_WINDOWS,
    lateness: LatenessPolicy = ACCESS_LATENESS,
) -> DataFrame:
    """Return the URL's updated ``view_count`` for each accepted late request and each window it revises."""
    spans = with_window_spans(materialize(add_stream_clock(requests, "url")), windows)
    on_time_counts, late_requests = split_by_timeliness(spans, windows, lateness)
    return compute_late_running_counts(late_requests, on_time_counts)


def split_by_timeliness(
    spans: DataFrame, windows: SlidingWindows, lateness: LatenessPolicy
) -> tuple[DataFrame, DataFrame]:
    """Return the on-time request ``count`` per URL and span, and one row per accepted late request and window."""
    watermark_s = F.col("clock_s") - lateness.disorder_s
    close_cutoff_s = F.col("clock_s") - lateness.total_s
    on_time_counts = (
        clip_spans_after(spans, windows, watermark_s)
        .groupBy("url", "first_end", "last_end")
        .count()
    )
    return on_time_counts, explode_windows(
        clip_spans_until(
            clip_spans_after(spans, windows, close_cutoff_s), windows, watermark_s
        ),
        windows,
    )


def compute_late_running_counts(
    late_requests: DataFrame, on_time_counts: DataFrame
) -> DataFrame:
    """Compute the running ``view_count`` per URL and window at each late request from ``split_by_timeliness``.

    The stream clock is monotonic, so all of a window's on-time requests arrive before its late ones.
    The count is therefore the URL's on-time total plus the request's rank among the late arrivals. A single
    running sum per URL, ordered by window end, gives both: each request emits +1 at the start of its span and
    -1 just after the end. Late requests emit these deltas per window, sorted after on-time rows in arrival order.
    """
    intervals = on_time_counts.select(
        "url",
        (F.col("first_end") * 1000).alias("from_ms"),
        (F.col("last_end") * 1000).alias("to_ms"),
        F.lit(None).alias("seq"),
        "count",
    ).union(
        late_requests.select("url", "window_end_ms", "window_end_ms", "seq", F.lit(1))
    )
    increment = F.struct(
        F.col("from_ms").alias("window_end_ms"), "seq", F.col("count").alias("change")
    )
    decrement = F.struct(
        (F.col("to_ms") + 1).alias("window_end_ms"),
        F.lit(None).alias("seq"),
        (-F.col("count")).alias("change"),
    )
    deltas = intervals.select("url", F.inline(F.array(increment, decrement)))
    ordered_deltas = order_within_keys(
        deltas, ["url"], ["window_end_ms", "seq"], sized_like=late_requests
    )
    running_totals = ordered_deltas.with_running_sum("view_count", "change").rows
    return running_totals.where(F.col("seq").isNotNull()).select(
        "seq", "window_end_ms", "url", "view_count"
    )


@command
def access_lateness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the on-time, accepted late and dropped requests in each window."""
    return audit_lateness(read_requests(spark, data_dir))


@command
def lateness_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how much data the streaming URL ranking would drop under several allowed lateness settings."""
    return compare_allowed_lateness(read_requests(spark, data_dir))


@command
def hot_urls_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the final URL rankings of a streaming job that strictly enforces allowed lateness."""
    return replay_url_ranking(read_requests(spark, data_dir))


@command
def url_count_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the URL count updates triggered by each accepted late request."""
    return list_revisions(read_requests(spark, data_dir))
