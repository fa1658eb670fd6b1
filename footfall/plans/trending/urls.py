"""Rankings of the most requested URLs and pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.commands import command
from footfall.functions.clock import MINUTE_S, window_end_ms
from footfall.operators.ranking import top_n
from footfall.operators.reports import ReportStyle, render_reports
from footfall.operators.windows import (
    SlidingWindows,
    with_window_spans,
    top_n_by_frequency,
)
from footfall.plans.events import page_requests, read_requests
from footfall.plans.traffic.crawlers import filter_excluded_ips
from footfall.sinks.reports import publish_reports
from footfall.sources.lines import ACCESS_FORMAT
from footfall.sources.replay import replay_files
from footfall.sources.text import summarize_files
from footfall.storage.scratch import create_scratch_folder

URL_WINDOWS = SlidingWindows(size_s=10 * MINUTE_S, slide_s=5)
TOP_URLS = 5

# The URL report labels translate to "time", "URL" and "requests".
URL_REPORT = ReportStyle(
    time_label="时间：", key_label="URL=", count_label="访问量=", rule="=" * 54
)


def rank_urls(
    requests: DataFrame, windows: SlidingWindows = URL_WINDOWS, n: int = TOP_URLS
) -> DataFrame:
    """Return the ``n`` most requested URLs per window. All requests are counted and URLs are not normalized."""
    return top_n_by_frequency(with_window_spans(requests, windows), windows, "url", n)


def rank_pages(
    requests: DataFrame, window_s: int = 10 * MINUTE_S, n: int = TOP_URLS
) -> DataFrame:
    """Return the top ``n`` pages by GET requests per tumbling window, with distinct IP counts (``addresses``)."""
    page_hits = page_requests(requests.where(F.col("method") == "GET"))
    counts = page_hits.groupBy(window_end_ms("ts_s", window_s), "page").agg(
        F.count("*").alias("view_count"), F.count_distinct("ip").alias("addresses")
    )
    ranked = top_n(counts, ["window_end_ms"], "view_count", "page", n)
    return ranked.select("window_end_ms", "rank", "page", "view_count", "addresses")


@command
def hot_urls_from_files(
    spark: SparkSession,
    input_path: str,
    *,
    report_path: str | None = None,
    window_s: int = URL_WINDOWS.size_s,
    slide_s: int = URL_WINDOWS.slide_s,
    top: int = TOP_URLS,
    exclude_path: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Rank the most requested URLs in access log files, excluding the IP addresses listed at --exclude-path."""

    def filter_and_rank(requests: DataFrame) -> DataFrame:
        return rank_urls(
            filter_excluded_ips(requests, exclude_path),
            SlidingWindows(window_s, slide_s),
            top,
        )

    ranking = summarize_files(
        spark, input_path, ACCESS_FORMAT, filter_and_rank, strict=strict
    )
    publish_reports(ranking, "url", URL_REPORT, report_path)
    return ranking


@command
def hot_urls(
    spark: SparkSession,
    data_dir: str,
    *,
    report_path: str | None = None,
    exclude_path: str | None = None,
) -> DataFrame:
    """Rank the five most requested URLs per ten-minute sliding window in the stored access log."""
    input_path = replay_files(spark, data_dir, "access_lines")
    report_path = report_path or create_scratch_folder(spark, "reports")
    return hot_urls_from_files(
        spark, input_path, report_path=report_path, exclude_path=exclude_path
    )


@command
def hot_urls_report(
    spark: SparkSession,
    data_dir: str,
    *,
    time_label: str = URL_REPORT.time_label,
    key_label: str = URL_REPORT.key_label,
    count_label: str = URL_REPORT.count_label,
    rule: str = URL_REPORT.rule,
) -> DataFrame:
    """Render the top URLs per ten-minute sliding window as a text report."""
    ranking = rank_urls(read_requests(spark, data_dir))
    return render_reports(
        ranking, "url", ReportStyle(time_label, key_label, count_label, rule)
    )


@command
def hot_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank pages per ten-minute tumbling window, excluding static files and stripping query strings."""
    return rank_pages(read_requests(spark, data_dir))
