"""Crawler detection based on request rate and the number of distinct pages requested."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.commands import command
from footfall.functions.clock import HOUR_S
from footfall.functions.text import is_static, page_of
from footfall.operators.joins import lookup_join
from footfall.operators.ordered import order_within_keys
from footfall.plans.events import read_requests
from footfall.sinks.tables import replace_table
from footfall.storage.scratch import StoredTable, materialize, create_scratch_folder


@dataclass(frozen=True)
class CrawlerRule:
    """Thresholds for classifying an IP address as a crawler.

    A crawler makes at least ``least_peak`` requests in a sliding window of ``span_s`` seconds and requests at least
    ``least_pages`` distinct pages overall. Unlike a browser or a shared gateway, it also loads fewer than one static
    file per ``requests_per_static`` requests.
    """

    least_peak: int = 10
    least_pages: int = 30
    requests_per_static: int = 20
    span_s: int = HOUR_S


def classify_crawler_ips(
    requests: DataFrame, rule: CrawlerRule = CrawlerRule()
) -> DataFrame:
    """Compute exact request counts per IP address over the whole log and flag crawlers."""
    page = F.when(~is_static(page_of("url")), page_of("url")).alias("page")
    requests = materialize(requests.select("ip", "ts_s", page))
    ip_stats = requests.groupBy("ip").agg(
        F.count("*").alias("requests"),
        F.count_if(F.col("page").isNull()).alias("static_requests"),
        F.count_distinct("page").alias("distinct_pages"),
    )
    is_crawler = (
        (F.col("peak_requests") >= rule.least_peak)
        & (F.col("distinct_pages") >= rule.least_pages)
        & (F.col("static_requests") * rule.requests_per_static < F.col("requests"))
    )
    return ip_stats.join(
        _compute_peak_requests(requests, rule.span_s), "ip"
    ).withColumn("is_crawler", is_crawler)


def filter_excluded_ips(requests: DataFrame, list_path: str | None) -> DataFrame:
    """Drop requests from IP addresses on the stored exclusion list. Keep all requests if ``list_path`` is None."""
    if list_path is None:
        return requests
    return lookup_join(
        requests,
        StoredTable.open(requests.sparkSession, list_path),
        ["ip"],
        "left_anti",
    )


def _compute_peak_requests(requests: DataFrame, window_s: int) -> DataFrame:
    """Compute each IP address's peak request count in a sliding window of ``window_s`` seconds.

    Each request emits +1 at its timestamp and -1 one window later, so the peak is the maximum running sum.
    """
    increment = F.struct("ts_s", F.lit(1).alias("change"))
    decrement = F.struct(
        (F.col("ts_s") + window_s).alias("ts_s"), F.lit(-1).alias("change")
    )
    deltas = requests.select("ip", F.inline(F.array(increment, decrement))).groupBy(
        "ip", "ts_s"
    )
    return (
        order_within_keys(
            deltas.agg(F.sum("change").alias("change")),
            ["ip"],
            ["ts_s"],
            sized_like=requests,
        )
        .with_running_sum("in_span", "change")
        .per_key(
            lambda df: df.groupBy("ip").agg(F.max("in_span").alias("peak_requests"))
        )
        .rows
    )


@command
def crawler_addresses(
    spark: SparkSession,
    data_dir: str,
    *,
    list_path: str | None = None,
    least_peak: int = CrawlerRule.least_peak,
    least_pages: int = CrawlerRule.least_pages,
    requests_per_static: int = CrawlerRule.requests_per_static,
) -> DataFrame:
    """Classify every IP address in the access log and overwrite the crawler exclusion list that rankings can use."""
    rule = CrawlerRule(least_peak, least_pages, requests_per_static)
    classified_ips = materialize(
        classify_crawler_ips(read_requests(spark, data_dir), rule)
    )
    replace_table(
        classified_ips.where("is_crawler").select("ip"),
        list_path or create_scratch_folder(spark, "crawlers"),
    )
    return classified_ips
