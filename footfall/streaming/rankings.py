"""Streaming top-N rankings over sliding windows: hot items from a topic and hot URLs from an access log."""

from __future__ import annotations

import math
from abc import abstractmethod
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.commands import command
from footfall.functions.behaviors import VIEW, is_behavior
from footfall.operators.arrival import LatenessPolicy
from footfall.operators.ranking import top_n
from footfall.operators.reports import ReportStyle
from footfall.operators.windows import (
    SlidingWindows,
    explode_windows,
    clip_spans_after,
    clip_spans_until,
    with_window_spans,
    sum_spans,
    top_n_per_window,
)
from footfall.plans.lateness.allowance import ACCESS_LATENESS
from footfall.plans.trending.items import ITEM_WINDOWS, LIVE_ITEM_REPORT, TOP_ITEMS
from footfall.plans.trending.urls import TOP_URLS, URL_REPORT, URL_WINDOWS
from footfall.sinks.reports import publish_reports
from footfall.sinks.tables import has_batch, write_batch
from footfall.sources.lines import ACCESS_FORMAT
from footfall.sources.replay import DELIVERIES, replay_lines, replay_topic
from footfall.sources.text import read_line_stream
from footfall.sources.topics import (
    BEHAVIOR_TOPIC,
    StartPosition,
    behavior_events,
    open_topic,
)
from footfall.streaming.handover import PendingRowStore, clock_minus
from footfall.streaming.jobs import MicroBatchJob, Until

# Which reports a job prints: none, each window's final report, or also provisional ones while it accepts late rows.
PrintMode = Literal["nothing", "final", "provisional"]

SMALL_WINDOW_COUNT = 16


class StreamingRankingJob(MicroBatchJob):
    """Publishes each window's ranking once, when the stream clock passes the window end plus the total lateness.

    A windowed streaming aggregation would keep state per key and window, or 120 counts per URL request. This job
    instead stores each batch's counts per key and slide, and reads them only when a window closes. Lateness is
    evaluated at micro-batch boundaries: a row counts towards each of its windows that is not yet published.
    """

    key: str
    style: ReportStyle

    def __init__(
        self,
        spark: SparkSession,
        path: str | None,
        windows: SlidingWindows,
        n: int,
        lateness: LatenessPolicy = LatenessPolicy(),
        *,
        strict: bool = False,
        prints: PrintMode = "nothing",
    ):
        super().__init__(spark, path)
        self.windows = windows
        self.n = n
        self.lateness = lateness
        self.strict = strict
        self.prints = prints
        self.slides = PendingRowStore(spark, f"{self.path}/open")
        self.pin(
            window_s=windows.size_s,
            slide_s=windows.slide_s,
            lateness_s=lateness.total_s,
        )

    @abstractmethod
    def events(self, stream: DataFrame) -> DataFrame:
        """Parse the input into events with ``ts_s`` and the key. Rows with a null key only advance the clock."""

    def transform(self, stream: DataFrame) -> DataFrame:
        return self.events(stream).select("ts_s", self.key)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        prev_clock_s = self.slides.clock_before(batch_id)
        counts = self._per_slide(
            with_window_spans(batch, self.windows).withColumn("view_count", F.lit(1))
        )
        is_late = F.col(self.key).isNotNull() & (
            F.col("first_end") <= clock_minus(prev_clock_s, self.lateness.total_s)
        )
        (late_count,) = self.slides.add(
            batch_id,
            counts,
            F.col("ts_s"),
            lambda state: self._per_slide(self._open(state, prev_clock_s)),
            F.sum(F.when(is_late, F.col("view_count"))),
        )
        self.count_late(late_count)
        clock_s = self.slides.clock_before(batch_id + 1)
        if num_closing := self._windows_closing(prev_clock_s, clock_s):
            spans = self._open(self.slides.before(batch_id + 1)[0], prev_clock_s)
            closed_spans = clip_spans_until(
                spans, self.windows, clock_minus(clock_s, self.lateness.total_s)
            )
            self._publish(
                self._rank(closed_spans, few=num_closing <= SMALL_WINDOW_COUNT),
                batch_id,
            )
        elif batch_id == 0 or has_batch(self.spark, self.result_path, batch_id):
            # An empty batch sets the schema of a new result table and overwrites premature output from ``finish``.
            self._publish(self._rank(counts.limit(0), few=True), batch_id)
        if self.prints == "provisional":
            publish_reports(self.provisional(batch_id), self.key, self.style)

    def finish(self) -> None:
        """Flush the open windows as the next batch, which is overwritten if more input arrives."""
        if (spans := self.open_spans()) is not None:
            has_few_windows = (
                self.windows.size_s + self.lateness.total_s
                <= SMALL_WINDOW_COUNT * self.windows.slide_s
            )
            self._publish(
                self._rank(spans, few=has_few_windows), self.last_batch_id() + 1
            )

    def open_spans(self) -> DataFrame | None:
        """Return the counts for unpublished windows, or None before the first event."""
        state, clock_s = self.slides.before(self.last_batch_id() + 1)
        return None if state is None else self._open(state, clock_s)

    def provisional(self, batch_id: int | None = None) -> DataFrame:
        """Return rankings for windows that have ended but still accept late rows, by default as of the last batch."""
        state, clock_s = self.slides.before(
            (self.last_batch_id() if batch_id is None else batch_id) + 1
        )
        if state is None:
            return self.result()
        ended_spans = clip_spans_until(
            self._open(state, clock_s),
            self.windows,
            clock_minus(clock_s, self.lateness.disorder_s),
        )
        return self._rank(ended_spans, few=True)

    def _per_slide(self, spans: DataFrame) -> DataFrame:
        by_slide = spans.groupBy(self.key, "first_end", "last_end")
        return by_slide.agg(
            F.sum("view_count").alias("view_count"), F.max("ts_s").alias("ts_s")
        )

    def _open(self, spans: DataFrame, clock_s: int | None) -> DataFrame:
        keyed_spans = spans.where(F.col(self.key).isNotNull())
        return clip_spans_after(
            keyed_spans, self.windows, clock_minus(clock_s, self.lateness.total_s)
        )

    def _windows_closing(self, prev_clock_s: int | None, clock_s: int | None) -> float:
        if prev_clock_s is None:
            return 0 if clock_s is None else math.inf
        delay_s = self.lateness.total_s + self.windows.size_s
        return (clock_s - delay_s) // self.windows.slide_s - (
            prev_clock_s - delay_s
        ) // self.windows.slide_s

    def _rank(self, spans: DataFrame, *, few: bool) -> DataFrame:
        """Return the top N keys per window. With ``few`` windows, exploding spans takes fewer steps than summing them."""
        if not few:
            totals = sum_spans(
                spans, self.windows, [self.key], view_count=F.col("view_count")
            )
            return top_n_per_window(
                totals, self.windows, self.key, "view_count", self.n
            )
        totals = explode_windows(spans, self.windows).groupBy("window_end_ms", self.key)
        totals = totals.agg(F.sum("view_count").alias("view_count"))
        ranked = top_n(totals, ["window_end_ms"], "view_count", self.key, self.n)
        return ranked.select("window_end_ms", "rank", self.key, "view_count")

    def _publish(self, ranking: DataFrame, batch_id: int) -> None:
        published = write_batch(ranking, self.result_path, batch_id)
        if self.prints != "nothing":
            publish_reports(published, self.key, self.style)


class HotItemsJob(StreamingRankingJob):
    """Ranks the most viewed items from topic records. Events of any behaviour type advance the clock."""

    key = "item_id"
    style = LIVE_ITEM_REPORT

    def events(self, stream: DataFrame) -> DataFrame:
        events = behavior_events(stream, strict=self.strict)
        return events.withColumn("item_id", F.when(is_behavior(VIEW), F.col("item_id")))


class HotUrlsJob(StreamingRankingJob):
    """Ranks the most requested URLs from access log lines."""

    key = "url"
    style = URL_REPORT

    def events(self, stream: DataFrame) -> DataFrame:
        return ACCESS_FORMAT.parse(stream, strict=self.strict)


@command
def live_hot_items(
    spark: SparkSession,
    broker: str,
    job_path: str,
    *,
    topic: str = BEHAVIOR_TOPIC,
    start: StartPosition = "latest",
    window_s: int = ITEM_WINDOWS.size_s,
    slide_s: int = ITEM_WINDOWS.slide_s,
    top: int = TOP_ITEMS,
    strict: bool = False,
    prints: PrintMode = "final",
    until: Until = "stopped",
) -> DataFrame | None:
    """Write and print the most viewed items from a topic as each sliding window closes."""
    job = HotItemsJob(
        spark,
        job_path,
        SlidingWindows(window_s, slide_s),
        top,
        strict=strict,
        prints=prints,
    )
    return job.run(open_topic(broker, topic).subscribe(spark, start, job_path), until)


@command
def live_hot_urls(
    spark: SparkSession,
    source: str,
    job_path: str,
    *,
    window_s: int = URL_WINDOWS.size_s,
    slide_s: int = URL_WINDOWS.slide_s,
    disorder_s: int = ACCESS_LATENESS.disorder_s,
    lateness_s: int = ACCESS_LATENESS.allowed_s,
    top: int = TOP_URLS,
    strict: bool = False,
    prints: PrintMode = "final",
    until: Until = "stopped",
) -> DataFrame | None:
    """Write and print the most requested URLs from incoming log files once each window's allowed lateness expires."""
    windows = SlidingWindows(window_s, slide_s)
    lateness = LatenessPolicy(disorder_s, lateness_s)
    job = HotUrlsJob(
        spark, job_path, windows, top, lateness, strict=strict, prints=prints
    )
    return job.run(read_line_stream(spark, source), until)


@command
def hot_items_stream(
    spark: SparkSession, data_dir: str, *, deliveries: int = DELIVERIES
) -> DataFrame:
    """Replay the stored topic and publish the three most viewed items as each one-hour sliding window closes."""
    return HotItemsJob(spark, None, ITEM_WINDOWS, TOP_ITEMS).replay(
        replay_topic(spark, data_dir, deliveries)
    )


@command
def hot_urls_stream(
    spark: SparkSession, data_dir: str, *, deliveries: int = DELIVERIES
) -> DataFrame:
    """Replay the stored access log and publish each window's top five URLs, allowing for late data."""
    job = HotUrlsJob(spark, None, URL_WINDOWS, TOP_URLS, ACCESS_LATENESS)
    return job.replay(replay_lines(spark, data_dir, "access_lines", deliveries))
