"""URL rankings that are published as soon as their window ends and revised as late requests arrive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.commands import command
from footfall.operators.arrival import LatenessPolicy, with_stream_clock
from footfall.operators.joins import lookup_join
from footfall.operators.leaderboards import incremental_top_n
from footfall.operators.ordered import order_within_keys
from footfall.operators.windows import (
    SlidingWindows,
    clip_spans_after,
    clip_spans_until,
    with_window_spans,
    sum_spans,
    top_n_per_window,
)
from footfall.plans.lateness.allowance import (
    ACCESS_LATENESS,
    compute_late_running_counts,
    split_by_timeliness,
)
from footfall.plans.trending.urls import TOP_URLS, URL_REPORT, URL_WINDOWS
from footfall.sinks.reports import publish_reports
from footfall.sinks.tables import write_batch
from footfall.sources.lines import ACCESS_FORMAT
from footfall.sources.replay import DELIVERIES, replay_stream
from footfall.sources.text import read_ordered_line_stream
from footfall.storage.scratch import materialize
from footfall.streaming.handover import PendingRowStore, clock_minus
from footfall.streaming.jobs import MicroBatchJob, Until

REVISION_COLUMNS = [
    "window_end_ms",
    "revision",
    "rank",
    "url",
    "view_count",
    "cause_seq",
]


class RevisedUrlsJob(MicroBatchJob):
    """Appends each window's ranking after the out-of-order delay, then a revision per late request that changes it.

    Lateness is evaluated per row in ``seq`` order, so results do not depend on micro-batch boundaries. Lines from
    text files are assigned sequence numbers in ``place`` order, restarting in each micro-batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        windows: SlidingWindows = URL_WINDOWS,
        lateness: LatenessPolicy = ACCESS_LATENESS,
        n: int = TOP_URLS,
        *,
        prints: bool = False,
    ):
        super().__init__(spark, path)
        self.windows = windows
        self.lateness = lateness
        self.n = n
        self.prints = prints
        self.counts = PendingRowStore(spark, f"{self.path}/open")
        self.last_revisions = PendingRowStore(spark, f"{self.path}/last-revisions")
        self.pin(**vars(windows), **vars(lateness), n=n)

    def transform(self, stream: DataFrame) -> DataFrame:
        return ACCESS_FORMAT.parse(stream).select(
            "seq" if "seq" in stream.columns else "place", "ts_s", "url"
        )

    def write(self, batch: DataFrame, batch_id: int) -> None:
        state, prev_clock_s = self.counts.before(batch_id)
        spans = with_window_spans(
            materialize(with_stream_clock(_add_sequence_numbers(batch), prev_clock_s)),
            self.windows,
        )
        batch_counts = clip_spans_after(
            spans, self.windows, F.col("clock_s") - self.lateness.total_s
        )
        batch_counts = batch_counts.groupBy("url", "first_end", "last_end").agg(
            F.count("*"), F.max("ts_s")
        )
        batch_counts = batch_counts.toDF(
            "url", "first_end", "last_end", "count", "ts_s"
        )
        drop_expired = partial(
            self._after, clock_s=prev_clock_s, delay_s=self.lateness.total_s
        )
        self.counts.add(batch_id, batch_counts, F.col("ts_s"), drop_expired)
        clock_s = self.counts.clock_before(batch_id + 1)

        # All of a window's on-time requests arrive before its first late request.
        baseline, late_requests = split_by_timeliness(
            spans, self.windows, self.lateness
        )
        if state is not None:
            baseline = baseline.union(drop_expired(state).drop("ts_s"))
        baseline = clip_spans_until(
            baseline, self.windows, clock_minus(clock_s, self.lateness.disorder_s)
        )
        rankings = materialize(self._rank(baseline))
        is_unpublished = F.coalesce(
            F.col("window_end_ms")
            > clock_minus(prev_clock_s, self.lateness.disorder_s) * 1000,
            F.lit(True),
        )
        revisions = self._revise(
            rankings, compute_late_running_counts(late_requests, baseline), batch_id
        )
        self._remember(
            self._publish(
                rankings.where(is_unpublished).unionByName(revisions), batch_id
            ),
            batch_id,
            clock_s,
        )

    def finish(self) -> None:
        """Flush the windows that have not ended as the next batch, which is overwritten if more input arrives."""
        batch_id = self.last_batch_id() + 1
        state, clock_s = self.counts.before(batch_id)
        if state is not None:
            self._publish(
                self._rank(self._after(state, clock_s, self.lateness.disorder_s)),
                batch_id,
            )

    def _after(self, spans: DataFrame, clock_s: int | None, delay_s: int) -> DataFrame:
        return clip_spans_after(spans, self.windows, clock_minus(clock_s, delay_s))

    def _rank(self, spans: DataFrame) -> DataFrame:
        totals = sum_spans(spans, self.windows, ["url"], view_count=F.col("count"))
        ranked = top_n_per_window(totals, self.windows, "url", "view_count", self.n)
        return ranked.withColumns(
            {
                "revision": F.lit(0).cast("bigint"),
                "cause_seq": F.lit(None).cast("bigint"),
            }
        )

    def _revise(
        self, rankings: DataFrame, count_updates: DataFrame, batch_id: int
    ) -> DataFrame:
        revisions = incremental_top_n(
            rankings, count_updates, "window_end_ms", "url", "view_count", self.n
        )
        prev_revisions, _ = self.last_revisions.before(batch_id)
        if prev_revisions is not None:
            revisions = lookup_join(
                revisions,
                prev_revisions.withColumnRenamed("revision", "last"),
                ["window_end_ms"],
                "left",
            )
            revisions = revisions.withColumn(
                "revision", F.col("revision") + F.coalesce("last", F.lit(0))
            )
        return revisions.withColumnRenamed("seq", "cause_seq").select(REVISION_COLUMNS)

    def _publish(self, rankings: DataFrame, batch_id: int) -> DataFrame:
        published = write_batch(
            rankings.select(REVISION_COLUMNS), self.result_path, batch_id
        )
        if self.prints:
            publish_reports(published, "url", URL_REPORT, versions=["revision"])
        return published

    def _remember(
        self, published: DataFrame, batch_id: int, clock_s: int | None
    ) -> None:
        """Save the latest revision number of each window that still accepts late requests."""
        prev_revisions, _ = self.last_revisions.before(batch_id)
        revisions = published.select("window_end_ms", "revision")
        revisions = (
            revisions if prev_revisions is None else revisions.union(prev_revisions)
        )
        unexpired = revisions.where(
            F.col("window_end_ms") > clock_minus(clock_s, self.lateness.total_s) * 1000
        )
        latest = unexpired.groupBy("window_end_ms").agg(
            F.max("revision").alias("revision")
        )
        self.last_revisions.save(batch_id, latest, clock_s)


def _add_sequence_numbers(batch: DataFrame) -> DataFrame:
    if "seq" in batch.columns:
        return materialize(batch)
    lines = materialize(batch.withColumn("read", F.monotonically_increasing_id()))
    return (
        order_within_keys(lines, [], ["place", "read"])
        .with_running_sum("seq", F.lit(1))
        .rows.drop("place", "read")
    )


@command
def live_provisional_urls(
    spark: SparkSession,
    source: str,
    job_path: str,
    *,
    window_s: int = URL_WINDOWS.size_s,
    slide_s: int = URL_WINDOWS.slide_s,
    disorder_s: int = ACCESS_LATENESS.disorder_s,
    lateness_s: int = ACCESS_LATENESS.allowed_s,
    top: int = TOP_URLS,
    prints: bool = False,
    until: Until = "stopped",
) -> DataFrame | None:
    """Write each window's initial URL ranking from incoming log files, plus revisions caused by late requests."""
    windows = SlidingWindows(window_s, slide_s)
    lateness = LatenessPolicy(disorder_s, lateness_s)
    job = RevisedUrlsJob(spark, job_path, windows, lateness, top, prints=prints)
    return job.run(read_ordered_line_stream(spark, source), until)


@command
def hot_urls_provisional(
    spark: SparkSession, data_dir: str, *, deliveries: int = DELIVERIES
) -> DataFrame:
    """Replay the stored access log and publish each window's initial top five URLs and all later revisions."""
    return RevisedUrlsJob(spark).replay(
        replay_stream(spark, data_dir, "access_lines", deliveries)
    )
