"""Streaming verification of ad clicks against ad impressions (``show`` events)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.commands import command
from footfall.functions.clock import HOUR_S, MINUTE_S
from footfall.operators.arrival import with_stream_clock
from footfall.operators.temporal import with_latest_event
from footfall.plans.events import with_known
from footfall.sinks.tables import write_batch
from footfall.sources.replay import DELIVERIES, replay_stream
from footfall.sources.tables import read_table_stream
from footfall.storage.scratch import materialize
from footfall.streaming.handover import PendingRowStore, clock_minus
from footfall.streaming.jobs import MicroBatchJob, Until

MAX_SHOW_TO_CLICK_S = 10 * MINUTE_S


class ClickVerificationJob(MicroBatchJob):
    """Appends one verdict per click: ``verified`` if its ad was shown in the preceding ``within_s``, or ``not_shown``.

    A row is late if its event time is more than ``lateness_s`` behind that of a row that arrived earlier. Lateness is
    evaluated per row, so it is independent of micro-batch boundaries. Late impressions are dropped and late clicks
    are marked ``too_late``. Other clicks are buffered until no matching impression can still arrive on time, then
    matched to their latest impression with an as-of join. A stream-stream join would instead pair each click with
    every impression and cause skew by sending a highly active user to a single task.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        within_s: int = MAX_SHOW_TO_CLICK_S,
        lateness_s: int = HOUR_S,
    ):
        super().__init__(spark, path)
        self.within_s = within_s
        self.lateness_s = lateness_s
        self.waiting = PendingRowStore(spark, f"{self.path}/open")
        self.pin(within_s=within_s, lateness_s=lateness_s)

    def transform(self, stream: DataFrame) -> DataFrame:
        ad_events = with_known(
            stream.where(F.col("behavior").isin("show", "click")),
            "user_id",
            "ad_id",
            "ts_s",
        )
        return ad_events.select(
            "seq",
            "user_id",
            "ad_id",
            "ts_s",
            (F.col("behavior") == "click").alias("is_click"),
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        prev_clock_s = self.waiting.clock_before(batch_id)
        is_late = (F.col("clock_s") - F.col("ts_s") > self.lateness_s).alias("too_late")
        new_df = materialize(
            with_stream_clock(batch_df, prev_clock_s).select(*batch_df.columns, is_late)
        )
        self.waiting.add(
            batch_id,
            new_df.where("not too_late"),
            F.col("ts_s"),
            lambda df: self._open(df, prev_clock_s),
        )
        pending_df, clock_s = self.waiting.before(batch_id + 1)
        ready_df = new_df.where("too_late and is_click")
        if pending_df is not None:
            ready_df = ready_df.union(
                self._open(pending_df, prev_clock_s).where(
                    F.col("ts_s") < clock_s - self.lateness_s
                )
            )
        write_batch(self._verdicts(ready_df), self.result_path, batch_id)

    def finish(self) -> None:
        """Flush verdicts for pending clicks as the next batch, which is overwritten if more input arrives."""
        batch_id = self.last_batch_id() + 1
        pending_df, clock_s = self.waiting.before(batch_id)
        if pending_df is not None:
            write_batch(
                self._verdicts(self._open(pending_df, clock_s)),
                self.result_path,
                batch_id,
            )

    def _open(self, df: DataFrame, clock_s: int | None) -> DataFrame:
        """Return the clicks still pending at ``clock_s`` and the impressions that they or later clicks could match."""
        if clock_s is None:
            return df
        watermark = clock_minus(clock_s, self.lateness_s)
        unexpired_df = df.where(F.col("ts_s") >= watermark - self.within_s)
        return unexpired_df.where(~F.col("is_click") | (F.col("ts_s") >= watermark))

    def _verdicts(self, df: DataFrame) -> DataFrame:
        impressions = df.where("not is_click").drop("is_click", "too_late")
        clicks = with_latest_event(
            df.where("is_click"),
            impressions,
            ["user_id", "ad_id"],
            "show",
            within_s=self.within_s,
        )
        impression = F.when(~F.col("too_late"), F.col("show"))
        verdict = (
            F.when(F.col("too_late"), "too_late")
            .when(impression.isNotNull(), "verified")
            .otherwise("not_shown")
        )
        match_cols = impression["seq"].alias("show_seq"), (
            F.col("ts_s") - impression["ts_s"]
        ).alias("delay_s")
        return clicks.select(
            "seq", "user_id", "ad_id", verdict.alias("verdict"), *match_cols
        )


@command
def live_click_verification(
    spark: SparkSession,
    source: str,
    job_path: str,
    *,
    within_s: int = MAX_SHOW_TO_CLICK_S,
    lateness_s: int = HOUR_S,
    until: Until = "stopped",
) -> DataFrame | None:
    """Verify ad clicks against impressions in a Parquet stream of promotion events."""
    job = ClickVerificationJob(spark, job_path, within_s, lateness_s)
    return job.run(read_table_stream(spark, source, "promo_events"), until)


@command
def click_verification_stream(
    spark: SparkSession, data_dir: str, *, deliveries: int = DELIVERIES
) -> DataFrame:
    """Replay the promotion events and verify ad clicks against impressions, with one final verdict per click."""
    return ClickVerificationJob(spark).replay(
        replay_stream(spark, data_dir, "promo_events", deliveries)
    )
