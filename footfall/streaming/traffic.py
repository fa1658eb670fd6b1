"""Streaming page views, sessions and word counts, each published once when its window closes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.commands import command
from footfall.functions.behaviors import BUY, VIEW, behavior_counts, is_behavior
from footfall.functions.clock import HOUR_S
from footfall.functions.text import words
from footfall.operators.joins import lookup_join
from footfall.operators.temporal import summarize_sessions
from footfall.plans.traffic.journeys import SESSION_GAP_S
from footfall.sinks.tables import write_batch
from footfall.sources.replay import DELIVERIES, replay_stream, replay_topic
from footfall.sources.text import read_line_stream
from footfall.sources.topics import (
    BEHAVIOR_TOPIC,
    StartPosition,
    behavior_events,
    open_topic,
)
from footfall.storage.scratch import materialize, store_with_metrics
from footfall.streaming.handover import PendingRowStore, clock_minus
from footfall.streaming.jobs import MicroBatchJob, Until, UpsertJob, WindowJob

WORD_WINDOW_S = 5
SESSION_COUNT_COLUMNS = ("events", "views", "buys")


class PageViewsJob(WindowJob):
    """Counts page views per tumbling window from topic records that arrive in event-time order."""

    def __init__(
        self, spark: SparkSession, path: str | None = None, window_s: int = HOUR_S
    ):
        super().__init__(spark, path)
        self.window_s = window_s
        self.pin(window_s=window_s)

    def transform(self, stream: DataFrame) -> DataFrame:
        # Keep non-view events so that they still advance the watermark.
        return (
            behavior_events(stream)
            .withColumn("event_time", F.timestamp_seconds("ts_s"))
            .withWatermark("event_time", "0 seconds")
            .groupBy(F.window("event_time", f"{self.window_s} seconds"))
            .agg(F.count_if(is_behavior(VIEW)).alias("count"))
        )

    def label(self, windows: DataFrame) -> DataFrame:
        return (
            windows.where("count > 0")
            .select(F.unix_millis("window.end"), "count")
            .toDF("window_end_ms", "pv")
        )


class SessionsJob(MicroBatchJob):
    """Builds user sessions from topic records in event-time order. A session ends after ``gap_s`` of inactivity.

    Records older than the latest event of earlier micro-batches are dropped as late. Spark's session window would let
    them open a second session adjacent to a published one. Each batch adds only the sessions it changed to the state.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, gap_s: int = SESSION_GAP_S
    ):
        super().__init__(spark, path)
        self.gap_s = gap_s
        self.visits = PendingRowStore(spark, f"{self.path}/open")
        self.pin(gap_s=gap_s)

    def transform(self, stream: DataFrame) -> DataFrame:
        return behavior_events(stream).select("user_id", "behavior", "ts_s")

    def write(self, batch: DataFrame, batch_id: int) -> None:
        state, prev_clock_s = self.visits.before(batch_id)
        is_late = F.coalesce(F.col("ts_s") < prev_clock_s, F.lit(False))
        staged, (clock_s, late_count) = store_with_metrics(
            batch, F.greatest(F.max("ts_s"), F.lit(prev_clock_s)), F.count_if(is_late)
        )
        self.count_late(late_count)
        events = staged.rows.where(~is_late)
        is_closed = F.col("end_s") < clock_minus(clock_s, self.gap_s)
        aggregations = (
            F.max("ts_s").alias("end_s"),
            F.count("*").alias("events"),
            *behavior_counts(VIEW, BUY),
        )
        sessions = summarize_sessions(events, ["user_id"], self.gap_s, *aggregations)
        if state is not None:
            state = self._recent(state, prev_clock_s)
            affected_users = (
                events.select("user_id")
                .union(state.where(is_closed).select("user_id"))
                .distinct()
            )
            sessions = self._continued(
                _get_latest_sessions(
                    lookup_join(state, affected_users, ["user_id"], "left_semi")
                ),
                sessions,
            )
        sessions = materialize(sessions)
        write_batch(sessions.where(is_closed), self.result_path, batch_id)
        self.visits.add(
            batch_id,
            sessions.where(~is_closed),
            F.col("end_s"),
            lambda _: _get_latest_sessions(state),
        )

    def finish(self) -> None:
        """Flush the open sessions as the next batch, which is overwritten if more input arrives."""
        if (sessions := self.open_visits()) is not None:
            write_batch(sessions, self.result_path, self.last_batch_id() + 1)

    def open_visits(self) -> DataFrame | None:
        """Return the open sessions, or None before the first event."""
        state, clock_s = self.visits.before(self.last_batch_id() + 1)
        return (
            None
            if state is None
            else _get_latest_sessions(self._recent(state, clock_s))
        )

    def _recent(self, sessions: DataFrame, clock_s: int) -> DataFrame:
        return sessions.where(F.col("end_s") >= clock_minus(clock_s, self.gap_s))

    def _continued(
        self, open_sessions: DataFrame, new_sessions: DataFrame
    ) -> DataFrame:
        """Merge each user's open session with the new session, if any, that starts within ``gap_s`` of its end."""
        bounds = open_sessions.select(
            "user_id",
            F.col("start_s").alias("from_s"),
            (F.col("end_s") + self.gap_s).alias("to_s"),
        )
        start_s = F.when(F.col("start_s") <= F.col("to_s"), F.col("from_s")).otherwise(
            F.col("start_s")
        )
        new_sessions = (
            new_sessions.join(bounds, "user_id", "left")
            .withColumn("start_s", start_s)
            .select(open_sessions.columns)
        )
        totals = [F.sum(name).alias(name) for name in SESSION_COUNT_COLUMNS]
        return (
            open_sessions.union(new_sessions)
            .groupBy("user_id", "start_s")
            .agg(F.max("end_s").alias("end_s"), *totals)
        )


def _get_latest_sessions(sessions: DataFrame) -> DataFrame:
    """Return the latest version of each user's open session. Relies on its end time and counts never decreasing."""
    return sessions.groupBy("user_id").agg(
        *[
            F.max(name).alias(name)
            for name in ("start_s", "end_s", *SESSION_COUNT_COLUMNS)
        ]
    )


def count_words(lines: DataFrame, timestamp: Column, window_s: int) -> DataFrame:
    """Return a streaming ``count`` per tumbling ``window`` and ``word``. State is evicted when the window closes."""
    tokens = lines.select(
        timestamp.alias("clock"), F.explode(words("line")).alias("word")
    )
    return (
        tokens.withWatermark("clock", "0 seconds")
        .groupBy(F.window("clock", f"{window_s} seconds"), "word")
        .count()
    )


def _label_word_counts(counts: DataFrame) -> DataFrame:
    return counts.select(F.unix_millis("window.end"), "word", "count").toDF(
        "window_end_ms", "word", "word_count"
    )


class WordCountJob(WindowJob):
    """Counts words in a line stream per window, using the processing time recorded in ``clock_column``."""

    def __init__(
        self, spark: SparkSession, path: str | None, window_s: int, clock_column: str
    ):
        super().__init__(spark, path)
        self.window_s = window_s
        self.clock_column = clock_column

    def transform(self, stream: DataFrame) -> DataFrame:
        return count_words(stream, F.col(self.clock_column), self.window_s)

    def label(self, windows: DataFrame) -> DataFrame:
        return _label_word_counts(windows)


def word_count_job(
    spark: SparkSession,
    path: str | None = None,
    window_s: int = WORD_WINDOW_S,
    clock_column: str | None = None,
) -> MicroBatchJob:
    """Create a job that counts words per processing-time window, using ``clock_column`` if given or the wall clock.

    A watermark only advances when data arrives, so it would hold back the last window of an idle stream. In wall-clock
    mode, counts are therefore upserted as words arrive, and a window's counts are final when it ends.
    """

    def count_by_wall_clock(lines: DataFrame) -> DataFrame:
        return _label_word_counts(count_words(lines, F.current_timestamp(), window_s))

    if clock_column:
        job = WordCountJob(spark, path, window_s, clock_column)
    else:
        job = UpsertJob(spark, path, count_by_wall_clock, ["window_end_ms", "word"])
    job.pin(window_s=window_s, wall_clock=not clock_column)
    return job


@command
def live_page_views(
    spark: SparkSession,
    broker: str,
    job_path: str,
    *,
    topic: str = BEHAVIOR_TOPIC,
    start: StartPosition = "latest",
    window_s: int = HOUR_S,
    print_label: str | None = None,
    until: Until = "stopped",
) -> DataFrame | None:
    """Append each window's page views from a topic to a table as the window closes."""
    records = open_topic(broker, topic).subscribe(spark, start, job_path)
    return (
        PageViewsJob(spark, job_path, window_s)
        .printing(print_label)
        .run(records, until)
    )


@command
def live_user_sessions(
    spark: SparkSession,
    broker: str,
    job_path: str,
    *,
    topic: str = BEHAVIOR_TOPIC,
    start: StartPosition = "latest",
    gap_s: int = SESSION_GAP_S,
    until: Until = "stopped",
) -> DataFrame | None:
    """Build user sessions from a topic and append each to a table once it times out."""
    records = open_topic(broker, topic).subscribe(spark, start, job_path)
    return SessionsJob(spark, job_path, gap_s).run(records, until)


@command
def live_word_count(
    spark: SparkSession,
    source: str,
    job_path: str,
    *,
    window_s: int = WORD_WINDOW_S,
    until: Until = "stopped",
) -> DataFrame | None:
    """Count the words in incoming lines per wall-clock window."""
    return word_count_job(spark, job_path, window_s).run(
        read_line_stream(spark, source), until
    )


@command
def page_views_stream(
    spark: SparkSession, data_dir: str, *, deliveries: int = DELIVERIES
) -> DataFrame:
    """Replay the stored topic and publish page views as each hourly window closes."""
    return PageViewsJob(spark).replay(replay_topic(spark, data_dir, deliveries))


@command
def user_sessions_stream(
    spark: SparkSession, data_dir: str, *, deliveries: int = DELIVERIES
) -> DataFrame:
    """Replay the stored topic and publish each session after 30 minutes of inactivity."""
    return SessionsJob(spark).replay(replay_topic(spark, data_dir, deliveries))


@command
def windowed_word_count(
    spark: SparkSession, data_dir: str, *, deliveries: int = DELIVERIES
) -> DataFrame:
    """Replay the stored text feed and count words in five-second windows by arrival time."""
    job = word_count_job(spark, clock_column="received_at")
    return job.replay(replay_stream(spark, data_dir, "text_feed", deliveries))
