"""Streaming hourly unique visitor counts, exact or bitmap-based. Late views always count toward their event hour."""

from __future__ import annotations

from functools import cached_property
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.commands import command
from footfall.functions.bits import (
    BITMAP_BITS,
    BITMAP_MULTIPLIER,
    VisitorHash,
    word_index,
    word_mask,
)
from footfall.functions.clock import window_end_ms
from footfall.operators.bitmaps import build_bitmaps
from footfall.plans.events import views
from footfall.plans.traffic.bitmaps import find_first_view_per_bit, add_running_uv
from footfall.sinks.keyed_table import KeyedTable
from footfall.sinks.tables import read_batches, write_batch
from footfall.sources.lines import BEHAVIOR_FORMAT
from footfall.sources.replay import DELIVERIES, replay_lines, replay_stream
from footfall.sources.tables import read_table_stream
from footfall.sources.text import read_line_stream
from footfall.storage.scratch import materialize
from footfall.streaming.jobs import MicroBatchJob, Until


class VisitorCountJob(MicroBatchJob):
    """Maintains a table of hourly visitor counts (``uv``), incremented by each micro-batch's new visitors."""

    counts_folder = "result"

    @cached_property
    def counts(self) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.path}/{self.counts_folder}", ["window_end_ms"]
        )

    def add_visitors(
        self, df: DataFrame, new_visitors: Column, batch_id: int
    ) -> DataFrame:
        """Add each row's ``new_visitors`` to its hourly total, then upsert and return the updated totals."""
        counts = df.select(
            "window_end_ms", new_visitors.alias("uv"), F.lit(True).alias("changed")
        )
        if self.counts.exists(before=batch_id):
            counts = counts.union(
                self.counts.read(before=batch_id).withColumn("changed", F.lit(False))
            )
        totals = counts.groupBy("window_end_ms").agg(
            F.sum("uv").alias("uv"), F.bool_or("changed").alias("changed")
        )
        return self.counts.upsert(totals.where("changed").drop("changed"), batch_id)

    def result(self) -> DataFrame:
        return self.counts.read()


class ExactVisitorsJob(VisitorCountJob):
    """Computes exact counts from shop events, deduplicating each hour's visitors across micro-batches."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        super().__init__(spark, path)
        self.visits = KeyedTable(
            spark, f"{self.path}/visits", ["window_end_ms", "user_id"]
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return views(stream, "user_id", "ts_s").select(window_end_ms("ts_s"), "user_id")

    def write(self, batch: DataFrame, batch_id: int) -> None:
        visits = batch.distinct()
        if self.visits.exists(before=batch_id):
            visits, existing = self.visits.matching(visits, before=batch_id)
            visits = visits.join(existing, self.visits.keys, "left_anti")
        self.show(
            self.add_visitors(self.visits.upsert(visits, batch_id), F.lit(1), batch_id)
        )


class BitmapJob(VisitorCountJob):
    """Maintains one visitor bitmap per hour from behaviour lines.

    Hourly windows never close, so the bitmaps are stored in a table rather than in executor state. Each
    micro-batch reads only the bitmap words it references and writes only those it changes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        visitor_hash: VisitorHash = VisitorHash(),
        *,
        strict: bool = False,
    ):
        super().__init__(spark, path)
        self.visitor_hash = visitor_hash
        self.strict = strict
        self.bitmaps = KeyedTable(
            spark, f"{self.path}/bitmaps", ["window_end_ms", "word"]
        )
        self.pin(bits=visitor_hash.bits, multiplier=visitor_hash.multiplier)

    def transform(self, stream: DataFrame) -> DataFrame:
        return views(BEHAVIOR_FORMAT.parse(stream, strict=self.strict)).drop(
            "file_name", "item_id", "category_id"
        )

    def merge(self, words: DataFrame, batch_id: int) -> DataFrame:
        """OR a batch's bitmaps into the stored ones and return the changed words, with newly set bits in ``fresh``."""
        previous_bits, bits = F.lit(0), F.col("bits")
        if self.bitmaps.exists(before=batch_id):
            words, existing = self.bitmaps.matching(words, before=batch_id)
            words = words.join(
                existing.select(*self.bitmaps.keys, bits.alias("before")),
                self.bitmaps.keys,
                "left",
            )
            previous_bits = F.coalesce("before", previous_bits)
        merged = words.withColumns(
            {
                "bits": bits.bitwiseOR(previous_bits),
                "fresh": bits.bitwiseAND(F.bitwise_not(previous_bits)),
            }
        )
        return self.bitmaps.upsert(
            merged.where(F.col("fresh") != 0).drop("before"), batch_id
        )


class BitmapVisitorsJob(BitmapJob):
    """Maintains a table of the latest bitmap count per hour, upserting the counts each micro-batch changes."""

    @cached_property
    def offset(self) -> Column:
        return self.visitor_hash.offset("user_id")

    def write(self, batch: DataFrame, batch_id: int) -> None:
        words = build_bitmaps(
            batch.select(window_end_ms("ts_s"), "user_id"),
            ["window_end_ms"],
            self.offset,
        )
        self.show(
            self.add_visitors(
                self.merge(words, batch_id), F.bit_count("fresh"), batch_id
            )
        )


class RunningVisitorsJob(BitmapJob):
    """Appends one row per view with the running bitmap count for its hour.

    Input without a ``seq`` column is numbered in read order, restarting in each micro-batch, and gets a ``batch_no``.
    """

    counts_folder = "counts"

    def write(self, batch: DataFrame, batch_id: int) -> None:
        has_seq = "seq" in batch.columns
        seq = F.col("seq") if has_seq else F.monotonically_increasing_id().alias("seq")
        page_views = materialize(batch.select(seq, "user_id", "ts_s"))
        first_views = materialize(
            find_first_view_per_bit(page_views, self.visitor_hash)
        )
        changed_words = self.merge(
            build_bitmaps(first_views, ["window_end_ms"], F.col("bit")), batch_id
        )
        self.add_visitors(changed_words, F.bit_count("fresh"), batch_id)
        first_views = first_views.withColumn("word", word_index("bit")).join(
            changed_words, self.bitmaps.keys
        )
        increments = first_views.where(
            F.col("fresh").bitwiseAND(word_mask("bit")) != 0
        ).withColumn("visitors", F.lit(1))
        if self.counts.exists(before=batch_id):
            previous_counts = self.counts.read(before=batch_id).withColumnRenamed(
                "uv", "visitors"
            )
            increments = increments.unionByName(
                previous_counts, allowMissingColumns=True
            )
        running_counts = add_running_uv(page_views, increments).withColumns(
            {} if has_seq else {"batch_no": F.lit(batch_id + 1)}
        )
        self.show(write_batch(running_counts, self.result_path, batch_id))

    def result(self) -> DataFrame:
        return read_batches(self.spark, self.result_path)


@command
def live_unique_visitors(
    spark: SparkSession,
    source: str,
    job_path: str,
    *,
    print_label: str | None = None,
    until: Until = "stopped",
) -> DataFrame | None:
    """Maintain exact hourly visitor counts from incoming Parquet files of shop events."""
    job = ExactVisitorsJob(spark, job_path).printing(print_label)
    return job.run(read_table_stream(spark, source, "behavior_events"), until)


@command
def live_bitmap_visitors(
    spark: SparkSession,
    source: str,
    job_path: str,
    *,
    bits: int = BITMAP_BITS,
    multiplier: int = BITMAP_MULTIPLIER,
    strict: bool = False,
    print_label: str | None = None,
    until: Until = "stopped",
) -> DataFrame | None:
    """Maintain hourly bitmap visitor counts from incoming behaviour text files."""
    job = BitmapVisitorsJob(
        spark, job_path, VisitorHash(bits, multiplier), strict=strict
    ).printing(print_label)
    return job.run(read_line_stream(spark, source), until)


@command
def live_running_visitors(
    spark: SparkSession,
    source: str,
    job_path: str,
    *,
    source_format: Literal["parquet", "text"] = "parquet",
    bits: int = BITMAP_BITS,
    multiplier: int = BITMAP_MULTIPLIER,
    print_label: str | None = None,
    until: Until = "stopped",
) -> DataFrame | None:
    """Append a running visitor count per view from incoming behaviour lines (sequenced Parquet or plain text)."""
    job = RunningVisitorsJob(spark, job_path, VisitorHash(bits, multiplier)).printing(
        print_label
    )
    is_text = source_format == "text"
    return job.run(
        (
            read_line_stream(spark, source)
            if is_text
            else read_table_stream(spark, source, "behavior_lines")
        ),
        until,
    )


@command
def unique_visitors_stream(
    spark: SparkSession, data_dir: str, *, deliveries: int = DELIVERIES
) -> DataFrame:
    """Replay the shop events into a table of exact hourly visitor counts."""
    return ExactVisitorsJob(spark).replay(
        replay_stream(spark, data_dir, "behavior_events", deliveries)
    )


@command
def unique_visitors_bitmap(
    spark: SparkSession,
    data_dir: str,
    *,
    bits: int = BITMAP_BITS,
    multiplier: int = BITMAP_MULTIPLIER,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Replay the raw behaviour lines into a table of hourly visitor counts from fixed-size bitmaps."""
    job = BitmapVisitorsJob(spark, visitor_hash=VisitorHash(bits, multiplier))
    return job.replay(replay_lines(spark, data_dir, "behavior_lines", deliveries))


@command
def running_visitors_stream(
    spark: SparkSession, data_dir: str, *, deliveries: int = DELIVERIES
) -> DataFrame:
    """Replay the raw behaviour lines and emit the hour's bitmap visitor count after every view."""
    return RunningVisitorsJob(spark).replay(
        replay_stream(spark, data_dir, "behavior_lines", deliveries)
    )
