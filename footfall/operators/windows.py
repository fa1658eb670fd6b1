"""Sliding-window counts and rankings that avoid replicating each event into every one of its windows.

These operators work on *spans*: rows that represent all windows whose ends range from ``first_end`` to
``last_end``, in epoch seconds. An event is a span of weight one. Late-event handling and distinct counting only
change a span's first end. ``sum_spans`` aggregates overlapping spans, and spans are exploded into per-window rows
last; rankings explode only the spans that can still reach the top N. ``apply_per_time_bucket`` lets several
transformations share one shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions import as_column
from footfall.functions.clock import floor_to
from footfall.operators.joins import lookup_join, explode_values
from footfall.operators.ranking import top_n
from footfall.operators.skew import estimate_key_skew
from footfall.settings import HOT_KEY_ROWS, MIB, get_parallelism, estimate_task_count
from footfall.storage.scratch import materialize

# Spans are aggregated in time buckets of this many window lengths, which bounds the rows one key sends to a task.
WINDOWS_PER_TIME_BUCKET = 16

# Pruning top-N candidates costs two extra jobs. It pays off with many slides per window, or when the input is large
# and the keys being ranked together are spread over many tasks.
PRUNE_ABOVE_SLIDES = 16
PRUNE_ABOVE_BYTES = 32 * MIB


@dataclass(frozen=True)
class SlidingWindows:
    """Half-open windows of ``size_s`` seconds, one starting every ``slide_s`` seconds from the epoch."""

    size_s: int
    slide_s: int

    def __post_init__(self) -> None:
        if not 0 < self.slide_s <= self.size_s:
            raise ValueError(
                f"the slide must be from 1 to {self.size_s} seconds, not {self.slide_s}"
            )

    def first_end(self, ts_s: Column | str) -> Column:
        """Return the end of the first window containing ``ts_s``, which is the earliest window end after it."""
        return floor_to(as_column(ts_s) - self.size_s, self.slide_s) + (
            self.slide_s + self.size_s
        )

    def last_end(self, ts_s: Column | str) -> Column:
        """Return the end of the last window containing ``ts_s``."""
        return floor_to(ts_s, self.slide_s) + self.size_s


def with_window_spans(events: DataFrame, windows: SlidingWindows) -> DataFrame:
    """Add to each event the span of windows that contain its ``ts_s``."""
    return events.withColumns(
        {"first_end": windows.first_end("ts_s"), "last_end": windows.last_end("ts_s")}
    )


def clip_spans_after(
    spans: DataFrame, windows: SlidingWindows, cutoff_s: Column
) -> DataFrame:
    """Clip each span to the windows that end after ``cutoff_s``."""
    overlapping = spans.where(cutoff_s.isNull() | (F.col("last_end") > cutoff_s))
    return overlapping.withColumn(
        "first_end", F.greatest("first_end", windows.first_end(cutoff_s))
    )


def clip_spans_until(
    spans: DataFrame, windows: SlidingWindows, cutoff_s: Column
) -> DataFrame:
    """Clip each span to the windows that end at or before ``cutoff_s``."""
    overlapping = spans.where(cutoff_s.isNull() | (F.col("first_end") <= cutoff_s))
    return overlapping.withColumn(
        "last_end", F.least("last_end", windows.first_end(cutoff_s) - windows.slide_s)
    )


def apply_per_time_bucket(
    spans: DataFrame,
    windows: SlidingWindows,
    keys: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
    rows_per_span: int,
) -> DataFrame:
    """Repartition spans once, by ``keys`` and time bucket, and apply ``transform`` on that partitioning.

    The time bucket column ``_stretch`` tells this module's functions that the spans are already partitioned.
    ``rows_per_span`` estimates how many rows ``transform`` sorts per span, and is used to size the partitions. Buckets
    too large for one task are transformed separately and without that column, so each step does its own
    pre-aggregation and partitioning.
    """
    spark = spans.sparkSession
    partition_cols = [*keys, "_stretch"]
    chunks = _split_into_chunks(spans, windows)
    skew = estimate_key_skew(
        explode_values(chunks, "_row", range(rows_per_span)),
        partition_cols,
        HOT_KEY_ROWS.of(spark) * rows_per_span,
    )
    num_partitions = max(
        get_parallelism(spark), estimate_task_count(spark, skew.rows - skew.hot_rows)
    )
    if skew.is_hot is None:
        return transform(chunks.repartition(num_partitions, *partition_cols))
    non_skewed = chunks.where(~skew.is_hot)
    skewed = chunks.where(skew.is_hot)
    return transform(
        non_skewed.repartition(num_partitions, *partition_cols)
    ).unionByName(transform(skewed.drop("_stretch")))


def deduplicate_spans(
    spans: DataFrame, windows: SlidingWindows, keys: Sequence[str]
) -> DataFrame:
    """Trim ``with_window_spans`` output to cover each window once per key, so that summing it counts distinct keys."""
    spans = spans.select(*keys, *_time_bucket_keys(spans), "first_end", "last_end")
    chunks = (
        spans
        if _time_bucket_keys(spans)
        else _repartition_by_chunk(spans.distinct(), windows, keys)
    )
    window_spec = Window.partitionBy(*keys, "_stretch").orderBy("last_end", "first_end")
    first_uncovered_end = F.greatest(
        "first_end", F.lag("last_end").over(window_spec) + windows.slide_s
    )
    return (
        chunks.withColumn("first_end", first_uncovered_end)
        .where("first_end <= last_end")
        .select(*spans.columns)
    )


def sum_spans(
    spans: DataFrame, windows: SlidingWindows, keys: Sequence[str], **weights: Column
) -> DataFrame:
    """Return each key's totals per window as non-overlapping spans. Windows whose totals are all 0 are omitted.

    Each keyword argument names an output column and gives the non-negative weight that one input span adds to it.
    """
    if _time_bucket_keys(spans):
        chunks = spans.withColumns(weights)
    else:
        totals = [F.sum(weight).alias(name) for name, weight in weights.items()]
        chunks = _repartition_by_chunk(
            spans.groupBy(*keys, "first_end", "last_end").agg(*totals), windows, keys
        )
    increment = F.struct(F.col("first_end").alias("_at"), *weights)
    decrement = F.struct(
        (F.col("last_end") + windows.slide_s).alias("_at"),
        *[(-F.col(name)).alias(name) for name in weights],
    )
    window_spec = Window.partitionBy(*keys, "_stretch").orderBy("_at")
    cumulative_frame = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals = chunks.select(
        *keys, "_stretch", F.inline(F.array(increment, decrement))
    ).select(
        *keys,
        *_time_bucket_keys(spans),
        F.col("_at").alias("first_end"),
        (F.lead("_at").over(window_spec) - windows.slide_s).alias("last_end"),
        *[F.sum(name).over(cumulative_frame).alias(name) for name in weights],
    )
    return running_totals.where(
        (F.col("first_end") <= F.col("last_end")) & (F.greatest(F.lit(0), *weights) > 0)
    )


def explode_windows(spans: DataFrame, windows: SlidingWindows) -> DataFrame:
    """Explode each span into one row per window, identified by ``window_end_ms``."""
    ends = F.sequence(
        F.col("first_end") * 1000,
        F.col("last_end") * 1000,
        F.lit(windows.slide_s * 1000),
    )
    return spans.withColumn("window_end_ms", F.explode(ends)).drop(
        "first_end", "last_end"
    )


def top_n_per_window(
    totals: DataFrame,
    windows: SlidingWindows,
    key: str,
    score: str,
    n: int,
    groups: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``n`` keys per window and group, given their totals from ``sum_spans``."""
    # Each window is in one time bucket, so adding it keeps the ranking and avoids reshuffling pre-partitioned groups.
    bucket_keys = _time_bucket_keys(totals) if groups else []
    if _has_many_slides(windows) or (
        not bucket_keys and _estimate_input_bytes(totals) > PRUNE_ABOVE_BYTES
    ):
        totals = _prune_top_n_candidates(totals, windows, key, score, n, groups)
    ranked = top_n(
        explode_windows(totals, windows),
        ["window_end_ms", *groups, *bucket_keys],
        score,
        key,
        n,
    )
    return ranked.select("window_end_ms", *groups, "rank", key, score)


def top_n_by_frequency(
    spans: DataFrame,
    windows: SlidingWindows,
    key: str,
    n: int,
    groups: Sequence[str] = (),
) -> DataFrame:
    """Return the ``n`` keys with the most events per window and group, with the count in ``view_count``.

    A task that holds only a few keys of each group cannot prune any of them, and would shuffle a row for each of
    their windows. Groups are therefore counted and ranked in the same task.
    """

    def count_and_rank(df: DataFrame) -> DataFrame:
        totals = sum_spans(df, windows, [*groups, key], view_count=F.lit(1))
        return top_n_per_window(totals, windows, key, "view_count", n, groups)

    if not groups or _has_many_slides(windows):
        return count_and_rank(spans)
    # Each span is sorted as two rows (increment and decrement), and then as one row per window.
    return apply_per_time_bucket(
        spans,
        windows,
        groups,
        count_and_rank,
        2 + math.ceil(windows.size_s / windows.slide_s),
    )


def _prune_top_n_candidates(
    totals: DataFrame,
    windows: SlidingWindows,
    key: str,
    score: str,
    n: int,
    groups: Sequence[str],
) -> DataFrame:
    """Drop the spans that cannot reach the top ``n`` in any of their windows.

    Windows are grouped into blocks. For a key present in every window of a block, its minimum score is a lower bound.
    The n-th highest lower bound is the block's threshold: anything ranked below it is outranked by n keys in every
    window. A block without a threshold keeps all of its spans.
    """
    block_s = _aligned_window_size(windows)
    block_keys = [*groups, "_block"]
    covered_s = F.sum(F.col("last_end") - F.col("first_end") + windows.slide_s)
    if _time_bucket_keys(totals):
        # Materializing loses the partitioning, so compute the lower bounds first, while that needs no shuffle.
        block_window = Window.partitionBy(key, *block_keys, "_stretch")
        lower_bound = F.when(
            covered_s.over(block_window) == block_s, F.min(score).over(block_window)
        )
        scored = materialize(
            _split_spans(totals, windows, block_s, "_block").withColumn(
                "_bar", lower_bound
            )
        )
        block_spans = scored.drop("_bar")
        key_bounds = scored.where("first_end = _block AND _bar IS NOT NULL")
    else:
        block_spans = _split_spans(materialize(totals), windows, block_s, "_block")
        key_bounds = (
            block_spans.groupBy(*block_keys, key)
            .agg(F.min(score).alias("_bar"), covered_s.alias("_covered_s"))
            .where(F.col("_covered_s") == block_s)
        )
    thresholds = top_n(key_bounds, block_keys, "_bar", key, n).where(F.col("rank") == n)
    joined = lookup_join(
        block_spans,
        thresholds.select(*block_keys, "_bar", F.col(key).alias("_bar_key")),
        block_keys,
        "left",
    )
    threshold = F.coalesce("_bar", F.lit(0))
    return joined.where(
        (F.col(score) > threshold)
        | ((F.col(score) == threshold) & (F.col(key) <= F.col("_bar_key")))
    )


def _estimate_input_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is derived from the size of the source files."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _has_many_slides(windows: SlidingWindows) -> bool:
    return windows.size_s > PRUNE_ABOVE_SLIDES * windows.slide_s


def _time_bucket_keys(spans: DataFrame) -> list[str]:
    """Return the extra key that preserves the partitioning from ``apply_per_time_bucket``, if the spans have it."""
    return ["_stretch"] if "_stretch" in spans.columns else []


def _repartition_by_chunk(
    spans: DataFrame, windows: SlidingWindows, keys: Sequence[str]
) -> DataFrame:
    """Split spans into time buckets and repartition by key and bucket.

    Spans are small until they are exploded, so the partition count is fixed to keep Spark from coalescing them.
    """
    return _split_into_chunks(spans, windows).repartition(
        get_parallelism(spans.sparkSession), *keys, "_stretch"
    )


def _split_into_chunks(spans: DataFrame, windows: SlidingWindows) -> DataFrame:
    return _split_spans(
        spans,
        windows,
        WINDOWS_PER_TIME_BUCKET * _aligned_window_size(windows),
        "_stretch",
    )


def _aligned_window_size(windows: SlidingWindows) -> int:
    """Return the window size rounded down to a multiple of the slide."""
    return windows.size_s - windows.size_s % windows.slide_s


def _split_spans(
    spans: DataFrame, windows: SlidingWindows, period_s: int, name: str
) -> DataFrame:
    """Split spans at period boundaries, adding each period's first window end as column ``name``.

    ``period_s`` must be a multiple of the slide.
    """
    offset_s = windows.size_s % windows.slide_s
    first_period, last_period = (
        floor_to(F.col(end) - offset_s, period_s) + offset_s
        for end in ("first_end", "last_end")
    )
    return spans.withColumn(
        name, F.explode(F.sequence(first_period, last_period, F.lit(period_s)))
    ).withColumns(
        {
            "first_end": F.greatest("first_end", name),
            "last_end": F.least("last_end", F.col(name) + (period_s - windows.slide_s)),
        }
    )
