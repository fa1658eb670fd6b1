"""Skew-aware running aggregates over each key's ordered rows.

A window function sorts all rows of a key in one task. That is the fastest plan for non-skewed keys, so
they use it. Hot keys are instead range-partitioned into consecutive slices. Each slice is scanned
independently and then merged with an aggregate of the key's preceding slices. In both cases, the number of
tasks grows with the input while task size stays bounded.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from footfall.functions import as_column
from footfall.operators.skew import (
    row_salt_hash,
    repartition_by_keys,
    estimate_key_skew,
)
from footfall.settings import get_parallelism, estimate_task_count
from footfall.storage.scratch import materialize

# Each scan of slices reads its input twice, doubling the query plan. Materialize after this many to truncate lineage.
SCANS_PER_PLAN = 4


def order_within_keys(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    sized_like: DataFrame | None = None,
) -> OrderedRows:
    """Partition ``df`` for running aggregates per key. Without keys, the whole input is one sequence.

    Rows that tie on ``order_by`` are processed in arbitrary order. If ``sized_like`` is given, hot keys are
    detected from it instead; it should have about the same row count per key and be cheaper to compute.
    """
    spark = df.sparkSession
    if not keys:
        return _order_in_slices(df, keys, order_by, get_parallelism(spark))
    skew = estimate_key_skew(df if sized_like is None else sized_like, keys)
    if skew.is_hot is None:
        return OrderedRows(
            keys,
            order_by,
            ordinary=repartition_by_keys(df, keys, skew.rows),
            slices=None,
        )
    hot = _order_in_slices(
        df.where(skew.is_hot),
        keys,
        order_by,
        max(get_parallelism(spark), estimate_task_count(spark, skew.hot_rows)),
    )
    return replace(
        hot,
        ordinary=repartition_by_keys(
            df.where(~skew.is_hot), keys, skew.rows - skew.hot_rows
        ),
    )


def _order_in_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], num_slices: int
) -> OrderedRows:
    partitioned = df.withColumn("_tie", row_salt_hash(df)).repartitionByRange(
        num_slices, *keys, *order_by, "_tie"
    )
    # Range boundaries vary between evaluations, so materialize the slice IDs to keep them stable.
    slices = materialize(
        partitioned.select(*df.columns, F.spark_partition_id().alias("_slice"))
    )
    return OrderedRows(
        keys, order_by, ordinary=None, slices=slices, slice_count=num_slices
    )


@dataclass(frozen=True)
class _Scan:
    """A running aggregate that can be computed across slices.

    ``within`` computes the running value inside a slice and ``summary`` aggregates a whole slice. ``fold`` aggregates
    the summaries of the preceding slices, and ``merge`` combines the slice-local value with that result.
    """

    within: Callable[[WindowSpec], Column]
    summary: Column
    fold: Callable[[str], Column]
    merge: Callable[[Column, Column], Column]


@dataclass(frozen=True)
class OrderedRows:
    """Rows ordered within each key. Methods add a column or filter rows; ``rows`` returns the result."""

    keys: Sequence[str]
    order: Sequence[str]
    ordinary: DataFrame | None
    slices: DataFrame | None
    slice_count: int = 0
    scans: int = 0

    @property
    def rows(self) -> DataFrame:
        """The rows with the columns added so far."""
        dfs = [
            df.drop("_slice") for df in (self.ordinary, self.slices) if df is not None
        ]
        return reduce(DataFrame.unionByName, dfs)

    def per_key(self, transform: Callable[[DataFrame], DataFrame]) -> OrderedRows:
        """Apply a transformation that treats keys independently. Aggregating non-skewed keys needs no extra shuffle."""
        ordinary, slices = (
            None if df is None else transform(df) for df in (self.ordinary, self.slices)
        )
        return replace(self, ordinary=ordinary, slices=slices)

    def where(self, condition: Column) -> OrderedRows:
        """Filter rows. Subsequent running aggregates see only those that match."""
        return self.per_key(lambda df: df.where(condition))

    def with_column(self, name: str, value: Column) -> OrderedRows:
        """Add a row-level column for use in subsequent running aggregates."""
        return self.per_key(lambda df: df.withColumn(name, value))

    def with_previous(self, name: str, value: Column | str) -> OrderedRows:
        """Add the value from the key's previous row (lag), or null. Rows that tie must have equal values."""
        # The struct distinguishes a null value from a missing row.
        wrapped = F.struct(as_column(value).alias("value"))
        scan = _Scan(
            F.lag(wrapped).over,
            F.max_by(wrapped, F.struct(*self.order)),
            F.last,
            F.coalesce,
        )
        return self._with(name, scan).per_key(
            lambda df: df.withColumn(name, F.col(name)["value"])
        )

    def with_running_min(self, name: str, value: Column | str) -> OrderedRows:
        """Add the minimum non-null value up to and including the current row."""
        return self._with(name, _cumulative_scan(F.min, value, F.least))

    def with_min_before(self, name: str, value: Column | str) -> OrderedRows:
        """Add the minimum non-null value of the preceding rows."""
        return self._with(name, _cumulative_scan(F.min, value, F.least, last_row=-1))

    def with_running_max(self, name: str, value: Column | str) -> OrderedRows:
        """Add the maximum non-null value up to and including the current row."""
        return self._with(name, _cumulative_scan(F.max, value, F.greatest))

    def with_max_before(self, name: str, value: Column | str) -> OrderedRows:
        """Add the maximum non-null value of the preceding rows."""
        return self._with(name, _cumulative_scan(F.max, value, F.greatest, last_row=-1))

    def with_running_sum(self, name: str, value: Column | str) -> OrderedRows:
        """Add the sum of the non-null values up to and including the current row."""
        return self._with(
            name, _cumulative_scan(F.sum, value, lambda a, b: F.coalesce(a + b, a, b))
        )

    def _with(self, name: str, scan: _Scan) -> OrderedRows:
        ordinary = (
            None
            if self.ordinary is None
            else self._scan_groups(self.ordinary, self.keys, name, scan)
        )
        slices = (
            None if self.slices is None else self._scan_slices(self.slices, name, scan)
        )
        return replace(self, ordinary=ordinary, slices=slices, scans=self.scans + 1)

    def _scan_groups(
        self, df: DataFrame, groups: Sequence[str], name: str, scan: _Scan
    ) -> DataFrame:
        return df.withColumn(
            name, scan.within(Window.partitionBy(*groups).orderBy(*self.order))
        )

    def _scan_slices(self, slices: DataFrame, name: str, scan: _Scan) -> DataFrame:
        groups = [*self.keys, "_slice"]
        is_new_plan = self.scans % SCANS_PER_PLAN == 0
        if self.scans and is_new_plan:
            slices = materialize(slices)
        preceding = (
            Window.partitionBy(*self.keys)
            .orderBy("_slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prefix_aggs = (
            slices.groupBy(*groups)
            .agg(scan.summary.alias("_summary"))
            .select(
                F.struct(*groups).alias("_to"),
                scan.fold("_summary").over(preceding).alias("_carried"),
            )
            .where(F.col("_carried").isNotNull())
        )
        # Give each slice its own partition; hash partitioning would put several in the same one.
        partitioned = (
            slices.repartitionById(self.slice_count, "_slice")
            if is_new_plan
            else slices
        )
        same_slice = [F.col(group).eqNullSafe(F.col("_to")[group]) for group in groups]
        # Only a slice's first key can continue from an earlier slice, so at most one row per task is broadcast.
        joined = self._scan_groups(partitioned, groups, name, scan).join(
            F.broadcast(prefix_aggs), same_slice, "left"
        )
        return joined.withColumn(name, scan.merge(F.col(name), F.col("_carried"))).drop(
            "_to", "_carried"
        )


def _cumulative_scan(
    aggregate: Callable[[Column | str], Column],
    value: Column | str,
    merge: Callable[[Column, Column], Column],
    last_row: int = Window.currentRow,
) -> _Scan:
    def aggregate_over(window: WindowSpec) -> Column:
        return aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, last_row)
        )

    return _Scan(aggregate_over, aggregate(value), aggregate, merge)
