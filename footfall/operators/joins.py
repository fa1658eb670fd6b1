"""Skew-aware equi-joins that check table size before broadcasting and spread hot keys across tasks."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.skew import Salt, hot_key_predicate
from footfall.settings import BROADCAST_BYTES, HOT_KEY_ROWS, get_parallelism
from footfall.storage.scratch import StoredTable, store, store_with_metrics

JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")
NUMBERS_PER_CHUNK = 4096


def lookup_join(
    facts: DataFrame,
    table: DataFrame | StoredTable,
    on: Sequence[str],
    how: str = "inner",
    *,
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Join facts to a lookup table that has few rows per join key.

    The table is materialized if it is not already stored, and its size is measured. A small table is
    broadcast to avoid shuffling the facts. Otherwise both sides are shuffled, with the facts' hot keys salted.
    If ``sized_like`` is given, hot keys are detected from it instead, which avoids computing the facts twice.
    """
    if how not in JOIN_TYPES:
        raise ValueError(f"a lookup is one of {JOIN_TYPES}, not {how!r}")
    stored = table if isinstance(table, StoredTable) else store(table)
    if fits_broadcast(stored):
        return facts.join(F.broadcast(stored.rows), list(on), how)
    is_hot = hot_key_predicate(facts if sized_like is None else sized_like, on)
    if is_hot is None:
        return facts.join(stored.rows, list(on), how)
    salt = Salt("_salt", is_hot, get_parallelism(facts.sparkSession))
    return (
        salt.scatter(facts)
        .join(salt.copy(stored.rows), [*on, salt.name], how)
        .drop(salt.name)
    )


def repartitioned_lookup_join(
    probe_df: DataFrame, table: StoredTable, on: Sequence[str], partition_col: str
) -> DataFrame:
    """Run an inner lookup join for a few compute-heavy rows, such as blocks to compare with other blocks.

    If the table is broadcast, ``probe_df`` is first repartitioned by ``partition_col`` and the join keys. Otherwise
    both sides are repartitioned by the join keys. The partition count is fixed so that Spark will not coalesce them.
    """
    num_partitions = get_parallelism(probe_df.sparkSession)
    if fits_broadcast(table):
        return probe_df.repartition(num_partitions, partition_col, *on).join(
            F.broadcast(table.rows), list(on)
        )
    return probe_df.repartition(num_partitions, *on).join(
        table.rows.repartition(num_partitions, *on), list(on)
    )


def fits_broadcast(table: StoredTable) -> bool:
    """Return whether the table's in-memory size is within the broadcast threshold."""
    return table.memory_bytes() <= BROADCAST_BYTES.of(table.location.spark)


@contextmanager
def repeated_lookup(
    facts: DataFrame, on: Sequence[str], how: str = "inner"
) -> Iterator[Callable[[StoredTable], DataFrame]]:
    """Yield a function that joins the same facts to successive lookup tables.

    Every broadcast passes through the driver, so all tables share a single broadcast budget. Once a table exceeds the
    remaining budget, the facts are salted, partitioned, sorted and cached, so later joins shuffle only the tables.
    """
    salt, cached_facts, budget_bytes = (
        None,
        None,
        BROADCAST_BYTES.of(facts.sparkSession),
    )

    def join(table: StoredTable) -> DataFrame:
        nonlocal salt, cached_facts, budget_bytes
        table_bytes = table.memory_bytes()
        if table_bytes <= budget_bytes:
            budget_bytes -= table_bytes
            return facts.join(F.broadcast(table.rows), list(on), how)
        join_keys = [*on, "_salt"]
        if cached_facts is None:
            is_hot = hot_key_predicate(facts, on)
            salt = Salt(
                "_salt",
                F.lit(False) if is_hot is None else is_hot,
                get_parallelism(facts.sparkSession),
            )
            cached_facts = (
                salt.scatter(facts)
                .repartition(salt.ways, *join_keys)
                .sortWithinPartitions(*join_keys)
                .persist()
            )
        # Without the hint, Spark would still broadcast a table whose files are small.
        return cached_facts.join(
            salt.copy(table.rows).hint("merge"), join_keys, how
        ).drop(salt.name)

    try:
        yield join
    finally:
        if cached_facts is not None:
            cached_facts.unpersist()


def semi_join_with_pushdown(
    stored: DataFrame, other: DataFrame, column: str
) -> DataFrame:
    """Return the stored rows whose ``column`` value occurs in ``other``.

    A min/max filter on the values is pushed down to the scan, so files outside that range are skipped.
    """
    values, (min_value, max_value) = store_with_metrics(
        other.select(column).distinct(), F.min(column), F.max(column)
    )
    return lookup_join(
        stored.where(F.col(column).between(min_value, max_value)),
        values,
        [column],
        "left_semi",
    )


def many_to_many_join(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Inner-join two DataFrames that may have hot keys on either or both sides.

    Each side's hot keys are salted and the matching rows on the other side are replicated. A key that is hot on
    both sides gets two salts, and every pair of rows matches on exactly one combination of them.
    """
    # A key's output is the product of its row counts on both sides, so the threshold is far lower than in a lookup join.
    min_rows = math.isqrt(HOT_KEY_ROWS.of(left.sparkSession))
    num_salts = get_parallelism(left.sparkSession)
    is_hot_left = hot_key_predicate(left, on, min_rows)
    is_hot_right = hot_key_predicate(right, on, min_rows)
    salts = []
    if is_hot_left is not None:
        salts.append(Salt("_left_salt", is_hot_left, num_salts))
        left, right = salts[-1].scatter(left), salts[-1].copy(right)
    if is_hot_right is not None:
        salts.append(Salt("_right_salt", is_hot_right, num_salts))
        left, right = salts[-1].copy(left), salts[-1].scatter(right)
    salt_cols = [salt.name for salt in salts]
    if salts:
        left, right = (
            side.repartition(num_salts, *on, *salt_cols) for side in (left, right)
        )
    return left.join(right, [*on, *salt_cols]).drop(*salt_cols)


def explode_values(df: DataFrame, name: str, values: Sequence[Any]) -> DataFrame:
    """Return the Cartesian product of the rows and a short list of values, without a join or shuffle."""
    return df.withColumn(name, F.explode(F.array(*[F.lit(value) for value in values])))


def explode_range(df: DataFrame, name: str, end_col: str) -> DataFrame:
    """Explode each row into one row per integer from 1 through ``end_col``. Long ranges are split across tasks."""
    chunk_starts = F.explode(F.sequence(F.lit(1), end_col, F.lit(NUMBERS_PER_CHUNK)))
    chunks = df.where(F.col(end_col) >= 1).withColumn(name, chunk_starts)
    partitioned = chunks.repartition(get_parallelism(df.sparkSession), *chunks.columns)
    return partitioned.withColumn(
        name,
        F.explode(
            F.sequence(name, F.least(end_col, F.col(name) + NUMBERS_PER_CHUNK - 1))
        ),
    )
