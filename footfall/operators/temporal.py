"""Per-key temporal operators: as-of joins, rolling counts and sessionization.

Inputs carry their event time in ``ts_s``. Each operator uses one ordered scan rather than a range join, so
its cost grows with the row count and not with how densely the rows cluster in time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators.ordered import OrderedRows, order_within_keys


def with_latest_event(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    name: str,
    *,
    within_s: int,
    tie_break: str = "seq",
) -> DataFrame:
    """As-of join each row to its key's latest event in the inclusive range ``[ts_s - within_s, ts_s]``.

    The new column is a struct of the event's non-key columns, or null. Among events in the same second, the one
    with the greatest ``tie_break`` is used. Null keys and timestamps never match, and all input rows are preserved.
    """
    payload_cols = [
        column for column in events.columns if column not in (*keys, "ts_s", tie_break)
    ]
    event = F.struct("ts_s", tie_break, *payload_cols).alias("_event")
    markers = events.dropna(subset=[*keys, "ts_s"]).select(*keys, "ts_s", event)
    scanned = _build_timeline(df, markers, keys).with_running_max(name, "_event").rows
    matched_event = F.when(F.col(name)["ts_s"] >= F.col("ts_s") - within_s, F.col(name))
    return scanned.where("_is_row").select(*df.columns, matched_event.alias(name))


def with_event_count_in_range(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    name: str,
    *,
    before_s: int,
    after_s: int = 0,
) -> DataFrame:
    """Add to each row the count of its key's events in the inclusive range ``[ts_s - before_s, ts_s + after_s]``.

    Each event contributes +1 when it enters the range and -1 when it leaves, so the count is a running sum.
    Null keys and timestamps never match, and all input rows are preserved.
    """
    increment = F.struct(
        (F.col("ts_s") - after_s).alias("ts_s"), F.lit(1).alias("_change")
    )
    decrement = F.struct(
        (F.col("ts_s") + before_s + 1).alias("ts_s"), F.lit(-1).alias("_change")
    )
    markers = events.dropna(subset=[*keys, "ts_s"]).select(
        *keys, F.inline(F.array(increment, decrement))
    )
    scanned = _build_timeline(df, markers, keys).with_running_sum(name, "_change").rows
    return scanned.where("_is_row").select(
        *df.columns, F.coalesce(name, F.lit(0)).alias(name)
    )


def summarize_sessions(
    events: DataFrame, keys: Sequence[str], gap_s: int, *aggregates: Column
) -> DataFrame:
    """Return one row per session, with its ``start_s`` and the aggregates. A gap over ``gap_s`` starts a new session."""
    is_same_session = F.col("ts_s") - F.col("_previous_s") <= gap_s
    return (
        order_within_keys(events, keys, ["ts_s"])
        .with_previous("_previous_s", "ts_s")
        .with_running_max(
            "start_s", F.when(is_same_session, None).otherwise(F.col("ts_s"))
        )
        .per_key(lambda df: df.groupBy(*keys, "start_s").agg(*aggregates))
        .rows
    )


def _build_timeline(
    df: DataFrame, markers: DataFrame, keys: Sequence[str]
) -> OrderedRows:
    """Union the rows with event markers and order them by time per key. Within a second, markers sort first."""
    df = df.withColumn("_is_row", F.lit(True))
    markers = markers.withColumn("_is_row", F.lit(False))
    return order_within_keys(
        df.unionByName(markers, allowMissingColumns=True), keys, ["ts_s", "_is_row"]
    )
