"""Test running aggregates and temporal operators against brute force, with and without hot-key slicing."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from footfall.operators.ordered import order_within_keys
from footfall.operators.skew import hot_key_predicate
from footfall.operators.temporal import with_latest_event, with_event_count_in_range
from footfall.plans.traffic.journeys import sessionize_events
from tests.support import SMALL_TASK_ROWS, collect_sorted, sorted_rows

SCHEMA = "key string, seq bigint, ts_s bigint"


def random_rows(seed: int, count: int = 200) -> list[tuple]:
    choice = random.Random(seed).choice
    keys = ["hot"] * 5 + [None] * 3 + list("abcdef")
    return [(choice(keys), seq, choice([None, *range(-5, 25)])) for seq in range(count)]


@pytest.mark.parametrize("keys", [["key"], []])
def test_lag_and_running_aggregates_match_brute_force(spark, both_plans, keys):
    rows = random_rows(1)
    expected = []
    for key, seq, value in rows:
        window_values = [row[2] for row in rows[: seq + 1] if not keys or row[0] == key]
        non_null = [value for value in window_values if value is not None]
        aggregates = (
            (min(non_null), max(non_null), sum(non_null)) if non_null else (None,) * 3
        )
        expected.append((key, seq, value, [None, *window_values][-2], *aggregates))
    result = (
        order_within_keys(spark.createDataFrame(rows, SCHEMA), keys, ["seq"])
        .with_previous("previous", "ts_s")
        .with_running_min("least", "ts_s")
        .with_running_max("greatest", "ts_s")
        .with_running_sum("total", "ts_s")
    )
    assert collect_sorted(result.rows) == sorted_rows(expected)


def test_lag_skips_empty_slices(spark):
    endpoints = order_within_keys(spark.range(1000), [], ["id"]).where(
        F.col("id").isin(0, 999)
    )
    assert collect_sorted(endpoints.with_previous("previous", "id").rows) == [
        (0, None),
        (999, 0),
    ]


def test_hot_key_predicate_matches_only_skewed_keys(spark):
    df = spark.range(900_000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 500)
    )
    assert collect_sorted(
        df.where(hot_key_predicate(df, ["key"])).select("key").distinct()
    ) == [(-1,)]
    assert hot_key_predicate(df, ["id"]) is None


def test_duplicate_rows_are_distributed_across_slices(spark):
    duplicates = spark.range(400_000, numPartitions=40).select(
        F.lit("hot").alias("key"), F.lit(5).alias("ts_s")
    )
    ordered = order_within_keys(duplicates, ["key"], ["ts_s"])
    assert (
        ordered.slices.groupBy("_slice").count().agg(F.max("count")).first()[0]
        <= 100_000
    )
    positions = ordered.with_running_sum("position", F.lit(1)).rows
    assert tuple(
        positions.agg(F.count_distinct("position"), F.max("position")).first()
    ) == (400_000, 400_000)


def matches(events, key, ts_s, before_s, after_s):
    if key is None or ts_s is None:
        return []
    return [
        (event_s, seq)
        for k, seq, event_s in events
        if k == key and event_s is not None and -before_s <= event_s - ts_s <= after_s
    ]


def test_latest_event_matches_brute_force(spark, both_plans):
    rows, events = random_rows(2), random_rows(3, 80)
    expected = [
        (*row, max(matches(events, row[0], row[2], 3, 0), default=None)) for row in rows
    ]
    dfs = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(events, SCHEMA)
    assert collect_sorted(
        with_latest_event(*dfs, ["key"], "event", within_s=3)
    ) == sorted_rows(expected)


def test_event_count_in_range_matches_brute_force(spark, both_plans):
    rows, events = random_rows(4), random_rows(5)
    expected = [(*row, len(matches(events, row[0], row[2], 4, 2))) for row in rows]
    dfs = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(events, SCHEMA)
    assert collect_sorted(
        with_event_count_in_range(*dfs, ["key"], "near", before_s=4, after_s=2)
    ) == sorted_rows(expected)


def test_sessionization_bounds_partition_size(spark, small_tasks):
    events = spark.range(400_000).selectExpr(
        "id % 20000 as user_id", "id div 100 as ts_s", "id % 3 as item_id"
    )
    sessions = sessionize_events(events.withColumn("behavior", F.lit("pv"))).withColumn(
        "task", F.spark_partition_id()
    )
    sessions = sessions.toPandas()
    assert (
        len(sessions) == 20_000
        and set(sessions.events) == {20}
        and set(sessions.distinct_items) == {3}
    )
    assert sessions.groupby("task").events.sum().max() < 1.5 * SMALL_TASK_ROWS


def test_all_keys_exceeding_task_size_are_sliced(spark, small_tasks):
    ordered = order_within_keys(
        spark.range(840_000).withColumn("key", F.col("id") % 12), ["key"], ["id"]
    )
    slice_sizes = [
        row["count"] for row in ordered.slices.groupBy("_slice").count().collect()
    ]
    assert sum(slice_sizes) == 840_000 and max(slice_sizes) < 2 * SMALL_TASK_ROWS
    assert (
        ordered.with_running_sum("position", F.lit(1))
        .rows.where("position = id div 12 + 1")
        .count()
        == 840_000
    )
