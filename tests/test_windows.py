"""Tests for span-based window counts and rankings, compared with exploding each event into all its windows."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from footfall.operators.ranking import top_n
from footfall.operators.reports import ReportStyle, render_reports
from footfall.operators.windows import (
    SlidingWindows,
    deduplicate_spans,
    explode_windows,
    with_window_spans,
    top_n_by_frequency,
    sum_spans,
)
from footfall.plans.trending.items import rank_items_by_category, rank_items_by_visitors
from footfall.settings import HOT_KEY_ROWS
from footfall.storage.scratch import materialize
from tests.support import (
    SMALL_TASK_ROWS,
    T0,
    create_table_with_seq,
    get_physical_plan,
    recorded_plans,
    collect_sorted,
    settings,
    get_shuffle_keys,
    get_repartition_counts,
)

# Tumbling, sliding, a slide that does not divide the size, and two configs with many slides per window.
WINDOW_CONFIGS = [
    SlidingWindows(10, 10),
    SlidingWindows(12, 3),
    SlidingWindows(10, 4),
    SlidingWindows(40, 2),
    SlidingWindows(53, 3),
]


@pytest.fixture(scope="module")
def events(spark):
    rng = random.Random(0)
    timestamps = [*range(-900, -400), *range(-60, 900), 5000]
    rows = [
        (
            rng.choice("xy"),
            int(rng.paretovariate(0.7)),
            rng.randrange(4),
            rng.choice(timestamps),
        )
        for _ in range(3000)
    ]
    return spark.createDataFrame(
        rows, "shelf string, item bigint, user bigint, ts_s bigint"
    )


@pytest.fixture(scope="module")
def odd_views(spark):
    """Return edge-case events as (user, item, category, behaviour, timestamp) rows.

    Includes a duplicate, nulls, an unrecognised behaviour code and an item in two categories.
    """
    rows = [
        (1, 7, 1, "pv", -1),
        (1, 7, 1, "pv", -1),
        (2, 7, 2, "pv", -1),
        (1, 5, 1, "pv", 0),
        (None, 5, 1, "pv", 0),
    ]
    rows += [
        (3, 5, None, "pv", 0),
        (1, None, 1, "pv", 0),
        (1, 9, 1, "pv", None),
        (1, 9, 1, "PV", 0),
    ]
    return create_table_with_seq(spark, "behavior_events", rows)


def explode_into_windows(events, windows):
    window = F.window(
        F.timestamp_seconds("ts_s"),
        f"{windows.size_s} seconds",
        f"{windows.slide_s} seconds",
    )
    return events.withColumn("window_end_ms", F.unix_millis(window["end"]))


@pytest.mark.parametrize("windows", WINDOW_CONFIGS, ids=str)
def test_counts_match_reference(events, windows):
    counts = explode_windows(
        sum_spans(
            with_window_spans(events, windows), windows, ["item"], count=F.lit(1)
        ),
        windows,
    )
    expected = (
        explode_into_windows(events, windows).groupBy("item", "window_end_ms").count()
    )
    assert collect_sorted(counts.select(*expected.columns)) == collect_sorted(expected)


@pytest.mark.parametrize("windows", WINDOW_CONFIGS, ids=str)
def test_distinct_counts_match_reference(events, windows):
    visits = deduplicate_spans(
        with_window_spans(events, windows), windows, ["item", "user"]
    )
    counts = explode_windows(
        sum_spans(visits, windows, ["item"], users=F.lit(1)), windows
    )
    expected = (
        explode_into_windows(events, windows)
        .groupBy("item", "window_end_ms")
        .agg(F.count_distinct("user"))
    )
    assert collect_sorted(
        counts.select("item", "window_end_ms", "users")
    ) == collect_sorted(expected)


@pytest.mark.parametrize("windows", WINDOW_CONFIGS, ids=str)
@pytest.mark.parametrize(("groups", "n"), [([], 3), (["shelf"], 2)])
@pytest.mark.parametrize("threshold", [0, math.inf], ids=["pruned", "not pruned"])
def test_rankings_match_reference(events, windows, groups, n, threshold, monkeypatch):
    monkeypatch.setattr("footfall.operators.windows.PRUNE_ABOVE_SLIDES", threshold)
    monkeypatch.setattr("footfall.operators.windows.PRUNE_ABOVE_BYTES", threshold)
    ranking = top_n_by_frequency(
        with_window_spans(events, windows), windows, "item", n, groups
    )
    counts = (
        explode_into_windows(events, windows)
        .groupBy("window_end_ms", *groups, "item")
        .count()
    )
    expected = top_n(counts, ["window_end_ms", *groups], "count", "item", n)
    assert collect_sorted(ranking) == collect_sorted(
        expected.select("window_end_ms", *groups, "rank", "item", "count")
    )


def test_categories_are_counted_and_ranked_after_one_shuffle(odd_views):
    assert get_shuffle_keys(rank_items_by_category(odd_views)) == [
        ["category_id", "_stretch"]
    ]


def test_category_rankings_handle_edge_cases_and_empty_input(odd_views, both_plans):
    assert collect_sorted(rank_items_by_category(odd_views, SlidingWindows(2, 1))) == [
        (0, 1, 1, 7, 2),
        (0, 2, 1, 7, 1),
        (1000, 1, 1, 5, 2),
        (1000, 1, 2, 7, 2),
        (1000, 2, 1, 7, 1),
        (2000, 1, 1, 5, 2),
    ]
    assert collect_sorted(rank_items_by_category(odd_views.limit(0))) == []


def test_grouped_ranking_partition_count_scales_with_exploded_rows(spark, small_tasks):
    windows = SlidingWindows(12, 1)
    events = spark.range(60_000).selectExpr(
        "id % 50 AS shelf", "id AS item", "id AS ts_s"
    )
    ranking = top_n_by_frequency(
        with_window_spans(events, windows), windows, "item", 3, ["shelf"]
    )
    assert (
        max(
            get_repartition_counts([get_physical_plan(ranking)], "shelf", "_stretch"),
            default=0,
        )
        > 60_000 * 12 / SMALL_TASK_ROWS
    )


@pytest.mark.parametrize("windows", WINDOW_CONFIGS[:3], ids=str)
@pytest.mark.parametrize("threshold", [0, math.inf], ids=["pruned", "not pruned"])
def test_skewed_group_is_repartitioned_by_key(
    spark, events, windows, threshold, monkeypatch
):
    monkeypatch.setattr("footfall.operators.windows.PRUNE_ABOVE_BYTES", threshold)
    events = events.union(
        spark.range(3000).selectExpr("'x'", "id % 97", "0", "id % 155")
    )
    with settings(spark, {HOT_KEY_ROWS.key: 1000}), recorded_plans() as plans:
        ranking = top_n_by_frequency(
            with_window_spans(events, windows), windows, "item", 2, ["shelf"]
        )
    assert get_repartition_counts(
        [*plans, get_physical_plan(ranking)], "shelf", "item", "_stretch"
    )
    counts = (
        explode_into_windows(events, windows)
        .groupBy("window_end_ms", "shelf", "item")
        .count()
    )
    expected = top_n(counts, ["window_end_ms", "shelf"], "count", "item", 2)
    assert collect_sorted(ranking) == collect_sorted(
        expected.select("window_end_ms", "shelf", "rank", "item", "count")
    )


def test_visitors_are_counted_after_one_shuffle(odd_views):
    ranking = rank_items_by_visitors(materialize(odd_views))
    assert get_shuffle_keys(ranking) == [["window_end_ms"], ["item_id", "_stretch"]]


def test_pruning_visitor_counts_does_not_reaggregate(odd_views, monkeypatch):
    monkeypatch.setattr("footfall.operators.windows.PRUNE_ABOVE_BYTES", 0)
    with recorded_plans() as plans:
        rank_items_by_visitors(odd_views)
    assert plans and not any("Aggregate" in plan for plan in plans)


def test_visitor_rankings_handle_edge_cases_and_empty_input(odd_views, both_plans):
    ranking = rank_items_by_visitors(odd_views, SlidingWindows(2, 1))
    assert collect_sorted(ranking) == [
        (0, 1, 7, 2),
        (1000, 1, 5, 2),
        (1000, 2, 7, 2),
        (2000, 1, 5, 2),
    ]
    assert collect_sorted(rank_items_by_visitors(odd_views.limit(0))) == []


@pytest.mark.parametrize("windows", WINDOW_CONFIGS, ids=str)
@pytest.mark.parametrize("threshold", [0, math.inf], ids=["pruned", "not pruned"])
def test_skewed_item_is_repartitioned_by_visitor_and_ranked_with_other_items(
    spark, events, windows, threshold, monkeypatch
):
    monkeypatch.setattr("footfall.operators.windows.PRUNE_ABOVE_SLIDES", threshold)
    monkeypatch.setattr("footfall.operators.windows.PRUNE_ABOVE_BYTES", threshold)
    events = events.union(
        spark.range(3000).selectExpr("'x'", "5", "id % 3", "id % 155")
    )
    events = events.selectExpr(
        "item AS item_id", "user AS user_id", "'pv' AS behavior", "ts_s"
    )
    with settings(spark, {HOT_KEY_ROWS.key: 1000}), recorded_plans() as plans:
        ranking = rank_items_by_visitors(events, windows)
    assert get_repartition_counts(
        [*plans, get_physical_plan(ranking)], "item_id", "user_id", "_stretch"
    )
    visitors = F.count_distinct("user_id").alias("visitors")
    counts = (
        explode_into_windows(events, windows)
        .groupBy("window_end_ms", "item_id")
        .agg(visitors)
    )
    expected = top_n(counts, ["window_end_ms"], "visitors", "item_id", 3)
    assert collect_sorted(ranking) == collect_sorted(
        expected.select("window_end_ms", "rank", "item_id", "visitors")
    )


def test_top_n_breaks_ties_by_ascending_key(spark):
    df = spark.createDataFrame(
        [(0, item, 1) for item in (9, 7, 8, 6)], "hour int, item int, views int"
    )
    assert collect_sorted(
        top_n(df, ["hour"], "views", "item", 3).select("rank", "item")
    ) == [(1, 6), (2, 7), (3, 8)]


def test_top_n_applies_partial_limit_before_shuffle(events, capsys):
    top_n(events, ["shelf"], "ts_s", "item", 3).explain()
    assert "row_number(), 3, Partial" in capsys.readouterr().out


@pytest.mark.parametrize(("size_s", "slide_s"), [(10, 0), (10, 11), (0, 0)])
def test_invalid_window_configs_are_rejected(size_s, slide_s):
    with pytest.raises(ValueError, match="slide"):
        SlidingWindows(size_s, slide_s)


def test_report_treats_format_specifiers_in_labels_as_literals(spark):
    schema = "window_end_ms bigint, rank int, url string, view_count bigint"
    ranking = spark.createDataFrame(
        [(T0 * 1000, 10, "/b%s", 1), (T0 * 1000, 9, "/a", 12345)], schema
    )
    report = (
        render_reports(ranking, "url", ReportStyle("at ", "%d=", "n=", "--"))
        .first()
        .report
    )
    assert (
        report
        == "at 2024-03-01 00:00:00.0\nNo.9: %d=/a n=12345\nNo.10: %d=/b%s n=1\n--"
    )
