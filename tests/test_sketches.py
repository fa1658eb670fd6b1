"""Test that sketch estimates match exact results within their error bounds."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import pytest

from footfall.definitions import load_sql
from footfall.plans.lateness.disorder import (
    delay_quantiles_approx,
    estimate_delay_quantiles,
)
from footfall.plans.traffic import sketches
from footfall.sources.tables import read_table
from tests.support import (
    T0,
    assert_same_rows,
    connect_duckdb,
    collect_sorted,
    write_table,
)


@pytest.fixture(scope="module")
def crowded_data(tmp_path_factory) -> str:
    """Write overlapping audiences of up to 40,000 users, a cardinality too high for any sketch to be exact."""
    output_dir = tmp_path_factory.mktemp("crowded")
    audiences = {
        1: range(40_000),
        2: range(10_000, 45_000),
        3: range(1000, 40_000),
        4: range(44_990, 45_010),
    }
    visits = [
        (user * 7919, category)
        for category, users in audiences.items()
        for user in users
    ]
    rows = [
        (seq, user, 1, category, "pv", T0 + seq % 3 * 86400)
        for seq, (user, category) in enumerate(visits)
    ]
    write_table(output_dir / "behavior_events.parquet", "behavior_events", rows)
    return str(output_dir)


@pytest.fixture(params=["awkward_data", "crowded_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def timed_views(data_dir, columns):
    rows = (
        connect_duckdb(data_dir)
        .sql(f"SELECT {columns} FROM ({load_sql('timed_views')})")
        .fetchall()
    )
    return [row for row in rows if None not in row]


def test_category_visitors(spark, data_dir):
    users = defaultdict(list)
    for category, day, user in timed_views(
        data_dir, "category_id, day::VARCHAR, user_id"
    ):
        users[category, day].append(user)
        users[category, "all"].append(user)
    rows = sketches.category_visitors_approx(spark, data_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, len(viewers)) for key, viewers in users.items()
    )
    for row in rows:
        assert row.uv_estimate == pytest.approx(
            len(set(users[row[:2]])), rel=0.05, abs=2
        )


def test_visitor_estimates_ignore_duplicates_and_row_order(spark, crowded_data):
    def collect_estimates(events):
        return collect_sorted(
            sketches.estimate_category_visitors(
                sketches.sketch_category_visitors(events)
            ).drop("pv")
        )

    events = read_table(spark, crowded_data, "behavior_events")
    assert collect_estimates(events) == collect_estimates(
        events.union(events).repartition(5)
    )


def test_returning_visitors(spark, data_dir, tmp_path):
    visits = set(timed_views(data_dir, "day::VARCHAR, user_id"))
    first_day = {user: day for day, user in sorted(visits, reverse=True)}
    rows = sketches.returning_visitors_approx(
        spark, data_dir, filter_path=str(tmp_path)
    ).collect()
    assert sorted(row[:2] for row in rows) == sorted(visits)
    assert all(
        is_returning for day, user, is_returning in rows if day > first_day[user]
    )
    false_positive_days = [
        day
        for day, user, is_returning in rows
        if day == first_day[user] and is_returning is not False
    ]
    assert len(false_positive_days) <= 0.002 * len(first_day)
    assert min(first_day.values()) not in false_positive_days
    assert spark.read.parquet(str(tmp_path)).columns == [
        "day",
        "word_count",
        "word",
        "bits",
    ]


def test_audience_overlap(spark, data_dir):
    audiences = defaultdict(set)
    for row in (
        connect_duckdb(data_dir)
        .sql("SELECT category_id, user_id FROM behavior_events WHERE behavior = 'pv'")
        .fetchall()
    ):
        if None not in row:
            audiences[row[0]].add(row[1])
    rows = sketches.audience_overlap_approx(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == list(combinations(sorted(audiences), 2))
    events = read_table(spark, data_dir, "behavior_events")
    small_block_result = sketches.estimate_audience_overlap(events, block_categories=4)
    assert_same_rows(
        small_block_result.select("category_a", "category_b").collect(),
        [row[:2] for row in rows],
    )
    for a, b, overlap in rows:
        exact_jaccard = len(audiences[a] & audiences[b]) / len(
            audiences[a] | audiences[b]
        )
        assert 0 <= overlap <= 1 and overlap == pytest.approx(exact_jaccard, abs=0.04)


def assert_heavy_urls(result, requests):
    hourly_counts = defaultdict(Counter)
    for ts_s, url in requests:
        hourly_counts[(ts_s // 3600 + 1) * 3_600_000][url] += 1
    heavy_hitters = {(row.window_end_ms, row.url): row for row in result.collect()}
    for hour, counts in hourly_counts.items():
        total = counts.total()
        assert all(
            (hour, url) in heavy_hitters
            for url, count in counts.items()
            if count > total / 100
        )
    for (hour, url), row in heavy_hitters.items():
        total = hourly_counts[hour].total()
        assert row.requests == total
        assert (
            hourly_counts[hour][url]
            >= total / 200
            >= abs(row.count_estimate - hourly_counts[hour][url])
        )


def test_heavy_hitter_urls(spark, awkward_data):
    requests = (
        connect_duckdb(awkward_data)
        .sql(load_sql("valid_requests"))
        .select("ts_s, url")
        .fetchall()
    )
    assert_heavy_urls(sketches.heavy_urls_approx(spark, awkward_data), requests)


def test_heavy_hitter_urls_when_cardinality_exceeds_sketch_capacity(spark):
    urls = [f"/heavy/{n}" for n in range(30)] * 1001 + [
        f"/light/{n}" for n in range(20)
    ] * 499
    urls += [f"/once/{n}" for n in range(100_000 - len(urls))]
    random.Random(0).shuffle(urls)
    requests = [(T0, url) for url in urls]
    result = sketches.estimate_heavy_urls(
        spark.createDataFrame(requests, "ts_s bigint, url string")
    )
    assert_heavy_urls(result, requests)


def assert_delay_quantiles(result, timestamps):
    delays = defaultdict(list)
    for ts_s, latest_s in zip(timestamps, accumulate(timestamps, max)):
        delays[(ts_s // 3600 + 1) * 3_600_000].append(latest_s - ts_s)
    rows = result.collect()
    assert sorted(row[:2] for row in rows) == [
        (hour, p) for hour in sorted(delays) for p in (500, 900, 990, 999)
    ]
    for hour, permille, request_count, delay_s in rows:
        assert request_count == len(delays[hour]) and delay_s in delays[hour]
        assert (
            sum(delay <= delay_s for delay in delays[hour])
            >= (permille - 1) / 1000 * request_count - 1
        )
        assert (
            sum(delay < delay_s for delay in delays[hour])
            <= (permille + 1) / 1000 * request_count + 1
        )


def test_delay_quantiles(spark, awkward_data):
    rows = (
        connect_duckdb(awkward_data)
        .sql(load_sql("valid_requests"))
        .order("seq")
        .select("ts_s")
        .fetchall()
    )
    assert_delay_quantiles(
        delay_quantiles_approx(spark, awkward_data), [ts_s for (ts_s,) in rows]
    )


def test_delay_quantiles_on_large_input(spark):
    rng = random.Random(0)
    timestamps = [
        T0 + seq // 30 - int(rng.expovariate(1 / 400)) for seq in range(150_000)
    ]
    requests = spark.createDataFrame(enumerate(timestamps), "seq bigint, ts_s bigint")
    assert_delay_quantiles(estimate_delay_quantiles(requests), timestamps)
