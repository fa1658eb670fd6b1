"""Tests for the purchase funnel, including input large enough to need more than one task per core."""

from __future__ import annotations

import re
from itertools import product

from footfall.plans.traffic.journeys import compute_conversion_funnel, purchase_funnel
from tests.support import (
    SMALL_TASK_ROWS,
    assert_matches_reference_sql,
    create_table_with_seq,
    get_physical_plan,
    collect_sorted,
    get_repartition_counts,
    write_table,
)


def test_funnel_is_computed_in_small_partitions(spark, small_tasks):
    # Each journey has four events. Every second journey has a cart event, and every fourth also has a later purchase.
    steps = spark.range(400_000).selectExpr("id div 4 as journey", "id % 4 as ts_s")
    behavior_expr = "case when ts_s = 2 and journey % 2 = 0 then 'cart' when ts_s = 3 and journey % 4 = 0 then 'buy' end"
    events = steps.selectExpr(
        "journey div 5 as user_id",
        "journey % 5 as item_id",
        "ts_s",
        f"coalesce({behavior_expr}, 'pv') as behavior",
    )
    funnel = compute_conversion_funnel(events)
    assert collect_sorted(funnel) == [("1970-01-01", 100_000, 50_000, 25_000)]
    assert max(
        get_repartition_counts([get_physical_plan(funnel)], "user_id", "item_id"),
        default=0,
    ) > 400_000 / (1.5 * SMALL_TASK_ROWS)


def test_journeys_are_counted_once_per_step_without_per_journey_aggregation(
    spark, both_plans
):
    steps = [
        ("buy", 0),
        ("pv", 1),
        ("buy", 2),
        ("cart", 3),
        ("pv", 4),
        ("fav", 5),
        ("buy", 6),
        ("cart", 7),
        ("buy", 8),
    ]
    events = [(1, 1, None, *step) for step in steps * 20] + [
        (2, 1, None, *step) for step in steps[:3] * 2
    ]
    funnel = compute_conversion_funnel(
        create_table_with_seq(spark, "behavior_events", events)
    )
    assert collect_sorted(funnel) == [("1970-01-01", 2, 1, 1)]
    grouping_keys = re.findall(r"Aggregate\(keys?=\[(.*?)\]", get_physical_plan(funnel))
    assert grouping_keys and not [
        keys for keys in grouping_keys if "user_id" in keys and "_slice" not in keys
    ]


def test_funnel_matches_reference_sql_for_all_four_event_journeys(spark, tmp_path):
    possible_steps = list(product(["pv", "cart", "buy"], [0, 1, 86_400, 86_401]))
    steps = [
        (user, *step)
        for user, journey in enumerate(product(possible_steps, repeat=4))
        for step in journey
    ]
    # Give each journey its own date range so that errors cannot cancel out in the daily totals.
    events = [
        (seq, user, 1, None, behavior, user * 2 * 86_400 + offset_s)
        for seq, (user, behavior, offset_s) in enumerate(steps)
    ]
    write_table(tmp_path / "behavior_events.parquet", "behavior_events", events)
    assert (
        assert_matches_reference_sql(
            purchase_funnel(spark, str(tmp_path)), "purchase_funnel", str(tmp_path)
        )
        > 0
    )
