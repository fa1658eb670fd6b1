"""Tests for category tree traffic rollups on input large enough to need more than one task per core."""

from __future__ import annotations

from footfall.plans.traffic.breakdowns import roll_up_categories
from tests.support import (
    SMALL_TASK_ROWS,
    get_physical_plan,
    collect_sorted,
    table,
    get_repartition_counts,
)


def test_category_rollup_counts_visitors_in_small_partitions(
    spark, small_tasks, both_plans
):
    # One user has a quarter of the views and another quarter have a null user ID. The rest view categories 2 and 3 twice each.
    user_id_expr = (
        "case id % 4 when 0 then -1 when 1 then null else id div 8 end as user_id"
    )
    events = spark.range(400_000).selectExpr(
        user_id_expr, "2 + id div 4 % 2 as category_id", "'pv' as behavior"
    )
    events = events.union(
        spark.createDataFrame(
            [(None, 4, "pv"), (-2, 1, "pv"), (-3, 9, "pv")], events.schema
        )
    )
    categories = table(
        spark,
        "categories",
        [(0, None, "all"), (1, 0, "a"), (2, 1, "b"), (3, 0, "c"), (4, 0, "d")],
    )
    result = roll_up_categories(events, categories)
    assert collect_sorted(result) == [
        (0, 5, 0, 400_002, 50_002),
        (1, 2, 1, 200_001, 50_002),
        (2, 1, 200_000, 200_000, 50_001),
        (3, 1, 200_000, 200_000, 50_001),
        (4, 1, 1, 1, 0),
    ]
    assert (
        max(get_repartition_counts([get_physical_plan(result)], "user_id"), default=0)
        >= 1_000_000 / SMALL_TASK_ROWS
    )
