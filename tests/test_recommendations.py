"""Test item-to-item recommendations against a pure Python reference and check their shuffles."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from footfall.operators.cooccurrence import top_cooccurring_items
from footfall.plans.preferences.recommendations import recommend_similar_items
from footfall.settings import HOT_KEY_ROWS
from tests.support import (
    SMALL_TASK_ROWS,
    get_physical_plan,
    collect_sorted,
    settings,
    get_shuffle_keys,
    get_repartition_counts,
)

EVENT_SCHEMA = "user_id bigint, item_id bigint, behavior string"


def best(scores, n):
    return sorted(scores.items(), key=lambda entry: (-entry[1], entry[0]))[:n]


def brute_force_recommendations(events):
    purchases = defaultdict(set)
    cooccurrences = defaultdict(Counter)
    seen = {(user, item) for user, item, _ in events}
    for user, item, behavior in events:
        if behavior == "buy":
            purchases[user].add(item)
    for items in purchases.values():
        for item in items:
            cooccurrences[item].update(items - {item})
    for user, items in purchases.items():
        scores = sum(
            (Counter(dict(best(cooccurrences[item], 10))) for item in items), Counter()
        )
        unseen = {
            item: score for item, score in scores.items() if (user, item) not in seen
        }
        yield from (
            (user, rank, *entry) for rank, entry in enumerate(best(unseen, 5), 1)
        )


def test_handles_edge_cases_and_empty_input(spark, both_plans):
    rows = [
        (1, 10, "buy"),
        (1, 10, "buy"),
        (1, 20, "fav"),
        (1, 30, "cart"),
        (2, 10, "fav"),
        (2, 20, "buy"),
    ]
    rows += [
        (3, 10, "buy"),
        (3, 20, None),
        (4, 30, "buy"),
        (4, 10, "BUY"),
        (4, 20, "pv"),
        (5, 99, "buy"),
    ]
    rows += [(None, 30, "buy"), (None, 20, "buy"), (2, None, "buy"), (6, 10, "pv")]
    events = spark.createDataFrame(rows, EVENT_SCHEMA)
    assert collect_sorted(recommend_similar_items(events)) == [
        (2, 1, 30, 2),
        (3, 1, 30, 1),
    ]
    assert collect_sorted(recommend_similar_items(events.limit(0))) == []


def test_scoring_filtering_and_ranking_share_one_shuffle_with_enough_partitions(
    spark, small_tasks
):
    events = spark.range(30_000).selectExpr(
        "id DIV 3 AS user_id", "id % 997 AS item_id", "'buy' AS behavior"
    )
    recommendations = recommend_similar_items(events)
    assert get_shuffle_keys(recommendations) == [["user_id"]]
    assert (
        get_repartition_counts([get_physical_plan(recommendations)], "user_id")[0]
        > 30_000 * 10 / SMALL_TASK_ROWS
    )


def test_skewed_user_is_partitioned_by_item(spark, both_plans):
    rng = random.Random(0)
    rows = [
        (rng.randrange(100), rng.randrange(60), rng.choice(["buy", "pv"]))
        for _ in range(700)
    ]
    rows += [(0, 1, "buy"), (0, 2, "buy")] + [
        (0, rng.randrange(20), "pv") for _ in range(3000)
    ]
    with settings(spark, {HOT_KEY_ROWS.key: 500}):
        recommendations = recommend_similar_items(
            spark.createDataFrame(rows, EVENT_SCHEMA)
        )
    expected = sorted(brute_force_recommendations(rows))
    assert ["user_id", "item_id"] in get_shuffle_keys(recommendations)
    assert collect_sorted(recommendations) == expected and expected[0][0] == 0


def test_cooccurring_items_are_exploded_after_last_shuffle(spark, small_tasks):
    cooccurrences = top_cooccurring_items(
        spark.range(60_000).selectExpr("id DIV 6 AS basket", "id % 997 AS item"), 3
    )
    plan = get_physical_plan(cooccurrences)
    assert get_shuffle_keys(cooccurrences) == [
        ["item"],
        ["basket", "items", "companions"],
        ["basket"],
    ]
    assert plan.index("explode(companions") < plan.index("Exchange")
