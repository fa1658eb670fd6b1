"""Tests for graph algorithms and the queries that use them, against pure Python reference implementations."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from footfall.definitions import load_sql
from footfall.operators.cooccurrence import top_cooccurring_items
from footfall.operators.graphs import find_ancestors, connected_components, page_rank
from footfall.plans.risk.logins import account_rings, find_account_rings
from footfall.plans.traffic.navigation import page_importance
from footfall.storage.scratch import materialize
from tests.support import (
    SMALL_TASK_ROWS,
    assert_same_rows,
    get_data_dir,
    connect_duckdb,
    create_table_with_seq,
    get_physical_plan,
    collect_sorted,
    get_repartition_counts,
)


def brute_force_rings(user_devices):
    rings = []
    for user, device in set(user_devices):
        overlapping = [ring for ring in rings if user in ring[0] or device in ring[1]]
        merged = {user}.union(*(ring[0] for ring in overlapping)), {device}.union(
            *(ring[1] for ring in overlapping)
        )
        rings = [ring for ring in rings if ring not in overlapping] + [merged]
    return [
        (u, min(users), len(users), len(devices))
        for users, devices in rings
        if len(users) > 1
        for u in users
    ]


def test_each_long_chain_forms_one_connected_component(spark):
    chain = spark.range(3000).select(
        F.col("id").alias("source"), (F.col("id") + 1).alias("target")
    )
    components = connected_components(chain.where("source != 999"))
    assert collect_sorted(
        components.groupBy("component")
        .agg(F.min("node"), F.count("*"))
        .drop("component")
    ) == [
        (0, 1000),
        (1000, 2001),
    ]


def test_account_rings(spark, both_plans):
    rng = random.Random(0)
    user_devices = [(user, "shared") for user in range(-30, 0)] + [
        (500, "own"),
        (500, "also own"),
        (501, ""),
        (502, ""),
    ]
    user_devices += [(rng.randrange(90), f"d{rng.randrange(70)}") for _ in range(110)]
    ignored_logins = [
        (1, None, "own", "fail", 0),
        (None, None, "own", "success", 0),
        (500, None, None, "success", 0),
    ]
    logins = create_table_with_seq(
        spark,
        "login_events",
        [(u, None, d, "success", None) for u, d in user_devices * 2] + ignored_logins,
    )
    assert_same_rows(
        find_account_rings(logins).collect(), brute_force_rings(user_devices)
    )


def test_account_rings_on_sample_dataset(spark):
    data_dir = get_data_dir("sf0.01")
    user_devices = (
        connect_duckdb(data_dir)
        .sql("SELECT user_id, device FROM login_events WHERE outcome = 'success'")
        .fetchall()
    )
    expected = brute_force_rings(pair for pair in user_devices if None not in pair)
    assert_same_rows(account_rings(spark, data_dir).collect(), expected)


def test_page_importance(spark, awkward_data, both_plans):
    with connect_duckdb(awkward_data) as conn:
        pages = {
            page
            for (page,) in conn.sql(load_sql("page_requests")).select("page").fetchall()
        }
        transitions = conn.sql(load_sql("page_transitions")).fetchall()
    assert_same_rows(
        page_importance(spark, awkward_data).collect(),
        brute_force_page_rank(pages, transitions, 20).items(),
    )


def test_page_rank_with_dangling_and_isolated_nodes(spark):
    transitions = [("a", "b", 0, 0.75), ("a", "a", 0, 0.25), ("source", "b", 0, 1.0)]
    nodes = ["a", "b", "source", "lone"]
    edges = spark.createDataFrame(
        transitions, "source string, target string, moves int, share double"
    )
    scores = page_rank(
        spark.createDataFrame(zip(nodes), "node string"),
        edges,
        damping=0.85,
        iterations=4,
    )
    assert_same_rows(
        scores.collect(), brute_force_page_rank(nodes, transitions, 4).items()
    )


def brute_force_page_rank(pages, transitions, iterations):
    links = defaultdict(dict)
    for source, target, _, probability in transitions:
        links[source][target] = probability
    uniform = dict.fromkeys(pages, 1 / len(pages))
    scores = uniform
    for _ in range(iterations):
        scores = {
            page: 0.15 / len(pages)
            + 0.85
            * sum(s * (links[p] or uniform).get(page, 0) for p, s in scores.items())
            for page in pages
        }
    return scores


def test_ancestors_with_deep_chain_cycles_and_unknown_parents(spark):
    parents = {node: node + 1 for node in range(40)} | {
        50: 51,
        51: 52,
        52: 50,
        53: 52,
        60: 60,
        61: None,
    }
    expected = set()
    for node in parents:
        ancestor = node
        while ancestor in parents and (node, ancestor) not in expected:
            expected.add((node, ancestor))
            ancestor = parents[ancestor]
    tree = spark.createDataFrame(parents.items(), "node bigint, parent bigint")
    assert collect_sorted(find_ancestors(tree).rows) == sorted(expected)


@pytest.mark.parametrize(
    ("basket_sizes", "tile_items"),
    [
        ([1, 2, 3, 5, 8] * 6, 512),
        ([2, 3, 4] * 8 + [60, 45, 30], 10),
        ([2] * 10 + [9] * 70 + [60], 4),
        ([50], 4),
    ],
    ids=["small baskets", "a few giants", "more giants than bits", "only a giant"],
)
def test_top_cooccurring_items(spark, basket_sizes, tile_items):
    rng = random.Random(0)
    baskets = [rng.sample(range(-5, 55), size) for size in basket_sizes]
    cooccurrences = defaultdict(Counter)
    for basket in baskets:
        for item in basket:
            cooccurrences[item].update(other for other in basket if other != item)
    expected = [
        (item, rank, related_item, counts[related_item])
        for item, counts in cooccurrences.items()
        for rank, related_item in enumerate(
            sorted(counts, key=lambda other: (-counts[other], other))[:3], 1
        )
    ]
    basket_items = [
        (basket_id, item)
        for basket_id, basket in enumerate(baskets, 2**40)
        for item in basket
    ]
    result = top_cooccurring_items(
        spark.createDataFrame(basket_items, "basket bigint, item bigint"),
        3,
        tile_items=tile_items,
    )
    assert collect_sorted(result) == sorted(expected)


def test_cooccurrence_avoids_pair_explosion_for_full_catalogue_basket(spark):
    # A self-join of 200,000 items would produce 40 billion rows.
    large_basket = spark.range(200_000).select(
        F.lit(-1).alias("basket"), F.col("id").alias("item")
    )
    basket_items = large_basket.union(
        spark.createDataFrame(
            [(2**40, 500), (2**40, 900)], "basket bigint, item bigint"
        )
    )
    result = top_cooccurring_items(basket_items, 2).where(F.col("item").isin(0, 900))
    assert collect_sorted(result) == [
        (0, 1, 1, 1),
        (0, 2, 2, 1),
        (900, 1, 500, 2),
        (900, 2, 0, 1),
    ]


def test_cooccurrence_with_twenty_half_catalogue_baskets(spark):
    # A self-join of these baskets would produce 2 billion rows.
    membership = np.random.default_rng(0).random((20, 20_000)) < 0.5
    basket_items = spark.createDataFrame(
        pa.table(list(np.nonzero(membership)), ["basket", "item"])
    )
    result = top_cooccurring_items(materialize(basket_items), 10).toArrow()
    assert result.num_rows == 200_000
    for item in range(0, 20_000, 1999):
        cooccurrences = membership[membership[:, item]].sum(axis=0)
        top_items = [
            other
            for other in np.argsort(-cooccurrences, kind="stable")[:11]
            if other != item
        ][:10]
        actual = result.filter(pc.field("item") == item).sort_by("rank")
        assert (
            actual["companion"].to_pylist() == top_items
            and actual["shared"].to_pylist() == cooccurrences[top_items].tolist()
        )


@pytest.mark.parametrize(
    "giants", [[], [range(0, 1200, 2)]], ids=["small baskets", "and a giant"]
)
def test_pairs_are_counted_in_small_partitions_despite_item_skew(
    spark, small_tasks, giants
):
    rng = random.Random(0)
    baskets = [[0, *rng.sample(range(1, 1200), 4)] for _ in range(20_000)] + giants
    cooccurrences = np.zeros((1200, 1200), int)
    for basket in baskets:
        cooccurrences[np.ix_(basket, basket)] += 1
    np.fill_diagonal(cooccurrences, 0)
    top_items = np.ndenumerate(np.argsort(-cooccurrences, kind="stable")[:, :3])
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    basket_items = materialize(
        spark.createDataFrame(
            pa.table(list(np.transpose(basket_items)), ["basket", "item"])
        )
    )
    result = top_cooccurring_items(basket_items, 3)
    assert collect_sorted(result) == [
        (item, index + 1, other, cooccurrences[item, other])
        for (item, index), other in top_items
    ]
    if not giants:
        assert max(
            get_repartition_counts([get_physical_plan(result)], "item", "lane"),
            default=0,
        ) > 400_000 / (1.5 * SMALL_TASK_ROWS)
