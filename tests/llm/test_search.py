"""Tests that ball tree search exactly matches brute-force search."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from footfall.llm.search import (
    NO_SCORE,
    BallTree,
    TopKMatches,
    nearest_embeddings,
    quantise,
    top_inner_products,
)
from tests.llm.support import (
    get_reference_rows,
    create_stored_df,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, get_data_dir

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_neighbours(
    vectors: dict[int, list[int]], query_ids: list[int], k: int
) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        scores = {
            vec_id: sum(a * b for a, b in zip(vectors[query_id], vector))
            for vec_id, vector in vectors.items()
        }
        top_ids = sorted(
            scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        rows += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return rows


@pytest.mark.parametrize("largest", [2, 300, 10**9])
def test_ball_tree_is_exact_with_ties_and_beyond_double_precision(largest):
    points = np.random.default_rng(largest).integers(
        -largest, largest, (400, 4), endpoint=True
    )
    ids = np.arange(400)
    top_k = TopKMatches(ids[:40], 5, np.full(40, NO_SCORE), exclude_self=True)
    BallTree.from_bytes(BallTree.build(ids, points, leaf_rows=8).to_bytes()).search(
        points[:40], top_k
    )
    expected = brute_force_neighbours(
        dict(enumerate(points.tolist())), list(range(40)), 5
    )
    assert [tuple(row.values()) for row in top_k.matches().to_pylist()] == [
        (row[0], *row[2:]) for row in expected
    ]


def test_prunes_most_clustered_vectors_and_shared_threshold_prunes_more():
    rng = np.random.default_rng(0)
    points = rng.integers(-1000, 1000, (30, 8))[np.arange(6000) % 30] + rng.integers(
        -20, 20, (6000, 8)
    )
    tree = BallTree.build(np.arange(6000), points, leaf_rows=16)

    def count_scored_pairs(threshold: int) -> int:
        return tree.search(
            points[:30],
            TopKMatches(np.arange(30), 5, np.full(30, threshold), exclude_self=True),
        )

    assert count_scored_pairs(NO_SCORE) < 0.25 * 30 * 6000
    assert count_scored_pairs(10**9) == 0


def test_handles_edge_case_vectors_across_shards_and_blocks(spark, both_plans):
    vectors = dict(
        enumerate(np.random.default_rng(3).integers(-4, 5, (200, 5)).tolist())
    )
    vectors |= dict.fromkeys(range(200, 300), [3, 3, 3, 3, 3]) | {
        -10: [9, 9],
        310: [],
        320: [1, 1, 1, 1, 1, 50],
    }
    invalid_rows = [
        (None, [9] * 5),
        (400, None),
        (410, [1, None, 1, 1, 1]),
        (420, [2**62] * 5),
        (0, [9] * 5),
    ]
    df = add_conflicting_columns(
        create_stored_df(
            spark, [*vectors.items(), (10, vectors[10]), *invalid_rows], VECTOR_SCHEMA
        )
    )
    matches_df = top_inner_products(
        df.where("vec_id % 10 = 0"), df, 4, shard_bytes=4000, block_bytes=500
    )
    assert_same_rows(
        matches_df.collect(),
        brute_force_neighbours(
            vectors, [vec_id for vec_id in vectors if vec_id % 10 == 0], 4
        ),
    )


def test_handles_fewer_candidates_than_k_and_empty_input(spark):
    df = create_stored_df(spark, [(1, [1]), (2, [-2])], VECTOR_SCHEMA)
    empty_df = create_stored_df(spark, [], VECTOR_SCHEMA)
    assert_same_rows(
        top_inner_products(df, df, 5, shard_bytes=20).collect(),
        [(1, 1, 2, -2), (2, 1, 1, -2)],
    )
    assert (
        top_inner_products(df, empty_df, 5).collect()
        == top_inner_products(empty_df, df, 5).collect()
        == []
    )


def test_quantise_floors_components_and_nulls_non_finite_values(spark):
    df = create_stored_df(
        spark,
        [([0.999, -0.001, float("nan"), float("-inf"), 1e30, None],)],
        "embedding array<float>",
    )
    assert df.select(quantise(F.col("embedding"), 256)).first()[0] == [
        255,
        -1,
        None,
        None,
        None,
        None,
    ]


def test_nearest_embeddings_match_reference_sql(spark):
    data_dir = get_data_dir("sf0.01")
    assert_same_rows(
        nearest_embeddings(spark, data_dir).collect(),
        get_reference_rows("nearest_embeddings", data_dir),
    )
