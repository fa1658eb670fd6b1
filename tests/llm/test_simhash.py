"""Tests that SimHash near-duplicate groups match a brute-force pairwise comparison of fingerprints."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm.corpus import read_corpus
from footfall.llm.simhash import (
    TREE_ARROW_TYPE,
    BKForest,
    build_tree,
    drop_near_duplicates,
    compute_simhash,
    hamming_distance,
    link_fingerprints,
    find_near_duplicate_groups,
    simhash_components,
)
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    create_stored_df,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, get_data_dir


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_groups(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        components |= dict.fromkeys(merged := components[src] | components[dst], merged)
    return components


def group_by_hamming_distance(
    fingerprints: set[int], radius: int
) -> dict[int, frozenset]:
    return find_connected_groups(
        fingerprints,
        (
            (a, b)
            for a in fingerprints
            for b in fingerprints
            if hamming_distance(a, b) <= radius
        ),
    )


@given(st.text("aBcÄ \t\n\x0b\x1c\u00a0中", max_size=30))
def test_simhash_matches_reference_implementation(text):
    assert compute_simhash(text.encode(), 3) % 2**64 == reference_fingerprint(text)


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.integers(-300, 300), min_size=1, unique=True),
        min_size=1,
        max_size=3,
    ),
    st.integers(0, 3),
)
def test_bk_tree_radius_search_matches_brute_force(shards, radius):
    forest = BKForest.of(pa.array(map(build_tree, shards), TREE_ARROW_TYPE))
    queries = np.arange(-9, 9)
    for tree_index, values in enumerate(shards):
        expected = [
            [query, value]
            for query in range(-9, 9)
            for value in values
            if hamming_distance(query, value) <= radius
        ]
        assert sorted(
            forest.search(queries, np.full_like(queries, tree_index), radius).tolist()
        ) == sorted(expected)


def test_sharding_skewed_bucket_preserves_connected_components(spark, both_plans):
    rng, fingerprints = random.Random(2), set()
    for walk_index in range(6):
        fingerprint = rng.getrandbits(64)
        for _ in range(70):
            for bit in rng.sample(
                range(64 if walk_index else 14), rng.choice([1, 2, 2, 3])
            ):
                fingerprint ^= 1 << bit
            fingerprints.add(fingerprint - 2**63)
    edges = link_fingerprints(
        create_stored_df(
            spark, [(value,) for value in fingerprints], "fingerprint bigint"
        ),
        2,
        8,
    ).collect()
    assert find_connected_groups(fingerprints, edges) == group_by_hamming_distance(
        fingerprints, 2
    )


@pytest.mark.parametrize(("radius", "shard_size"), [(2, 2), (3, 1)])
def test_repeatedly_splitting_near_duplicate_cluster_preserves_connected_components(
    spark, radius, shard_size
):
    rng = random.Random(radius)
    bits = [*range(16), *range(48, 64)]
    base_fingerprint = rng.getrandbits(64)
    flip_masks = [
        sum(1 << bit for bit in rng.sample(bits, rng.randint(1, 6))) for _ in range(700)
    ]
    fingerprints = {(base_fingerprint ^ mask) - 2**63 for mask in flip_masks}
    fingerprints_df = create_stored_df(
        spark, [(value,) for value in fingerprints], "fingerprint bigint"
    )
    edges = link_fingerprints(fingerprints_df, radius, shard_size).distinct().collect()
    assert find_connected_groups(fingerprints, edges) == group_by_hamming_distance(
        fingerprints, radius
    )


def test_groups_and_deduplicates_edge_case_rows(spark):
    long_text = generate_text("long", 20_000)
    rows = [
        (9, long_text),
        (4, long_text.upper().replace("É", "é") + " one more"),
        (None, long_text),
        (5, None),
        (6, " \n"),
        (7, ""),
    ]
    rows += [
        (None, "alone without an id"),
        (8, "one id"),
        (8, "for two texts"),
        *[(20, generate_text(20, 50))] * 30,
    ]
    docs_df = add_conflicting_columns(documents(spark, rows))
    groups = (
        find_near_duplicate_groups(docs_df).select("doc_id", "component_id").collect()
    )
    expected = [
        (9, 4),
        (4, 4),
        (None, 4),
        (5, 5),
        (6, 5),
        (7, 5),
        (None, None),
        (8, 8),
        (8, 8),
        *[(20, 20)] * 30,
    ]
    assert_same_rows(groups, expected)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert_same_rows(
        deduplicated_df.select("doc_id", "text").collect(),
        [rows[1], rows[3], *rows[6:10]],
    )
    assert_conflicting_columns_preserved(deduplicated_df)


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_components_match_brute_force_on_sample_corpus(spark):
    data_dir = get_data_dir("sf0.001")
    fingerprints = {
        row.doc_id: reference_fingerprint(row.text)
        for row in read_corpus(spark, data_dir, "documents").collect()
    }
    groups = group_by_hamming_distance(set(fingerprints.values()), 2)
    expected = [
        (
            doc_id,
            f"{value:016x}",
            min(
                other_id
                for other_id in fingerprints
                if fingerprints[other_id] in groups[value]
            ),
        )
        for doc_id, value in fingerprints.items()
    ]
    assert_same_rows(simhash_components(spark, data_dir).collect(), expected)
