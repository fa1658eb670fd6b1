"""Tests that size-aware and salted joins return the same results as plain joins."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from footfall.operators.joins import (
    JOIN_TYPES,
    NUMBERS_PER_CHUNK,
    lookup_join,
    many_to_many_join,
    repeated_lookup,
    semi_join_with_pushdown,
    explode_values,
    explode_range,
)
from footfall.settings import BROADCAST_BYTES
from footfall.storage.scratch import StoredTable, store
from tests.support import (
    LARGE_SCALE_SETTINGS,
    get_physical_plan,
    collect_sorted,
    settings,
)


@pytest.fixture
def facts(spark):
    keys = [1] * 40 + [None] * 30 + [2] * 30 + list(range(3, 20))
    return spark.createDataFrame(
        [(key, index % 7) for index, key in enumerate(keys)], "key int, fact int"
    )


@pytest.fixture
def names(spark):
    return spark.createDataFrame(
        [(1, "a"), (1, "b"), (3, "c"), (None, "d"), (99, "e")],
        "key bigint, name string",
    )


@pytest.mark.parametrize("how", JOIN_TYPES)
def test_lookup_join_matches_plain_join(facts, names, both_plans, how):
    assert collect_sorted(lookup_join(facts, names, ["key"], how)) == collect_sorted(
        facts.join(names, "key", how)
    )


def test_lookup_table_is_broadcast_only_within_size_threshold(
    spark, facts, names, capsys
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        lookup_join(facts, names, ["key"]).explain()
    assert "BroadcastHashJoin" in capsys.readouterr().out
    with settings(spark, LARGE_SCALE_SETTINGS):
        lookup_join(facts, names, ["key"]).explain()
    plan = capsys.readouterr().out
    assert "Broadcast" not in plan and "_salt" in plan


def test_lookup_join_rejects_join_types_incompatible_with_salting(facts, names):
    with pytest.raises(ValueError, match="full"):
        lookup_join(facts, names, ["key"], "full")


def test_many_to_many_join_with_hot_keys_on_either_or_both_sides(
    spark, facts, large_scale_plans
):
    keys = [1] * 25 + [5] * 25 + [None] * 20 + [2, 3, 3]
    right_df = spark.createDataFrame(
        [(key, index % 4) for index, key in enumerate(keys)], "key bigint, other int"
    )
    assert collect_sorted(
        many_to_many_join(facts, right_df, ["key"])
    ) == collect_sorted(facts.join(right_df, "key"))


def test_lookup_join_spreads_hot_key_across_partitions(spark, names):
    facts = spark.range(80_000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, 3).otherwise(F.col("id"))
    )
    with settings(spark, LARGE_SCALE_SETTINGS | {"spark.sql.adaptive.enabled": False}):
        partition_counts = (
            lookup_join(facts, names, ["key"], "left")
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    assert max(row["count"] for row in partition_counts) < 80_000 / 4


def test_many_to_many_join_spreads_fan_out_across_partitions(spark):
    df = spark.range(1000, numPartitions=1).withColumn("key", F.col("id") * 0)
    joined = many_to_many_join(df, df.withColumnRenamed("id", "other"), ["key"])
    partition_sizes = [
        row["count"] for row in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 1_000_000 and max(partition_sizes) < 300_000


def test_semi_join_with_pushdown_keeps_only_matching_keys(spark, facts):
    filter_keys = spark.createDataFrame([(4,), (4,), (7,), (None,)], "key int")
    assert collect_sorted(
        semi_join_with_pushdown(facts, filter_keys, "key").select("key")
    ) == [(4,), (7,)]
    assert semi_join_with_pushdown(
        facts, filter_keys.where("key > 100"), "key"
    ).isEmpty()


def test_explode_values_produces_cartesian_product(spark):
    teams = spark.createDataFrame([("a",), ("b",)], "team string")
    assert collect_sorted(explode_values(teams, "points", [3, 1, 0])) == [
        (team, n) for team in "ab" for n in (0, 1, 3)
    ]


def test_explode_range_crosses_chunk_boundaries(spark):
    upper_bounds = [-1, 0, 1, NUMBERS_PER_CHUNK, 2 * NUMBERS_PER_CHUNK + 1]
    df = spark.createDataFrame([(bound,) for bound in upper_bounds], "last bigint")
    assert collect_sorted(explode_range(df, "n", "last")) == [
        (bound, n + 1) for bound in upper_bounds for n in range(bound)
    ]


@pytest.mark.parametrize("value", ["url", "array(struct(url))", "map(1, binary(url))"])
def test_broadcast_threshold_applies_to_uncompressed_size(spark, value):
    table = store(
        spark.range(2000)
        .withColumn("url", F.lit("/" * 6000))
        .selectExpr("id", f"{value} as value")
    )
    with settings(
        spark,
        {BROADCAST_BYTES.key: 1 << 20, "spark.sql.autoBroadcastJoinThreshold": -1},
    ):
        assert table.location.size() < 1 << 20 and table.memory_bytes() > 2000 * 6000
        assert (
            StoredTable.open(spark, table.location.path).memory_bytes()
            == table.memory_bytes()
        )
        assert "Broadcast" not in get_physical_plan(
            lookup_join(spark.range(9), table, ["id"])
        )
        with repeated_lookup(spark.range(9), ["id"]) as join:
            assert "Broadcast" in get_physical_plan(join(store(table.rows.limit(3))))
            assert "Broadcast" not in get_physical_plan(join(table))


def test_repeated_lookups_share_one_broadcast_budget(spark, facts, names):
    table = store(names)
    expected = collect_sorted(facts.join(names, "key", "left"))
    broadcast_flags = []
    with settings(spark, {BROADCAST_BYTES.key: 2 * table.memory_bytes()}):
        with repeated_lookup(facts, ["key"], "left") as join:
            for _ in range(4):
                joined = join(table)
                assert collect_sorted(joined) == expected
                broadcast_flags.append("Broadcast" in get_physical_plan(joined))
    assert broadcast_flags == [True, True, False, False]
