"""Exact top-N item co-occurrence across baskets.

Pair counting is quadratic in basket size, so one basket that holds most of the catalogue would dominate the cost.
The largest baskets are therefore not expanded into pairs. Each is assigned one bit of a per-item bitmask, and the
number of large baskets that two items share is the popcount of the bitwise AND of their masks. All other baskets
are counted in tiles of bounded size. No basket or item is dropped.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.bits import WORD_BITS, word_mask
from footfall.operators.joins import lookup_join, repartitioned_lookup_join
from footfall.operators.ranking import top_n
from footfall.operators.skew import repartition_by_keys, estimate_key_skew
from footfall.settings import get_parallelism, estimate_task_count
from footfall.storage.scratch import materialize, store, store_with_metrics

TILE_ITEMS = 512

# Each salt bucket (``lane``) holds a fraction of a task's rows, because several buckets may hash to one task.
LANES_PER_TASK = 8


def top_cooccurring_items(
    basket_items: DataFrame, n: int, *, tile_items: int = TILE_ITEMS
) -> DataFrame:
    """For each ``item``, return the ``n`` other items that share the most baskets with it.

    ``basket_items`` must be unique on (``basket``, ``item``) and is read several times. The result has ``item``,
    ``rank``, ``companion`` and ``shared``; ties are broken by ascending ``companion``.
    """
    oversized = (
        basket_items.groupBy("basket").count().where(F.col("count") > tile_items)
    )
    large_baskets = [
        row.basket
        for row in oversized.orderBy(F.desc("count"), "basket").take(WORD_BITS)
    ]
    if large_baskets:
        is_large = F.col("basket").isin(large_baskets)
        counts = _count_pairs_tiled(basket_items.where(~is_large), tile_items)
        counts = _add_large_basket_counts(
            counts, basket_items.where(is_large), large_baskets, n, tile_items
        )
    else:
        baskets = basket_items.groupBy("basket").agg(
            F.collect_list("item").alias("items")
        )
        counts = _aggregate_tiles(baskets.withColumn("companions", F.col("items")))
    ranked = _rank(counts.where(F.col("item") != F.col("companion")), n)
    return ranked.select("item", "rank", "companion", "shared")


def _aggregate_tiles(tiles: DataFrame) -> DataFrame:
    """Count co-occurrences over tiles, each representing the cross product of its ``items`` and ``companions``.

    Large inputs are partitioned by item, so the task that counts an item's pairs can also rank them. Pairs are shuffled
    as one array per item and tile. Arrays of hot items are split into single elements and salted with a ``lane`` column.
    """
    # Tiles are small but expensive to expand, so use an explicit partition count that Spark will not coalesce.
    repartitioned = tiles.repartition(
        get_parallelism(tiles.sparkSession), *tiles.columns
    )
    item_rows = repartitioned.select(F.explode("items").alias("item"), "companions")
    keys = ["item"]
    skew = estimate_key_skew(_explode_pairs(item_rows), ["item"])
    if skew.is_hot is not None:
        num_salts = (
            estimate_task_count(tiles.sparkSession, skew.hot_rows) * LANES_PER_TASK
        )
        singletons = F.transform("companions", lambda companion: F.array(companion))
        item_rows = item_rows.withColumn(
            "companions",
            F.explode(F.when(skew.is_hot, singletons).otherwise(F.array("companions"))),
        )
        salt = F.when(
            skew.is_hot, F.pmod(F.xxhash64("companions"), F.lit(num_salts))
        ).otherwise(0)
        keys = ["item", "lane"]
        item_rows = item_rows.withColumn("lane", salt)
    return (
        _explode_pairs(repartition_by_keys(item_rows, keys, skew.rows))
        .groupBy(*keys, "companion")
        .agg(F.count("*").alias("shared"))
    )


def _explode_pairs(item_rows: DataFrame) -> DataFrame:
    """Explode ``companions`` into one row per pair, excluding self-pairs."""
    pairs = item_rows.withColumn("companion", F.explode("companions")).drop(
        "companions"
    )
    return pairs.where(F.col("item") != F.col("companion"))


def _rank(counts: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` pairs per item. Salted input is first reduced to the top ``n`` per salt bucket."""
    if "lane" in counts.columns:
        counts = top_n(counts, ["item", "lane"], "shared", "companion", n)
    return top_n(
        counts.select("item", "companion", "shared"), ["item"], "shared", "companion", n
    )


def _count_pairs_tiled(basket_items: DataFrame, tile_items: int) -> DataFrame:
    """Count shared baskets per item pair, splitting baskets of any size into chunks of about ``tile_items`` items."""
    chunk_counts = basket_items.groupBy("basket").agg(
        F.ceil(F.count("*") / tile_items).alias("parts")
    )
    with_counts = lookup_join(
        basket_items, chunk_counts.where("parts > 1"), ["basket"], "left"
    ).fillna({"parts": 1})
    chunks = with_counts.groupBy(
        "basket", "parts", F.pmod(F.xxhash64("item"), "parts").alias("part")
    ).agg(F.collect_list("item").alias("items"))
    replicated = chunks.select(
        "basket", "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)), "items"
    )
    row_blocks = replicated.toDF("basket", "row", "column", "items")
    col_blocks = replicated.toDF("basket", "column", "row", "companions")
    return _aggregate_tiles(row_blocks.join(col_blocks, ["basket", "row", "column"]))


def _add_large_basket_counts(
    counts: DataFrame,
    basket_items: DataFrame,
    large_baskets: list,
    n: int,
    tile_items: int,
) -> DataFrame:
    """Add large-basket co-occurrences to ``counts`` for every pair that can reach the top ``n``.

    A pair that co-occurs only in large baskets can rank only if it is among the item's top pairs by large baskets
    alone. That list depends only on the item's mask, and is skipped if ``n`` of the item's pairs from ``counts``
    already have a total greater than the number of large baskets containing the item.
    """
    bit = word_mask(F.array_position(F.lit(large_baskets), F.col("basket")) - 1)
    masks = store(basket_items.groupBy("item").agg(F.bit_or(bit).alias("mask")))
    with_masks = lookup_join(counts, masks, ["item"], "left")
    with_masks = lookup_join(
        with_masks,
        masks.renamed({"item": "companion", "mask": "companion_mask"}),
        ["companion"],
        "left",
    )
    total_shared = F.col("shared") + F.coalesce(_shared_large_basket_count(), F.lit(0))
    top_tiled_pairs = materialize(
        _rank(with_masks.withColumn("shared", total_shared), n)
    )

    thresholds = top_tiled_pairs.where(F.col("rank") == n).select(
        "item", F.col("shared").alias("bar")
    )
    query_items = masks.rows.join(thresholds, "item", "left").where(
        F.bit_count("mask") >= F.coalesce("bar", F.lit(0))
    )
    top_by_mask = _top_n_by_mask(
        query_items.select("mask"), masks.rows, n + 1, tile_items
    )
    large_basket_pairs = lookup_join(query_items, top_by_mask, ["mask"]).select(
        "item", "companion", "shared"
    )

    candidates = top_tiled_pairs.drop("rank").unionByName(large_basket_pairs)
    return candidates.groupBy("item", "companion").agg(F.max("shared").alias("shared"))


def _top_n_by_mask(
    query_masks: DataFrame, item_masks: DataFrame, n: int, tile_items: int
) -> DataFrame:
    """For each query ``mask``, return the ``n`` items whose masks share the most set bits with it.

    Among items with equal masks, only the ``n`` smallest can rank. One tile of the candidates with the highest
    popcount gives a pruning threshold for each query mask. All pairs are then scored within tasks, and only those
    that meet the threshold are sorted or shuffled.
    """
    candidates = (
        top_n(item_masks, ["mask"], "mask", "item", n)
        .select("item", "mask")
        .toDF("companion", "companion_mask")
    )
    candidates, (candidate_count,) = store_with_metrics(candidates, F.count("*"))
    num_tiles = math.ceil(candidate_count / tile_items)
    tile_agg = F.collect_list(F.struct("*")).alias("companions")

    densest = candidates.rows.orderBy(
        F.bit_count("companion_mask").desc(), "companion"
    ).limit(tile_items)
    queries = query_masks.repartition(
        get_parallelism(item_masks.sparkSession), "mask"
    ).distinct()
    seed_pairs = queries.withColumn(
        "companions", densest.agg(tile_agg).scalar()
    ).select("mask", F.inline("companions"))
    seed_pairs = top_n(
        seed_pairs.withColumn("shared", _shared_large_basket_count()),
        ["mask"],
        "shared",
        "companion",
        n,
    )
    threshold = F.when(F.count("*") == n, F.min("shared")).otherwise(0).alias("bar")
    thresholds = seed_pairs.groupBy("mask").agg(
        threshold, F.max_by("companion", "rank").alias("bar_companion")
    )

    row_blocks = thresholds.groupBy(
        F.pmod(F.xxhash64("mask"), F.lit(num_tiles)).alias("row")
    )
    row_blocks = row_blocks.agg(
        F.collect_list(F.struct("mask", "bar", "bar_companion")).alias("seekers")
    )
    col_blocks = store(
        candidates.rows.groupBy(
            F.pmod(F.hash("companion"), F.lit(num_tiles)).alias("column")
        ).agg(tile_agg)
    )
    grid = row_blocks.withColumn(
        "column", F.explode(F.sequence(F.lit(0), F.lit(num_tiles - 1)))
    )
    grid = repartitioned_lookup_join(grid, col_blocks, ["column"], "row")
    pairs = grid.select("companions", F.inline("seekers")).select(
        *thresholds.columns, F.inline("companions")
    )
    min_shared = F.col("bar") + (F.col("companion") > F.col("bar_companion")).cast(
        "int"
    )
    eligible = pairs.withColumn("shared", _shared_large_basket_count()).where(
        F.col("shared") >= F.greatest(min_shared, F.lit(1))
    )
    return top_n(
        eligible.select("mask", "companion", "shared"),
        ["mask"],
        "shared",
        "companion",
        n,
    ).drop("rank")


def _shared_large_basket_count() -> Column:
    return F.bit_count(F.col("mask").bitwiseAND(F.col("companion_mask")))
