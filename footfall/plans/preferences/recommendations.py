"""Item-to-item recommendations. A user's interest basket holds the items they have carted, favourited or bought."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.commands import command
from footfall.functions.behaviors import BUY, CART, FAVOURITE, is_behavior
from footfall.operators.cooccurrence import top_cooccurring_items
from footfall.operators.joins import lookup_join, explode_values
from footfall.operators.ranking import top_n
from footfall.operators.skew import estimate_key_skew
from footfall.plans.events import read_events, with_known
from footfall.settings import get_parallelism, estimate_task_count
from footfall.storage.scratch import materialize, store

DEFAULT_NEIGHBOURS = 10


def find_similar_items(events: DataFrame, n: int = DEFAULT_NEIGHBOURS) -> DataFrame:
    """Return each item's top ``n`` neighbours by co-occurrence count, with each pair's cosine ``similarity``."""
    baskets = _build_interest_baskets(events)
    item_user_counts = store(
        baskets.groupBy("item").agg(F.count("*").cast("double").alias("item_users"))
    )
    neighbour_user_counts = item_user_counts.renamed(
        {"item": "companion", "item_users": "companion_users"}
    )
    neighbours = materialize(top_cooccurring_items(baskets, n))
    item_pairs = lookup_join(
        lookup_join(neighbours, item_user_counts, ["item"]),
        neighbour_user_counts,
        ["companion"],
        sized_like=neighbours,
    )
    return item_pairs.select(
        F.col("item").alias("item_id"),
        "rank",
        F.col("companion").alias("related_item_id"),
        F.col("shared").alias("shared_users"),
        (
            F.col("shared") / F.sqrt(F.col("item_users") * F.col("companion_users"))
        ).alias("similarity"),
    )


def recommend_similar_items(
    events: DataFrame, n: int = 5, num_neighbours: int = DEFAULT_NEIGHBOURS
) -> DataFrame:
    """Return each user's top ``n`` unseen items, scored by co-occurrence with the items in their interest basket.

    Candidates and seen items are partitioned by user, so scoring, filtering and ranking need no further shuffle.
    Users too large for one task (hot keys) are handled separately: their rows are pre-aggregated and split by item.
    """
    spark = events.sparkSession
    baskets = _build_interest_baskets(events)
    neighbour_scores = F.map_from_entries(
        F.collect_list(F.struct("companion", "shared"))
    ).alias("offers")
    candidates = lookup_join(
        baskets,
        top_cooccurring_items(baskets, num_neighbours)
        .groupBy("item")
        .agg(neighbour_scores),
        ["item"],
    )
    seen_items = with_known(events, "user_id", "item_id").select(
        "user_id", F.col("item_id").alias("seen_item")
    )
    scoring_input = candidates.select(
        F.col("basket").alias("user_id"), "offers"
    ).unionByName(seen_items, allowMissingColumns=True)

    # Estimate skew as if every basket item had a full neighbour list, to avoid a second lookup join.
    max_candidate_rows = explode_values(baskets, "place", range(num_neighbours)).select(
        "basket"
    )
    skew = estimate_key_skew(
        seen_items.select("user_id").union(max_candidate_rows), ["user_id"]
    )
    num_partitions = max(
        get_parallelism(spark), estimate_task_count(spark, skew.rows - skew.hot_rows)
    )
    if skew.is_hot is None:
        return _rank_unseen_items(
            scoring_input.repartition(num_partitions, "user_id"), n
        )
    regular_rows = scoring_input.where(~skew.is_hot)
    hot_key_rows = scoring_input.where(skew.is_hot)
    return _rank_unseen_items(
        regular_rows.repartition(num_partitions, "user_id"), n
    ).union(_rank_unseen_items(hot_key_rows, n))


def _rank_unseen_items(scoring_input: DataFrame, n: int) -> DataFrame:
    """Rank each user's candidates by their summed ``offers`` scores, excluding any that appear as a ``seen_item``."""
    unseen_items = (
        scoring_input.select(
            "user_id",
            "seen_item",
            F.explode_outer("offers").alias("companion", "shared"),
        )
        .withColumn("item_id", F.coalesce("companion", "seen_item"))
        .groupBy("user_id", "item_id")
        .agg(F.sum("shared").alias("score"), F.count("seen_item").alias("times_seen"))
        .where("times_seen = 0")
    )
    return top_n(unseen_items, ["user_id"], "score", "item_id", n).select(
        "user_id", "rank", "item_id", "score"
    )


def _build_interest_baskets(events: DataFrame) -> DataFrame:
    interest_events = with_known(
        events.where(is_behavior(CART, FAVOURITE, BUY)), "user_id", "item_id"
    )
    return materialize(
        interest_events.select(
            F.col("user_id").alias("basket"), F.col("item_id").alias("item")
        ).distinct()
    )


@command
def related_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten items that most often co-occur with each item in users' interest baskets."""
    return find_similar_items(read_events(spark, data_dir))


@command
def item_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five unseen items to each user using item-based collaborative filtering."""
    return recommend_similar_items(read_events(spark, data_dir))
