"""Item recommendations based on learned category preferences.

The model assumes that a user picks a category by preference, and then an item by its popularity within that
category. Preferences are smoothed towards a site-wide prior, whose influence shrinks as the user's history grows.

Within a category, and across all categories a user has never interacted with, scores are proportional to popularity.
The exact top items can therefore be read from a few ranked lists, without scoring users against the whole catalogue.
Each preference row also stores a one-word bitmask of the items the user has seen in the head of its list. The rest
of the list and the user's full history are only needed when the user has seen nearly all of the head.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.commands import command
from footfall.functions.bits import WORD_BITS, word_mask
from footfall.models.evaluation import DEFAULT_CUTOFF_S, report_metrics
from footfall.operators.joins import lookup_join, explode_range
from footfall.operators.ordered import order_within_keys
from footfall.operators.ranking import top_n
from footfall.plans.events import read_events, with_known
from footfall.sinks.tables import replace_table
from footfall.storage.scratch import (
    StoredTable,
    materialize,
    create_scratch_folder,
    store,
    store_with_metrics,
)

# The site-wide prior has the same weight as this many items of a user's own history.
PRIOR_ITEMS = 100

# Each category has a ranked list, keyed by ``shelf``. Two extra lists hold all items and uncategorised items.
ALL_ITEMS, UNCATEGORISED = "all", "none"

# The head of a ranked list is its most popular items, one per bit of the seen-items bitmask.
HEAD_ITEMS = WORD_BITS


def fit_preferences(history: DataFrame, model_path: str) -> None:
    """Save the model tables: user-item pairs (``seen``), item rankings (``shelves``) and preferences (``tastes``)."""
    seen = replace_table(
        history.select("user_id", "item_id").distinct(), f"{model_path}/seen"
    )
    category_counts = (
        with_known(history, "category_id").groupBy("item_id", "category_id").count()
    )
    item_categories = store(
        top_n(category_counts, ["item_id"], "count", "category_id", 1).select(
            "item_id", "category_id"
        )
    )

    popularity = seen.groupBy("item_id").agg(
        (F.count("*") / max(seen.count(), 1)).alias("popularity")
    )
    popularity = _assign_categories(popularity, item_categories).select(
        "shelf", "item_id", "popularity"
    )
    with_sort_key = materialize(popularity.withColumn("rarity", -F.col("popularity")))
    rankings = order_within_keys(
        with_sort_key, ["shelf"], ["rarity", "item_id"]
    ).with_running_sum("position", F.lit(1))
    rankings = replace_table(rankings.rows.drop("rarity"), f"{model_path}/shelves")

    category_stats = rankings.groupBy("shelf").agg(
        F.count("*").alias("items"), F.sum("popularity").alias("site_share")
    )
    bits = _head_items(rankings).select(
        "shelf", "item_id", _head_item_mask().alias("bit")
    )
    seen_bits = lookup_join(
        _assign_categories(seen, item_categories), bits, ["shelf", "item_id"], "left"
    ).fillna({"bit": 0})
    prefs = seen_bits.groupBy("user_id", "shelf").agg(
        F.count("*").alias("seen"), F.bit_or("bit").alias("seen_in_front")
    )
    prefs = lookup_join(prefs, category_stats, ["shelf"])
    prefs = lookup_join(
        prefs,
        seen.groupBy("user_id").agg(F.count("*").alias("history")),
        ["user_id"],
        sized_like=seen,
    )
    user_term = F.when(F.col("shelf") == ALL_ITEMS, 0).otherwise(
        F.col("seen") / F.col("site_share")
    )
    affinity = (PRIOR_ITEMS + user_term) / (PRIOR_ITEMS + F.col("history"))
    replace_table(
        prefs.withColumn("affinity", affinity).drop("site_share", "history"),
        f"{model_path}/tastes",
    )


def recommend_popular(spark: SparkSession, model_path: str, n: int) -> DataFrame:
    """Return each user's ``n`` most popular unseen items, scored without category preferences."""
    return _top_n_per_user(
        _score_category_candidates(spark, model_path, n, F.col("shelf") == ALL_ITEMS), n
    )


def recommend_personal(popular: DataFrame, model_path: str, n: int) -> DataFrame:
    """Return each user's top ``n`` unseen items, drawn from ``popular`` and the categories in their history."""
    thresholds = popular.where(F.col("rank") == n).select(
        "user_id", F.col("score").alias("bar")
    )
    scores = _score_category_candidates(
        popular.sparkSession, model_path, n, F.col("shelf") != ALL_ITEMS, thresholds
    )
    return _top_n_per_user(
        scores.union(popular.drop("rank"))
        .groupBy("user_id", "item_id")
        .agg(F.max("score").alias("score")),
        n,
    )


def recommend_by_taste(
    events: DataFrame, model_path: str, cut_s: int, n: int = 10
) -> DataFrame:
    """Train on events before the cutoff, recommend items, and report the hit rate against a popularity baseline."""
    spark = events.sparkSession
    valid_events = with_known(events, "user_id", "item_id", "ts_s")
    fit_preferences(valid_events.where(F.col("ts_s") < cut_s), model_path)
    popular = materialize(recommend_popular(spark, model_path, n))
    personal = materialize(recommend_personal(popular, model_path, n))

    user_count = (
        spark.read.parquet(f"{model_path}/tastes")
        .where(F.col("shelf") == ALL_ITEMS)
        .count()
    )
    recs = personal.withColumn("personal", F.lit(True)).union(
        popular.withColumn("personal", F.lit(False))
    )
    test_df = (
        valid_events.where(F.col("ts_s") >= cut_s)
        .select("user_id", "item_id")
        .distinct()
    )
    hits = dict(
        recs.join(test_df, test_df.columns)
        .groupBy("personal")
        .agg(F.count_distinct("user_id"))
        .collect()
    )
    hit_rate, baseline = (
        hits.get(is_personal, 0) / user_count if user_count else None
        for is_personal in (True, False)
    )
    report_metrics(spark, model_path, hit_rate=hit_rate, baseline_hit_rate=baseline)
    return personal


def _score_category_candidates(
    spark: SparkSession,
    model_path: str,
    n: int,
    category_filter: Column,
    thresholds: DataFrame | None = None,
) -> DataFrame:
    """Score the top ``n`` or more unseen items per user and ranked list, keeping those that meet the user's threshold."""
    prefs = spark.read.parquet(f"{model_path}/tastes").where(category_filter)
    prefs = (
        prefs.withColumn("bar", F.lit(0.0))
        if thresholds is None
        else lookup_join(prefs, thresholds, ["user_id"], "left")
    )
    prefs = prefs.withColumn(
        "depth", F.least(F.bit_count("seen_in_front") + n, "items")
    )
    rankings = StoredTable.open(spark, f"{model_path}/shelves")
    scores = _score_head_items(prefs.where(F.col("depth") <= HEAD_ITEMS), rankings.rows)
    deep_prefs, (deep_count,) = store_with_metrics(
        prefs.where(F.col("depth") > HEAD_ITEMS), F.count("*")
    )
    if not deep_count:
        return scores
    return scores.union(
        _score_deep_candidates(
            deep_prefs.rows, rankings, spark.read.parquet(f"{model_path}/seen"), n
        )
    )


def _score_head_items(prefs: DataFrame, rankings: DataFrame) -> DataFrame:
    """Score unseen items up to rank ``depth``. Each list's head is joined as one array to avoid shuffling candidates."""
    head = F.sort_array(
        F.collect_list(F.struct("position", "item_id", "popularity"))
    ).alias("front")
    with_head = lookup_join(
        prefs, _head_items(rankings).groupBy("shelf").agg(head), ["shelf"]
    )
    eligible = with_head.where(_meets_threshold(F.col("front")[0]["popularity"]))
    candidates = eligible.select(
        *prefs.columns, F.inline(F.slice("front", 1, F.col("depth").cast("int")))
    )
    return _score_candidates(
        candidates.where(F.col("seen_in_front").bitwiseAND(_head_item_mask()) == 0)
    )


def _score_deep_candidates(
    prefs: DataFrame, rankings: StoredTable, seen: DataFrame, n: int
) -> DataFrame:
    """Score each list to a depth of the user's seen count for it plus ``n``, then anti-join the seen items."""
    positions = explode_range(
        prefs.withColumn("depth", F.least(F.col("seen") + n, "items")),
        "position",
        "depth",
    )
    histories = lookup_join(
        seen, prefs.select("user_id").distinct(), ["user_id"], "left_semi"
    )
    return _score_candidates(
        lookup_join(positions, rankings, ["shelf", "position"])
    ).join(histories, seen.columns, "left_anti")


def _score_candidates(candidates: DataFrame) -> DataFrame:
    score = (F.col("affinity") * F.col("popularity")).alias("score")
    return candidates.where(_meets_threshold(F.col("popularity"))).select(
        "user_id", "item_id", score
    )


def _meets_threshold(popularity: Column) -> Column:
    return F.col("bar").isNull() | (F.col("affinity") * popularity >= F.col("bar"))


def _top_n_per_user(scores: DataFrame, n: int) -> DataFrame:
    return top_n(scores, ["user_id"], "score", "item_id", n).select(
        "user_id", "rank", "item_id", "score"
    )


def _assign_categories(df: DataFrame, item_categories: StoredTable) -> DataFrame:
    """Emit each row twice: once with ``shelf`` set to ``ALL_ITEMS`` and once with it set to the item's category."""
    ranking_keys = F.array(
        F.lit(ALL_ITEMS),
        F.coalesce(F.col("category_id").cast("string"), F.lit(UNCATEGORISED)),
    )
    return lookup_join(df, item_categories, ["item_id"], "left").withColumn(
        "shelf", F.explode(ranking_keys)
    )


def _head_items(rankings: DataFrame) -> DataFrame:
    return rankings.where(F.col("position") <= HEAD_ITEMS)


def _head_item_mask() -> Column:
    return word_mask(F.col("position") - 1)


@command
def learned_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    model_path: str | None = None,
    cut_s: int = DEFAULT_CUTOFF_S,
) -> DataFrame:
    """Learn category preferences from browsing history and recommend ten unseen items to each user."""
    return recommend_by_taste(
        read_events(spark, data_dir),
        model_path or create_scratch_folder(spark, "model"),
        cut_s,
    )
