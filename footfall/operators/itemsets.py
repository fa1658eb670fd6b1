"""Frequent itemset and association rule mining (Agrawal and Srikant, VLDB 1994)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.joins import lookup_join
from footfall.storage.scratch import materialize, store, store_with_metrics


def frequent_itemsets(basket_items: DataFrame, min_support_count: int) -> DataFrame:
    """Return all itemsets that occur in at least ``min_support_count`` baskets.

    ``basket_items`` must be unique on (``basket``, ``item``). The result has the itemset, sorted ascending, in
    ``items`` and its support count in ``baskets``.

    Baskets are filtered to their frequent items, and identical ones are merged. Each iteration extends a basket's
    frequent itemsets by one item, using only items that also formed a frequent itemset with the same prefix, so the
    cost of a basket is bounded by the candidates it contains.
    """
    frequent_items = (
        basket_items.groupBy("item")
        .agg(F.count("*").alias("baskets"))
        .where(F.col("baskets") >= min_support_count)
    )
    frequent_items = store(frequent_items)
    baskets = lookup_join(basket_items, frequent_items, ["item"], "left_semi").groupBy(
        "basket"
    )
    baskets = baskets.agg(F.sort_array(F.collect_list("item")).alias("endings"))
    branches = baskets.select(
        F.slice("endings", 1, 0).alias("stem"), "endings", F.lit(1).alias("weight")
    )
    levels = [frequent_items.rows.select(F.array("item").alias("items"), "baskets")]
    while True:
        merged = (
            branches.where(F.size("endings") > 1)
            .groupBy("stem", "endings")
            .agg(F.sum("weight").alias("weight"))
        )
        candidates = _generate_candidates(
            materialize(merged.withColumn("branch", F.monotonically_increasing_id()))
        )
        support_counts = candidates.groupBy("items").agg(
            F.sum("weight").alias("baskets")
        )
        level, (itemset_count,) = store_with_metrics(
            support_counts.where(F.col("baskets") >= min_support_count), F.count("*")
        )
        if not itemset_count:
            return reduce(DataFrame.union, levels)
        levels.append(level.rows)
        frequent_by_prefix = lookup_join(
            candidates, level, ["items"], "left_semi"
        ).groupBy("branch", "stem", "weight")
        branches = frequent_by_prefix.agg(
            F.sort_array(F.collect_list("last")).alias("endings")
        )


def association_rules(
    itemsets: DataFrame, basket_count: int, min_confidence: float
) -> DataFrame:
    """Derive single-consequent association rules, with confidence and lift, from ``frequent_itemsets`` output."""
    stored = store(itemsets)
    rules = stored.rows.where(F.size("items") > 1).withColumn(
        "consequent", F.explode("items")
    )
    rules = rules.select(
        F.array_remove("items", F.col("consequent")).alias("antecedent"),
        "consequent",
        "baskets",
    )
    rules = lookup_join(
        rules,
        stored.renamed({"items": "antecedent", "baskets": "with_antecedent"}),
        ["antecedent"],
    )
    rules = rules.withColumns(
        {
            "items": F.array("consequent"),
            "confidence": F.expr("baskets / with_antecedent"),
        }
    )
    rules = lookup_join(
        rules.where(F.col("confidence") >= min_confidence),
        stored.renamed({"baskets": "alone"}),
        ["items"],
    )
    lift = (F.col("confidence") / (F.col("alone") / max(basket_count, 1))).alias("lift")
    return rules.select("antecedent", "consequent", "baskets", "confidence", lift)


def _generate_candidates(branches: DataFrame) -> DataFrame:
    """Generate candidate itemsets by extending each prefix (``stem``) with every pair of items in ``endings``."""
    first_items = branches.select("*", F.posexplode("endings").alias("place", "first"))
    remaining_items = F.slice("endings", F.col("place") + 2, F.size("endings"))
    prefix = F.array_append("stem", F.col("first")).alias("stem")
    pairs = first_items.select(
        "branch", "weight", prefix, F.explode(remaining_items).alias("last")
    )
    return pairs.withColumn("items", F.array_append("stem", F.col("last")))
