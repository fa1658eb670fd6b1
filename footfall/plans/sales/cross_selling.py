"""Association rule mining over categories for cross-sell recommendations."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.commands import command
from footfall.functions.behaviors import BUY, CART, FAVOURITE, is_behavior
from footfall.operators.itemsets import association_rules, frequent_itemsets
from footfall.plans.events import read_events, with_known
from footfall.storage.scratch import materialize


def mine_category_rules(
    events: DataFrame,
    min_users: int = 5,
    least_share: float = 0.01,
    least_confidence: float = 0.5,
) -> DataFrame:
    """Mine association rules from the categories each user added to a cart, favourited or bought.

    An itemset is frequent if at least ``min_users`` users, and at least ``least_share`` of all baskets, support it.
    """
    intent_events = with_known(
        events.where(is_behavior(CART, FAVOURITE, BUY)), "user_id", "category_id"
    )
    basket_items = materialize(
        intent_events.select("user_id", "category_id").distinct().toDF("basket", "item")
    )
    user_count = basket_items.select("basket").distinct().count()
    itemsets = frequent_itemsets(
        basket_items, max(min_users, math.ceil(Fraction(str(least_share)) * user_count))
    )
    rules = association_rules(itemsets, user_count, least_confidence).withColumnRenamed(
        "baskets", "users"
    )
    return rules.withColumn(
        "antecedent", F.array_join(F.col("antecedent").cast("array<string>"), ",")
    )


@command
def cross_sell_rules(
    spark: SparkSession,
    data_dir: str,
    *,
    least_share: float = 0.01,
    least_confidence: float = 0.5,
) -> DataFrame:
    """Mine frequent category itemsets and derive association rules for cross-selling."""
    return mine_category_rules(
        read_events(spark, data_dir),
        least_share=least_share,
        least_confidence=least_confidence,
    )
