"""Traffic breakdowns by catalogue category and visitor city."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.commands import command
from footfall.functions.clock import day_number, format_day, hour_of_day
from footfall.functions.text import normalize_name
from footfall.operators.graphs import find_ancestors
from footfall.operators.joins import fits_broadcast, lookup_join, explode_values
from footfall.operators.skew import hot_key_predicate, repartition_by_keys
from footfall.plans.events import read_events, views, with_known
from footfall.sources.tables import read_table
from footfall.storage.scratch import StoredTable, store_with_metrics

UNKNOWN_CITY = "(unknown)"


def build_hour_grid(events: DataFrame, categories: DataFrame) -> DataFrame:
    """Return the ``view_count`` for every category and hour of day, filling missing combinations with 0."""
    view_events = views(events, "category_id", "ts_s").withColumn(
        "hour_of_day", hour_of_day("ts_s")
    )
    counts = view_events.groupBy("category_id", "hour_of_day").agg(
        F.count("*").alias("view_count")
    )
    grid = explode_values(
        categories.select("category_id", "category_name"), "hour_of_day", range(24)
    )
    return grid.join(counts, ["category_id", "hour_of_day"], "left").fillna(
        {"view_count": 0}
    )


def roll_up_categories(events: DataFrame, categories: DataFrame) -> DataFrame:
    """Return each category's direct views, and the size, total views and distinct visitors of its subtree."""
    ancestors = find_ancestors(
        categories.select("category_id", "parent_id").toDF("node", "parent")
    )
    visits = views(events, "category_id").select(
        F.col("category_id").alias("node"), "user_id"
    )
    counts = lookup_join(visits.groupBy("node").count(), ancestors, ["node"]).groupBy(
        "ancestor"
    )
    own_views = F.sum(F.when(F.col("node") == F.col("ancestor"), F.col("count"))).alias(
        "own_views"
    )
    totals, (max_pairs,) = store_with_metrics(
        counts.agg(own_views, F.sum("count").alias("total_views")), F.sum("total_views")
    )
    visitors = _count_subtree_visitors(
        with_known(visits, "user_id"), ancestors, max_pairs or 0
    )
    traffic = totals.rows.join(visitors, "ancestor", "left")
    subtree_sizes = ancestors.rows.groupBy("ancestor").agg(
        F.count("*").alias("subtree_size")
    )
    return (
        subtree_sizes.join(traffic, "ancestor", "left")
        .fillna(0)
        .withColumnRenamed("ancestor", "category_id")
    )


def count_city_traffic(events: DataFrame, member_cities: DataFrame) -> DataFrame:
    """Count daily views and visitors per city. A user with several cities is counted in full in each."""
    cities = with_known(
        member_cities.select("user_id", normalize_name("city").alias("city")),
        "user_id",
        "city",
    )
    visits = (
        views(events, "user_id", "ts_s")
        .groupBy("user_id", day_number("ts_s").alias("day"))
        .count()
    )
    return (
        visits.join(cities.distinct(), "user_id", "left")
        .fillna({"city": UNKNOWN_CITY})
        .groupBy("day", "city")
        .agg(F.sum("count").alias("pv"), F.count("*").alias("uv"))
        .select(format_day("day").alias("day_utc"), "city", "pv", "uv")
    )


def _count_subtree_visitors(
    visits: DataFrame, ancestors: StoredTable, max_pairs: int
) -> DataFrame:
    """Count distinct users in the subtree of each ``ancestor``, given at most ``max_pairs`` (visit, ancestor) pairs.

    Visits are repartitioned by user before the ancestor join, so each task deduplicates its users locally and
    shuffles only counts. To limit skew, visits with a hot user key are first deduplicated by user and category.
    """
    is_hot_key = hot_key_predicate(visits, ["user_id"])
    if is_hot_key is not None:
        visits = visits.where(~is_hot_key).union(visits.where(is_hot_key).distinct())
    distinct_visits = repartition_by_keys(visits, ["user_id"], max_pairs).distinct()
    ancestor_users = lookup_join(
        distinct_visits, ancestors, ["node"], sized_like=visits
    ).select("ancestor", "user_id")
    if not fits_broadcast(ancestors):
        # The shuffle join repartitioned the visits by category, so repartition again before deduplicating.
        ancestor_users = repartition_by_keys(
            ancestor_users, ancestor_users.columns, max_pairs
        )
    return (
        ancestor_users.distinct()
        .groupBy("ancestor")
        .agg(F.count("*").alias("visitors"))
    )


@command
def category_hour_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a zero-filled grid of view counts by category and hour of day for a heat map."""
    return build_hour_grid(
        read_events(spark, data_dir), read_table(spark, data_dir, "categories")
    )


@command
def category_tree_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll views and visitors up the category tree, to any depth."""
    return roll_up_categories(
        read_events(spark, data_dir), read_table(spark, data_dir, "categories")
    )


@command
def city_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down daily views and visitors by delivery city."""
    return count_city_traffic(
        read_events(spark, data_dir), read_table(spark, data_dir, "member_cities")
    )
