"""Aggregate user feedback: favourites, likes, ratings and tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.commands import command
from footfall.functions.behaviors import FAVOURITE, is_behavior
from footfall.functions.text import normalize_name
from footfall.operators.ranking import top_n
from footfall.plans.events import (
    VALID_RATINGS,
    is_valid_rating,
    read_events,
    with_known,
)
from footfall.sources.tables import read_table


def count_preferences(events: DataFrame, feedback: DataFrame) -> DataFrame:
    """Count favourites, likes, ratings and tag events per user and category, and compute the mean rating."""
    favourites = events.where(is_behavior(FAVOURITE)).select(
        "user_id", "category_id", "behavior"
    )
    valid_feedback = feedback.where(
        F.col("kind").isin("like", "tag") | is_valid_rating()
    )
    signals = favourites.unionByName(valid_feedback, allowMissingColumns=True)
    return (
        with_known(signals, "user_id", "category_id")
        .groupBy("user_id", "category_id")
        .agg(
            F.count("behavior").alias("favs"),
            F.count_if(F.col("kind") == "like").alias("likes"),
            F.count_if(is_valid_rating()).alias("ratings"),
            F.count_if(F.col("kind") == "tag").alias("taggings"),
            F.avg(F.when(is_valid_rating(), F.col("rating"))).alias("mean_rating"),
        )
    )


def summarize_ratings(feedback: DataFrame) -> DataFrame:
    """Compute the rating count, mean and median per item, using only each user's latest valid rating."""
    valid_ratings = with_known(
        feedback.where(is_valid_rating()), "user_id", "item_id", "ts_s"
    )
    latest_ratings = valid_ratings.groupBy("item_id", "user_id").agg(
        F.max(F.struct("ts_s", "seq", "rating")).alias("vote")
    )
    rater_count = F.count("*")

    # Derive the median from one cumulative count per rating value to avoid collecting an item's ratings.
    cumulative_counts = [
        F.count_if(F.col("vote.rating") <= rating) for rating in VALID_RATINGS
    ]
    lower_median_offset = sum(
        (count * 2 < rater_count).cast("int") for count in cumulative_counts
    )
    upper_median_offset = sum(
        (count * 2 <= rater_count).cast("int") for count in cumulative_counts
    )
    return latest_ratings.groupBy("item_id").agg(
        rater_count.alias("raters"),
        F.avg("vote.rating").alias("mean_rating"),
        (VALID_RATINGS[0] + (lower_median_offset + upper_median_offset) / 2).alias(
            "median_rating"
        ),
        F.max("vote.ts_s").alias("last_rated_s"),
    )


def rank_tags(feedback: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` tags per category by distinct users, ignoring case and surrounding whitespace."""
    tag_events = with_known(
        feedback.where(F.col("kind") == "tag"), "user_id", "category_id"
    )
    tags = tag_events.withColumn("tag", F.explode("tags")).withColumn(
        "tag", normalize_name("tag")
    )
    tag_counts = (
        with_known(tags, "tag")
        .groupBy("category_id", "tag")
        .agg(F.count_distinct("user_id").alias("taggers"))
    )
    return top_n(tag_counts, ["category_id"], "taggers", "tag", n).select(
        "category_id", "rank", "tag", "taggers"
    )


@command
def preference_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's favourites, likes, ratings and tag events per category."""
    return count_preferences(
        read_events(spark, data_dir), read_table(spark, data_dir, "item_feedback")
    )


@command
def item_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each item's ratings, using the latest rating per user."""
    return summarize_ratings(read_table(spark, data_dir, "item_feedback"))


@command
def top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top five item tags in each category by distinct user count."""
    return rank_tags(read_table(spark, data_dir, "item_feedback"))
