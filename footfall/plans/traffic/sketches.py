"""Approximate metrics from compact sketches that can be stored and merged without rereading the raw rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.commands import command
from footfall.functions.bits import WORD_BITS, bloom_mask, bloom_word
from footfall.functions.clock import day_number, format_day, window_end_ms
from footfall.operators.bitmaps import merge_bitmaps
from footfall.operators.joins import lookup_join, explode_range
from footfall.operators.ordered import order_within_keys
from footfall.plans.events import read_events, read_requests, views
from footfall.settings import get_parallelism
from footfall.sinks.tables import replace_table
from footfall.storage.scratch import materialize, create_scratch_folder, store

# 2^14 registers: at most 16 KiB per sketch, for a standard error of 0.8%.
VISITOR_SKETCH_LOG2 = 14

# 2^12 retained hashes: at most 32 KiB per audience. Smaller audiences are compared exactly.
AUDIENCE_SKETCH_LOG2 = 12

# These give a Bloom filter false positive rate (new visitors flagged as returning) of about 1 in 2,000.
BLOOM_BITS_PER_USER = 32
BLOOM_HASHES = 6


def sketch_category_visitors(events: DataFrame) -> DataFrame:
    """Compute the exact view count and a HyperLogLog visitor ``sketch`` per category and day."""
    view_events = views(events, "user_id", "category_id", "ts_s")
    return view_events.groupBy("category_id", day_number("ts_s").alias("day")).agg(
        F.count("*").alias("pv"),
        F.hll_sketch_agg("user_id", VISITOR_SKETCH_LOG2).alias("sketch"),
    )


def estimate_category_visitors(sketches: DataFrame) -> DataFrame:
    """Estimate each category's unique visitors per day and over ``all`` days from the daily sketches."""
    daily = sketches.select(
        "category_id", format_day("day").alias("period_utc"), "pv", "sketch"
    )
    overall = sketches.groupBy("category_id").agg(
        F.lit("all"), F.sum("pv"), F.hll_union_agg("sketch")
    )
    # An unmerged sketch's estimate depends on row order. A self-union makes it depend only on the set of users.
    estimate = F.hll_sketch_estimate(F.hll_union("sketch", "sketch"))
    return daily.union(overall).withColumn("uv_estimate", estimate).drop("sketch")


def estimate_heavy_urls(requests: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find heavy hitters: every URL above ``min_share`` of an hour's requests, and none below half that share.

    A frequent-items sketch with 20 / ``min_share`` counters per hour has an error below a quarter of ``min_share``,
    so the threshold is set to three quarters of it.
    """
    top_urls = F.call_function(
        "approx_top_k",
        F.col("url"),
        F.lit(round(2 / min_share)),
        F.lit(round(20 / min_share)),
    )
    hourly = requests.groupBy(window_end_ms("ts_s")).agg(
        F.count("*").alias("requests"), top_urls.alias("top")
    )
    return (
        hourly.select(
            "window_end_ms", "requests", F.inline("top").alias("url", "count_estimate")
        )
        .where(F.col("count_estimate") > 0.75 * min_share * F.col("requests"))
        .select("window_end_ms", "url", "requests", "count_estimate")
    )


def build_daily_bloom_filters(visits: DataFrame) -> DataFrame:
    """Build a blocked Bloom filter of users per day, one row per word. Each is sized for the union of all days."""
    user_count = visits.agg(F.approx_count_distinct("user_id")).first()[0]
    word_count = user_count * BLOOM_BITS_PER_USER // WORD_BITS + 1
    words = visits.select(
        "day",
        F.lit(word_count).cast("bigint").alias("word_count"),
        bloom_word("user_id", word_count).alias("word"),
        bloom_mask("user_id", BLOOM_HASHES).alias("bits"),
    )
    return merge_bitmaps(words, ["day", "word_count"])


def flag_returning_users(visits: DataFrame, bloom_filters: DataFrame) -> DataFrame:
    """Flag each (``day``, ``user_id``) that matches earlier days' Bloom filters. There are no false negatives."""
    word_count = bloom_filters.agg(F.max("word_count")).first()[0] or 1
    prior_days = (
        Window.partitionBy("word")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_filters = bloom_filters.select(
        "day", "word", F.bit_or("bits").over(prior_days).alias("earlier")
    )
    mask = bloom_mask("user_id", BLOOM_HASHES)
    is_returning = F.col("earlier").bitwiseAND(mask).eqNullSafe(mask)
    return (
        visits.withColumn("word", bloom_word("user_id", word_count))
        .join(prior_filters, ["day", "word"], "left")
        .select(
            format_day("day").alias("day_utc"),
            "user_id",
            is_returning.alias("is_returning"),
        )
    )


def estimate_audience_overlap(
    events: DataFrame, block_categories: int = 128
) -> DataFrame:
    """Estimate the Jaccard similarity (``overlap``) between the viewers of each pair of categories.

    Users are aggregated into one Theta sketch per category, so only the output is quadratic in the number of
    categories, and users who view many categories cause no fan-out. Sketches are joined in blocks, and each
    block pair is expanded into category pairs within a task.
    """
    sketch = F.theta_sketch_agg("user_id", AUDIENCE_SKETCH_LOG2).alias("sketch")
    audiences = materialize(
        views(events, "user_id", "category_id").groupBy("category_id").agg(sketch)
    )
    numbered = (
        order_within_keys(audiences, [], ["category_id"])
        .with_running_sum("number", F.lit(1))
        .rows
    )
    members = F.collect_list(
        F.struct(
            "category_id", "sketch", F.theta_sketch_estimate("sketch").alias("users")
        )
    )
    block_id = F.ceil(F.col("number") / block_categories).alias("block")
    blocks = store(numbered.groupBy(block_id).agg(members.alias("members")))
    pairs = explode_range(blocks.rows.select(F.col("block").alias("b")), "a", "b")
    pairs = pairs.repartition(get_parallelism(events.sparkSession), "a", "b")
    for side in "ab":
        pairs = lookup_join(
            pairs, blocks.renamed({"block": side, "members": f"members_{side}"}), [side]
        )
    for side in "ab":
        member = F.inline(f"members_{side}").alias(
            f"category_{side}", f"sketch_{side}", f"users_{side}"
        )
        pairs = pairs.select("*", member).drop(f"members_{side}")
    pairs = pairs.where(F.col("category_a") < F.col("category_b"))
    intersection_size = F.least(
        F.theta_sketch_estimate(F.theta_intersection("sketch_a", "sketch_b")),
        "users_a",
        "users_b",
    )
    jaccard = F.expr("shared / (users_a + users_b - shared)").alias("overlap")
    return pairs.withColumn("shared", intersection_size).select(
        "category_a", "category_b", jaccard
    )


@command
def category_visitors_approx(
    spark: SparkSession, data_dir: str, *, sketch_path: str | None = None
) -> DataFrame:
    """Store a visitor sketch per category and day, and estimate daily and overall visitors from them."""
    sketches = sketch_category_visitors(read_events(spark, data_dir))
    return estimate_category_visitors(
        replace_table(sketches, sketch_path or create_scratch_folder(spark, "sketches"))
    )


@command
def heavy_urls_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the URLs with over 1% of each hour's requests, using bounded memory regardless of URL cardinality."""
    return estimate_heavy_urls(read_requests(spark, data_dir))


@command
def returning_visitors_approx(
    spark: SparkSession, data_dir: str, *, filter_path: str | None = None
) -> DataFrame:
    """Flag each day's visitors as new or returning, using the stored Bloom filters of earlier days."""
    view_events = views(read_events(spark, data_dir), "user_id", "ts_s")
    visits = materialize(
        view_events.select(day_number("ts_s").alias("day"), "user_id").distinct()
    )
    bloom_filters = replace_table(
        build_daily_bloom_filters(visits),
        filter_path or create_scratch_folder(spark, "filters"),
    )
    return flag_returning_users(visits, bloom_filters)


@command
def audience_overlap_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the audience overlap for each pair of categories."""
    return estimate_audience_overlap(read_events(spark, data_dir))
