"""Daily sales by category, and RFM (recency, frequency, monetary) scores for paying users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.commands import command
from footfall.functions.clock import day_number, format_day, floor_div
from footfall.operators.joins import lookup_join
from footfall.operators.ordered import order_within_keys
from footfall.plans.events import earliest_creation, read_events, with_known
from footfall.sinks.tables import replace_table
from footfall.sources.tables import read_table
from footfall.storage.scratch import (
    materialize,
    create_scratch_folder,
    store_with_metrics,
)

UNKNOWN_CATEGORY = "(unknown)"
RFM_GRADES = 5


def aggregate_daily_sales(order_events: DataFrame, events: DataFrame) -> DataFrame:
    """Aggregate orders, sales, buyers and revenue by order date and the item's most frequent category.

    An order counts as sold if it was paid and never cancelled. Its revenue is the amount on its creation event.
    """
    event_type = F.col("event_type")
    is_sold = (
        F.bool_or(event_type == "pay") & ~F.bool_or(event_type == "cancel")
    ).alias("sold")
    orders = order_events.groupBy("order_id").agg(
        earliest_creation("user_id", "item_id", "amount_cents").alias("created"),
        is_sold,
    )
    placed_orders = with_known(orders, "created").select("created.*", "sold")
    category_counts = (
        with_known(events, "item_id", "category_id")
        .groupBy("item_id", "category_id")
        .count()
    )
    top_category = (
        F.min_by("category_id", F.struct(-F.col("count"), "category_id"))
        .cast("string")
        .alias("category")
    )
    enriched = lookup_join(
        placed_orders,
        category_counts.groupBy("item_id").agg(top_category),
        ["item_id"],
        "left",
        sized_like=order_events,
    )
    return (
        enriched.fillna({"category": UNKNOWN_CATEGORY})
        .groupBy(format_day(day_number("ts_s")).alias("day_utc"), "category")
        .agg(
            F.count("*").alias("placed_orders"),
            F.count_if("sold").alias("sold_orders"),
            F.count_distinct(F.when(F.col("sold"), F.col("user_id"))).alias("buyers"),
            F.coalesce(
                F.sum(F.when(F.col("sold"), F.col("amount_cents"))), F.lit(0)
            ).alias("revenue_cents"),
        )
    )


def compute_rfm_scores(
    order_events: DataFrame, num_buckets: int = RFM_GRADES
) -> DataFrame:
    """Score each paying user's recency, frequency and spend from 1 to ``num_buckets`` by exact percentile rank.

    The rank is the fraction of users with a strictly worse value, so ties get the same score.
    """
    payments = with_known(
        order_events.where(F.col("event_type") == "pay"), "user_id", "ts_s"
    )
    totals = (
        payments.select("seq", "order_id", "user_id", "amount_cents", "ts_s")
        .distinct()
        .groupBy("user_id")
        .agg(
            F.max("ts_s").alias("last_paid_s"),
            F.count_distinct("order_id").alias("paid_orders"),
            F.coalesce(F.sum("amount_cents"), F.lit(0)).alias("paid_cents"),
        )
    )
    users, (user_count, as_of_s) = store_with_metrics(
        totals, F.count("*"), F.max("last_paid_s")
    )
    measures = {
        "recency_score": "last_paid_s",
        "frequency_score": "paid_orders",
        "monetary_score": "paid_cents",
    }
    # Count users per value first, so only the distinct values need sorting.
    value_counts = (
        users.rows.unpivot([], list(measures.values()), "measure", "value")
        .groupBy("measure", "value")
        .count()
    )
    ranked = (
        order_within_keys(materialize(value_counts), ["measure"], ["value"])
        .with_running_sum("up_to", "count")
        .rows
    )
    bucket = 1 + floor_div(
        num_buckets * (F.col("up_to") - F.col("count")), max(user_count, 1)
    ).cast("int")
    value_buckets = materialize(
        ranked.select("measure", "value", bucket.alias("grade"))
    )
    scored = users.rows
    for score_col, measure_col in measures.items():
        score_lookup = (
            value_buckets.where(F.col("measure") == measure_col)
            .drop("measure")
            .toDF(measure_col, score_col)
        )
        scored = lookup_join(scored, score_lookup, [measure_col], sized_like=users.rows)
    recency_s = (F.lit(as_of_s) - F.col("last_paid_s")).alias("recency_s")
    return scored.select("user_id", recency_s, "paid_orders", "paid_cents", *measures)


@command
def daily_sales(
    spark: SparkSession, data_dir: str, *, table_path: str | None = None
) -> DataFrame:
    """Overwrite the table of orders, sales, buyers and revenue per day and category."""
    sales = aggregate_daily_sales(
        read_table(spark, data_dir, "order_events"), read_events(spark, data_dir)
    )
    return replace_table(sales, table_path or create_scratch_folder(spark, "sales"))


@command
def customer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every paying user from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return compute_rfm_scores(read_table(spark, data_dir, "order_events"))
