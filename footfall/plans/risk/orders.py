"""Detect order bursts, expired unpaid orders and payment discrepancies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.commands import command
from footfall.functions.clock import HOUR_S, MINUTE_S
from footfall.operators.temporal import with_event_count_in_range
from footfall.plans.events import (
    earliest_creation,
    earliest_event_time,
    is_order_event,
    orders,
    with_known,
)
from footfall.sources.tables import read_table
from footfall.storage.scratch import materialize

PAYMENT_TIMEOUT_S = 15 * MINUTE_S


def find_order_bursts(
    order_events: DataFrame, lookback_s: int = HOUR_S, min_orders: int = 5
) -> DataFrame:
    """Find orders whose user placed at least ``min_orders`` in the trailing ``lookback_s``, including that order."""
    placed_orders = materialize(
        with_known(orders(order_events, "user_id", "item_id"), "user_id")
    )
    orders_with_counts = with_event_count_in_range(
        placed_orders,
        placed_orders,
        ["user_id"],
        "recent_orders",
        before_s=lookback_s - 1,
    )
    alerts = materialize(orders_with_counts.where(F.col("recent_orders") >= min_orders))
    alerts = with_event_count_in_range(
        alerts,
        placed_orders,
        ["user_id", "item_id"],
        "same_item_orders",
        before_s=lookback_s - 1,
    )
    return alerts.select(
        "order_id",
        "user_id",
        F.col("ts_s").alias("created_s"),
        "recent_orders",
        "same_item_orders",
    )


def find_expired_orders(
    order_events: DataFrame, timeout_s: int = PAYMENT_TIMEOUT_S
) -> DataFrame:
    """Find orders neither paid nor cancelled by their deadline, once the maximum event time has passed it."""
    order_summaries = order_events.groupBy("order_id").agg(
        earliest_creation("user_id", "amount_cents").alias("created"),
        earliest_event_time("pay", "cancel").alias("settled_s"),
        earliest_event_time("pay").alias("late_paid_s"),
    )
    max_event_time_s = order_events.agg(F.max("ts_s")).scalar()
    return (
        order_summaries.withColumn("deadline_s", F.col("created.ts_s") + timeout_s)
        .where(F.col("deadline_s") < max_event_time_s)
        .where("settled_s is null or settled_s > deadline_s")
        .select(
            "order_id",
            "created.user_id",
            "created.amount_cents",
            "deadline_s",
            "late_paid_s",
        )
    )


def reconcile_payments(order_events: DataFrame) -> DataFrame:
    """Return one row per reconciliation ``issue`` for each paid order. Redelivered events are deduplicated."""
    lifecycle_events = order_events.where(is_order_event("create", "pay", "cancel"))
    payment_amount = F.when(is_order_event("pay"), F.col("amount_cents"))
    order_summaries = (
        lifecycle_events.select("order_id", "seq", "event_type", "ts_s", "amount_cents")
        .distinct()
        .groupBy("order_id")
        .agg(
            earliest_creation("amount_cents").alias("created"),
            earliest_event_time("pay").alias("paid_s"),
            earliest_event_time("cancel").alias("cancelled_s"),
            F.count_if(is_order_event("pay")).alias("payments"),
            F.coalesce(F.sum(payment_amount), F.lit(0)).alias("paid_cents"),
            F.min(payment_amount).alias("least_paid"),
            F.max(payment_amount).alias("most_paid"),
        )
    )
    order_amount = F.col("created.amount_cents")
    issue_conditions = {
        "no_order": F.col("created").isNull(),
        "paid_twice": F.col("payments") > 1,
        "paid_before_order": F.col("paid_s") < F.col("created.ts_s"),
        "wrong_amount": (F.col("least_paid") != order_amount)
        | (F.col("most_paid") != order_amount),
        "paid_and_cancelled": F.col("cancelled_s").isNotNull(),
    }
    issues = F.array_compact(
        F.array(
            *[F.when(condition, name) for name, condition in issue_conditions.items()]
        )
    )
    return order_summaries.where("payments > 0").select(
        "order_id", F.explode(issues).alias("issue"), "payments", "paid_cents"
    )


@command
def fake_order_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag orders whose user placed five or more orders in the trailing hour."""
    return find_order_bursts(read_table(spark, data_dir, "order_events"))


@command
def order_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the orders that were neither paid nor cancelled within fifteen minutes."""
    return find_expired_orders(read_table(spark, data_dir, "order_events"))


@command
def payment_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile payments with orders and list the exceptions that need manual review."""
    return reconcile_payments(read_table(spark, data_dir, "order_events"))
