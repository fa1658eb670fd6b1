"""Combine risk signals into a single account review report."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.commands import command
from footfall.operators.joins import lookup_join
from footfall.plans.events import orders
from footfall.plans.marketing.ads import find_click_abuse
from footfall.plans.risk.logins import (
    find_account_rings,
    find_consecutive_failures,
    find_takeover_orders,
)
from footfall.plans.risk.orders import find_order_bursts
from footfall.sinks.tables import replace_table
from footfall.sources.tables import read_table
from footfall.storage.scratch import materialize, create_scratch_folder

RISK_SIGNAL_COLUMNS = (
    "guessing_runs",
    "burst_orders",
    "stolen_orders",
    "excess_clicks",
)
EXPOSURE_COLUMNS = ("suspect_orders", "at_risk_cents")


def flag_accounts_for_review(
    logins: DataFrame, order_events: DataFrame, promo_events: DataFrame
) -> DataFrame:
    """Return users with any signal in ``RISK_SIGNAL_COLUMNS`` and their ring peers, with the amount at risk."""
    signal_dfs = [
        find_consecutive_failures(logins).select(
            "user_id", F.lit(1).alias("guessing_runs")
        ),
        _find_suspect_orders(logins, order_events),
        find_click_abuse(promo_events).select("user_id", "excess_clicks"),
        find_account_rings(logins).select("user_id", "ring_id"),
    ]
    sum_exprs = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in (*RISK_SIGNAL_COLUMNS, *EXPOSURE_COLUMNS)
    ]
    signals_by_user = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), signal_dfs
    ).groupBy("user_id")
    users = signals_by_user.agg(*sum_exprs, F.max("ring_id").alias("ring_id"))
    users = materialize(
        users.withColumn(
            "signals",
            sum((F.col(name) > 0).cast("int") for name in RISK_SIGNAL_COLUMNS),
        )
    )

    is_flagged = F.col("signals") > 0
    flagged_per_ring = (
        users.where(is_flagged).groupBy("ring_id").agg(F.count("*").alias("flagged"))
    )
    flagged_peer_count = F.coalesce(F.col("flagged") - is_flagged.cast("int"), F.lit(0))
    report = lookup_join(users, flagged_per_ring, ["ring_id"], "left").withColumn(
        "flagged_peers", flagged_peer_count
    )
    report = report.where(is_flagged | (F.col("flagged_peers") > 0))
    return report.select(
        "user_id",
        *RISK_SIGNAL_COLUMNS,
        "signals",
        "ring_id",
        "flagged_peers",
        *EXPOSURE_COLUMNS,
    )


def _find_suspect_orders(logins: DataFrame, order_events: DataFrame) -> DataFrame:
    """Return one row per order flagged by burst detection, account takeover detection, or both."""
    burst_flags = find_order_bursts(order_events).select(
        "order_id", F.lit(1).alias("burst_orders")
    )
    takeover_flags = find_takeover_orders(logins, order_events).select(
        "order_id", F.lit(1).alias("stolen_orders")
    )
    order_flags = burst_flags.unionByName(
        takeover_flags, allowMissingColumns=True
    ).groupBy("order_id")
    order_flags = order_flags.agg(
        *[F.max(name).alias(name) for name in ("burst_orders", "stolen_orders")]
    )
    placed_orders = orders(order_events, "user_id", "amount_cents").withColumnRenamed(
        "amount_cents", "at_risk_cents"
    )
    return lookup_join(placed_orders, order_flags, ["order_id"]).withColumn(
        "suspect_orders", F.lit(1)
    )


@command
def account_risk_report(
    spark: SparkSession, data_dir: str, *, table_path: str | None = None
) -> DataFrame:
    """Overwrite the review table with suspicious accounts detected from logins, orders and ad clicks."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("login_events", "order_events", "promo_events")
    )
    return replace_table(
        flag_accounts_for_review(*tables),
        table_path or create_scratch_folder(spark, "review"),
    )
