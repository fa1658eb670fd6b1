"""Detect brute-force login attempts, account takeovers and linked accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.commands import command
from footfall.functions.clock import HOUR_S, MINUTE_S
from footfall.operators.graphs import connected_components
from footfall.operators.joins import lookup_join
from footfall.operators.ordered import order_within_keys
from footfall.operators.temporal import with_latest_event, with_event_count_in_range
from footfall.operators.windows import (
    SlidingWindows,
    deduplicate_spans,
    explode_windows,
    with_window_spans,
    sum_spans,
)
from footfall.plans.events import get_valid_login_attempts, orders, with_known
from footfall.sources.tables import read_table
from footfall.storage.scratch import materialize, store

MAX_FAILURE_GAP_S = 10
MIN_CONSECUTIVE_FAILURES = 3
ATTACK_WINDOWS = SlidingWindows(size_s=10 * MINUTE_S, slide_s=MINUTE_S)


def find_consecutive_failures(
    logins: DataFrame,
    max_gap_s: int = MAX_FAILURE_GAP_S,
    min_failures: int = MIN_CONSECUTIVE_FAILURES,
) -> DataFrame:
    """Find runs of at least ``min_failures`` consecutive failed logins per account, at most ``max_gap_s`` apart."""
    attempts = get_valid_login_attempts(logins).select(
        "user_id", "ts_s", "seq", "failed", "ip"
    )
    continues_run = F.col("ts_s") - F.col("failed_before_s") <= max_gap_s
    run_aggregates = (
        F.min("ts_s").alias("start_s"),
        F.max("ts_s").alias("end_s"),
        F.count("*").alias("failures"),
        F.count_distinct("ip").alias("addresses"),
    )
    return (
        order_within_keys(attempts, ["user_id"], ["ts_s", "seq"])
        .with_previous("failed_before_s", F.when(F.col("failed"), F.col("ts_s")))
        .where(F.col("failed"))
        .with_running_max(
            "first", F.when(continues_run, None).otherwise(F.struct("ts_s", "seq"))
        )
        .per_key(
            lambda failures: failures.groupBy(
                "user_id", F.col("first.seq").alias("first_seq")
            ).agg(*run_aggregates)
        )
        .rows.where(F.col("failures") >= min_failures)
    )


def find_attacking_ips(
    logins: DataFrame, windows: SlidingWindows = ATTACK_WINDOWS, min_users: int = 10
) -> DataFrame:
    """Find windows where an IP had failed logins on at least ``min_users`` accounts, and count the accounts it accessed."""
    spans = with_window_spans(
        with_known(get_valid_login_attempts(logins), "ip"), windows
    )
    account_spans = deduplicate_spans(
        spans, windows, ["ip", "user_id", "failed"]
    ).withColumn("is_account", F.lit(True))
    combined_spans = account_spans.unionByName(
        spans.withColumn("is_account", F.lit(False)), allowMissingColumns=True
    )
    is_account = F.col("is_account")
    is_failure = F.col("failed")
    totals = sum_spans(
        combined_spans,
        windows,
        ["ip"],
        failed_users=(is_account & is_failure).cast("int"),
        attempts=(~is_account).cast("int"),
        entered_users=(is_account & ~is_failure).cast("int"),
    )
    attacks = explode_windows(totals.where(F.col("failed_users") >= min_users), windows)
    return attacks.select(
        "ip", "window_end_ms", "failed_users", "attempts", "entered_users"
    )


def find_takeover_orders(
    logins: DataFrame,
    order_events: DataFrame,
    *,
    failure_lookback_s: int = 5 * MINUTE_S,
    min_failures: int = MIN_CONSECUTIVE_FAILURES,
    max_order_delay_s: int = HOUR_S,
) -> DataFrame:
    """Find orders placed within ``max_order_delay_s`` after a suspicious login, each joined to the latest such login.

    A successful login is suspicious if the account had at least ``min_failures`` in the prior ``failure_lookback_s``.
    """
    attempts = get_valid_login_attempts(logins)
    successful_logins = attempts.where("not failed").select(
        "user_id", "ts_s", "seq", "ip"
    )
    logins_with_counts = with_event_count_in_range(
        successful_logins,
        attempts.where("failed"),
        ["user_id"],
        "failures",
        before_s=failure_lookback_s,
    )
    suspicious_logins = materialize(
        logins_with_counts.where(F.col("failures") >= min_failures)
    )
    candidate_orders = materialize(
        lookup_join(
            orders(order_events, "user_id"),
            suspicious_logins.select("user_id").distinct(),
            ["user_id"],
        )
    )
    orders_with_login = with_latest_event(
        candidate_orders,
        suspicious_logins,
        ["user_id"],
        "login",
        within_s=max_order_delay_s,
    )
    return with_known(orders_with_login, "login").select(
        "order_id",
        "user_id",
        F.col("ts_s").alias("created_s"),
        F.col("login.ts_s").alias("login_s"),
        "login.ip",
        "login.failures",
    )


def find_account_rings(logins: DataFrame) -> DataFrame:
    """Find users transitively linked by shared devices, with the size and device count of their ring.

    Each user of a device gets an edge to that device's minimum user id, which yields the same connected
    components as adding an edge between every pair of its users.
    """
    user_devices = with_known(
        logins.where(F.col("outcome") == "success"), "user_id", "device"
    ).select("user_id", "device")
    device_min_users = store(
        user_devices.groupBy("device").agg(F.min("user_id").alias("node"))
    )
    edges = lookup_join(user_devices, device_min_users, ["device"]).select(
        F.col("user_id").alias("source"), F.col("node").alias("target")
    )
    ring_members = materialize(connected_components(edges))
    ring_stats = (
        ring_members.join(device_min_users.rows.groupBy("node").count(), "node", "left")
        .groupBy("component")
        .agg(
            F.min("node").alias("ring_id"),
            F.count("*").alias("ring_size"),
            F.sum("count").alias("ring_devices"),
        )
    )
    return lookup_join(ring_members, ring_stats, ["component"]).select(
        F.col("node").alias("user_id"), "ring_id", "ring_size", "ring_devices"
    )


@command
def login_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect brute-force attempts: three or more failed logins in quick succession on one account."""
    return find_consecutive_failures(read_table(spark, data_dir, "login_events"))


@command
def login_attack_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IP addresses with failed logins on ten or more accounts within ten minutes."""
    return find_attacking_ips(read_table(spark, data_dir, "login_events"))


@command
def takeover_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag orders placed within an hour of a login that followed repeated failures."""
    logins = read_table(spark, data_dir, "login_events")
    return find_takeover_orders(logins, read_table(spark, data_dir, "order_events"))


@command
def account_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked by shared devices to identify potential order fraud rings."""
    return find_account_rings(read_table(spark, data_dir, "login_events"))
