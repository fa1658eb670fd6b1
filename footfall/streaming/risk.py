"""Live monitoring of orders and logins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.commands import command
from footfall.operators.ordered import order_within_keys
from footfall.plans.events import (
    earliest_event_time,
    is_order_event,
    get_valid_login_attempts,
)
from footfall.plans.risk.logins import MIN_CONSECUTIVE_FAILURES, MAX_FAILURE_GAP_S
from footfall.plans.risk.orders import PAYMENT_TIMEOUT_S
from footfall.sinks.keyed_table import KeyedTable
from footfall.sinks.tables import write_batch
from footfall.sources.replay import DELIVERIES, replay_stream
from footfall.sources.tables import read_table_stream
from footfall.storage.scratch import materialize
from footfall.streaming.handover import PendingRowStore, advance_clock
from footfall.streaming.jobs import MicroBatchJob, Until, UpsertJob

# Login state is bucketed by user, so a micro-batch reads only the buckets that contain its users.
USER_BUCKETS = 1024


def order_times(order_events: DataFrame) -> DataFrame:
    """Return each order's earliest creation, payment and cancellation times, and its latest event time."""
    return (
        order_events.where(is_order_event("create", "pay", "cancel"))
        .groupBy("order_id")
        .agg(
            earliest_event_time("create").alias("created_s"),
            earliest_event_time("pay").alias("paid_s"),
            earliest_event_time("cancel").alias("cancelled_s"),
            F.max("ts_s").alias("latest_s"),
        )
    )


class OrderStatusJob(UpsertJob):
    """Maintains an order status table, upserting an order whenever one of its events arrives.

    Open orders are kept in state between batches, so they can expire as the stream clock advances without
    a new event for the order or a full table scan.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        term_s: int = PAYMENT_TIMEOUT_S,
    ):
        super().__init__(spark, path, order_times, ["order_id"])
        self.term_s = term_s
        self.open_orders = PendingRowStore(spark, f"{self.path}/open")
        self.pin(term_s=term_s)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        pending_orders, clock_s = self.open_orders.before(batch_id)
        changed, clock_s = advance_clock(batch, "latest_s", clock_s)
        updates = current = changed.drop("latest_s").withColumn(
            "status", self._status(clock_s)
        )
        if pending_orders is not None:
            idle_orders = pending_orders.join(
                changed, "order_id", "left_anti"
            ).withColumn("status", self._status(clock_s))
            updates = updates.union(idle_orders.where(F.col("status") != "open"))
            current = current.union(idle_orders)
        self.table.upsert(updates, batch_id)
        self.open_orders.save(
            batch_id, current.where(F.col("status") == "open"), clock_s
        )

    def _status(self, clock_s: int | None) -> Column:
        deadline = F.col("created_s") + self.term_s
        return (
            F.when(deadline.isNull(), "unmatched")
            .when(F.col("paid_s") <= deadline, "paid")
            .when(F.col("cancelled_s") <= deadline, "cancelled")
            .when(F.col("paid_s").isNotNull(), "paid_late")
            .when(deadline < clock_s, "expired")
            .otherwise("open")
        )


class LoginAlertsJob(MicroBatchJob):
    """Appends an alert for each failed login once a streak of rapid failures reaches ``least_failures``.

    Attempts are processed in arrival order, and those that are out of event-time order for their user are dropped.
    The state holds each user's last attempt, which is prepended to their new attempts before an ordered scan.
    The scan spreads an account with many attempts across tasks like any other hot key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        gap_s: int = MAX_FAILURE_GAP_S,
        least_failures: int = MIN_CONSECUTIVE_FAILURES,
    ):
        super().__init__(spark, path)
        self.gap_s = gap_s
        self.least_failures = least_failures
        self.last_attempts = KeyedTable(
            spark, f"{self.path}/last-attempts", ["user_id"], buckets=USER_BUCKETS
        )
        self.pin(gap_s=gap_s, least_failures=least_failures)

    def transform(self, stream: DataFrame) -> DataFrame:
        failure_count = F.col("failed").cast("bigint").alias("failures")
        return get_valid_login_attempts(stream).select(
            "seq", "user_id", "ts_s", F.col("ts_s").alias("start_s"), failure_count
        )

    def write(self, batch: DataFrame, batch_id: int) -> None:
        attempts = materialize(batch).withColumn("is_new", F.lit(True))
        if self.last_attempts.exists(before=batch_id):
            _, prev_attempts = self.last_attempts.matching(
                attempts.select("user_id").distinct(), before=batch_id
            )
            attempts = attempts.unionByName(
                materialize(prev_attempts).withColumn("is_new", F.lit(False))
            )
        with_streaks = materialize(
            self._join_runs(attempts).where("is_new").select(*batch.columns)
        )
        write_batch(
            with_streaks.where(F.col("failures") >= self.least_failures),
            self.result_path,
            batch_id,
        )
        latest_attempts = with_streaks.groupBy("user_id").agg(
            F.max_by(F.struct(*batch.columns), "seq").alias("last")
        )
        self.last_attempts.upsert(latest_attempts.select("last.*"), batch_id)

    def _join_runs(self, attempts: DataFrame) -> DataFrame:
        """Set each attempt's ``start_s`` and ``failures`` to the start time and running count of its failure streak."""
        is_failure = F.col("failures") > 0
        continues_streak = is_failure & (
            F.col("ts_s") - F.col("failed_before_s") <= self.gap_s
        )
        streak_start = F.struct(
            (F.col("total") - F.col("failures")).alias("total_before"), "start_s"
        )
        scanned = (
            order_within_keys(attempts, ["user_id"], ["is_new", "seq"])
            .with_running_max("newest_s", "ts_s")
            .where(F.col("ts_s") == F.col("newest_s"))
            .with_previous("failed_before_s", F.when(is_failure, F.col("ts_s")))
            .with_running_sum("total", "failures")
            .with_running_max(
                "run", F.when(continues_streak, None).otherwise(streak_start)
            )
        )
        return scanned.rows.withColumns(
            {
                "start_s": F.col("run.start_s"),
                "failures": F.col("total") - F.col("run.total_before"),
            }
        )


@command
def live_order_status(
    spark: SparkSession,
    source: str,
    job_path: str,
    *,
    term_s: int = PAYMENT_TIMEOUT_S,
    until: Until = "stopped",
) -> DataFrame | None:
    """Maintain an order status table from incoming Parquet files of order events."""
    return OrderStatusJob(spark, job_path, term_s).run(
        read_table_stream(spark, source, "order_events"), until
    )


@command
def live_login_alerts(
    spark: SparkSession,
    source: str,
    job_path: str,
    *,
    gap_s: int = MAX_FAILURE_GAP_S,
    least_failures: int = MIN_CONSECUTIVE_FAILURES,
    until: Until = "stopped",
) -> DataFrame | None:
    """Alert on consecutive failed logins in incoming Parquet files of login events."""
    job = LoginAlertsJob(spark, job_path, gap_s, least_failures)
    return job.run(read_table_stream(spark, source, "login_events"), until)


@command
def order_status_stream(
    spark: SparkSession, data_dir: str, *, deliveries: int = DELIVERIES
) -> DataFrame:
    """Replay the order events into a table of order statuses, expiring unpaid orders after fifteen minutes."""
    return OrderStatusJob(spark).replay(
        replay_stream(spark, data_dir, "order_events", deliveries)
    )


@command
def login_failure_stream(
    spark: SparkSession, data_dir: str, *, deliveries: int = DELIVERIES
) -> DataFrame:
    """Replay the login events and alert on an account's third and subsequent failures in quick succession."""
    return LoginAlertsJob(spark).replay(
        replay_stream(spark, data_dir, "login_events", deliveries)
    )
