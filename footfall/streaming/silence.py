"""Alerts on idle topic partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.commands import command
from footfall.functions.clock import floor_div
from footfall.operators.ordered import order_within_keys
from footfall.sinks.keyed_table import KeyedTable
from footfall.sources.replay import DELIVERIES, replay_stream
from footfall.sources.topics import (
    BEHAVIOR_TOPIC,
    RECORD_TABLE,
    StartPosition,
    open_topic,
)
from footfall.streaming.handover import PendingRowStore, advance_clock
from footfall.streaming.jobs import MicroBatchJob, Until

IDLE_TIMEOUT_MS = 60_000
PARTITION_KEYS = ["topic", "partition_no"]


class IdlePartitionJob(MicroBatchJob):
    """Maintains a table of idle periods longer than ``limit_ms``, tracking each partition from its first record.

    Uses ``clock_column`` if given, otherwise wall-clock time. In wall-clock mode, a heartbeat forces a micro-batch on
    every trigger, so alerts fire even if all partitions are idle. An alert is updated until its partition resumes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        limit_ms: int = IDLE_TIMEOUT_MS,
        clock_column: str | None = None,
    ):
        super().__init__(spark, path)
        self.limit_ms = limit_ms
        self.clock_column = clock_column
        self.last_signs = PendingRowStore(spark, f"{self.path}/last-signs")
        self.alerts = KeyedTable(
            spark, self.result_path, [*PARTITION_KEYS, "silent_from_ms"]
        )
        self.pin(limit_ms=limit_ms, wall_clock=not clock_column)

    def transform(self, stream: DataFrame) -> DataFrame:
        if self.clock_column:
            return stream.select(
                *PARTITION_KEYS, F.unix_millis(self.clock_column).alias("at_ms")
            )
        heartbeats = self.spark.readStream.load(
            format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
        ).select()
        activity = stream.select(*PARTITION_KEYS).unionByName(
            heartbeats, allowMissingColumns=True
        )
        return activity.withColumn("at_ms", F.unix_millis(F.current_timestamp()))

    def write(self, batch: DataFrame, batch_id: int) -> None:
        state, clock_ms = self.last_signs.before(batch_id)
        # No gap within a time bucket of ``limit_ms`` can exceed the limit, so only its first and last records matter.
        buckets = batch.groupBy(
            *PARTITION_KEYS, floor_div("at_ms", self.limit_ms).alias("stretch")
        )
        buckets = buckets.agg(
            F.min("at_ms").alias("first_ms"), F.max("at_ms").alias("last_ms")
        ).drop("stretch")
        buckets, clock_ms = advance_clock(buckets, "last_ms", clock_ms)
        buckets = buckets.where(F.col("topic").isNotNull())
        if state is not None:
            buckets = buckets.unionByName(state, allowMissingColumns=True)
        last_seen = buckets.groupBy(*PARTITION_KEYS).agg(
            F.max("last_ms").alias("last_ms")
        )
        closed_gaps = (
            order_within_keys(buckets, PARTITION_KEYS, ["first_ms"])
            .with_previous("silent_from_ms", "last_ms")
            .rows
        )
        closed_gaps = closed_gaps.select(
            *PARTITION_KEYS, "silent_from_ms", F.col("first_ms").alias("resumed_at_ms")
        )
        gaps = closed_gaps.union(last_seen.withColumn("resumed_at_ms", F.lit(None)))
        idle_ms = F.coalesce("resumed_at_ms", F.lit(clock_ms)) - F.col("silent_from_ms")
        alerts = gaps.withColumn("silent_ms", idle_ms).where(
            F.col("silent_ms") > self.limit_ms
        )
        self.show(self.alerts.upsert(alerts, batch_id))
        self.last_signs.save(batch_id, last_seen, clock_ms)

    def result(self) -> DataFrame:
        return self.alerts.read()


@command
def live_partition_silence(
    spark: SparkSession,
    broker: str,
    job_path: str,
    *,
    topic: str = BEHAVIOR_TOPIC,
    start: StartPosition = "latest",
    limit_ms: int = IDLE_TIMEOUT_MS,
    print_label: str | None = None,
    until: Until = "stopped",
) -> DataFrame | None:
    """Alert when a topic partition exceeds the idle timeout in wall-clock time."""
    job = IdlePartitionJob(spark, job_path, limit_ms).printing(print_label)
    return job.run(open_topic(broker, topic).subscribe(spark, start, job_path), until)


@command
def partition_silence_stream(
    spark: SparkSession, data_dir: str, *, deliveries: int = DELIVERIES
) -> DataFrame:
    """Replay the stored records of all topics and list each partition's idle periods longer than one minute."""
    job = IdlePartitionJob(spark, clock_column="appended_at")
    return job.replay(replay_stream(spark, data_dir, RECORD_TABLE, deliveries))
