"""Producer, consumer and ingestion jobs for message topics."""

from __future__ import annotations

import math
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.commands import command
from footfall.functions.clock import day_number, format_day
from footfall.operators.joins import semi_join_with_pushdown
from footfall.sinks.console import print_rows
from footfall.sinks.tables import read_batches, write_batch
from footfall.sources.lines import BEHAVIOR_FORMAT
from footfall.sources.replay import DELIVERIES, replay_stream, replay_topic
from footfall.sources.tables import SCHEMAS, table_path
from footfall.sources.text import read_line_stream
from footfall.sources.topics import (
    BEHAVIOR_TOPIC,
    RECORD_TABLE,
    StartPosition,
    Topic,
    decode_records,
    open_topic,
)
from footfall.storage.files import Location
from footfall.storage.scratch import create_scratch_folder, store_with_metrics
from footfall.streaming.jobs import MicroBatchJob, Until

FEED_TOPIC = "feed"
CONSUMER_GROUP = "consumer-group"


class TopicProducerJob(MicroBatchJob):
    """Sends lines to a topic with at-least-once delivery: an interrupted micro-batch is sent again."""

    def __init__(self, spark: SparkSession, path: str | None, topic: Topic):
        super().__init__(spark, path)
        self.topic = topic

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.select("line")

    def write(self, batch: DataFrame, batch_id: int) -> None:
        self.topic.send(batch)

    def result(self) -> DataFrame:
        return self.topic.read(self.spark).select(
            "topic",
            F.col("msg_key").isNotNull().alias("has_key"),
            F.col("msg_value").cast("string").alias("line"),
            F.length("msg_value").alias("value_bytes"),
        )


class TextConsumerJob(MicroBatchJob):
    """Appends each record's value to a table as text. If ``echo`` is set, also prints it prefixed with ``label``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        echo: bool = False,
        label: str | None = None,
    ):
        super().__init__(spark, path)
        self.echo = echo
        self.label = label

    def transform(self, stream: DataFrame) -> DataFrame:
        return decode_records(stream)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        written = write_batch(batch, self.result_path, batch_id)
        if self.echo:
            print_rows(written.select("line"), self.label)


class RecordConsumerJob(MicroBatchJob):
    """Appends raw records to a table, each tagged with the 1-based ``batch_no`` of its micro-batch."""

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream

    def result(self) -> DataFrame:
        schema = f"{SCHEMAS[RECORD_TABLE]}, batch_id int"
        is_empty = self.last_batch_id() is None
        records = (
            self.spark.createDataFrame([], schema)
            if is_empty
            else self.spark.read.parquet(self.result_path)
        )
        return records.withColumn("batch_no", F.col("batch_id") + 1).drop("batch_id")


class LandingJob(MicroBatchJob):
    """Ingests deduplicated behaviour events into a typed table partitioned by day, and quarantines invalid records.

    Duplicates can arrive arbitrarily late, so each micro-batch is anti-joined against events in the target table
    with the same timestamps, and only new events are appended. This also makes micro-batch retries idempotent.
    """

    def transform(self, stream: DataFrame) -> DataFrame:
        validated = BEHAVIOR_FORMAT.check(decode_records(stream))
        reason = F.when(F.col("line").isNull(), "no_value").otherwise(F.col("reason"))
        return validated.withColumns(
            {"reason": reason, "line": F.when(reason.isNotNull(), F.col("line"))}
        )

    def write(self, batch: DataFrame, batch_id: int) -> None:
        day = F.when(F.col("reason").isNull(), format_day(day_number("ts_s")))
        staged, (days,) = store_with_metrics(
            batch.withColumn("day_utc", day), F.collect_set("day_utc")
        )
        rejected = staged.rows.where("reason is not null").select(
            "partition_no", "msg_offset", "line", "reason"
        )
        write_batch(rejected, f"{self.path}/quarantine", batch_id)

        fields = [field.name for field in BEHAVIOR_FORMAT.fields]
        valid = staged.rows.where("reason is null").select(*fields, "day_utc")
        events = valid.distinct()
        partitions = [
            Location(self.spark, f"{self.result_path}/day_utc={day}") for day in days
        ]
        if existing_paths := [
            partition.path for partition in partitions if partition.exists()
        ]:
            existing_events = self.spark.read.schema(BEHAVIOR_FORMAT.schema).parquet(
                *existing_paths
            )
            events = events.join(
                semi_join_with_pushdown(existing_events, valid, "ts_s"),
                fields,
                "left_anti",
            )
        events.write.mode("append").partitionBy("day_utc").parquet(self.result_path)

    def result(self) -> DataFrame:
        return (
            self.spark.read.schema(BEHAVIOR_FORMAT.schema)
            .parquet(self.result_path)
            .drop("day_utc")
        )

    def quarantine(self) -> DataFrame:
        """Return the rejected records with their partition, offset and rejection reason."""
        return read_batches(self.spark, f"{self.path}/quarantine")


@command
def live_forward_lines(
    spark: SparkSession,
    source: str,
    broker: str,
    job_path: str,
    *,
    topic: str = FEED_TOPIC,
    until: Until = "stopped",
) -> DataFrame | None:
    """Forward incoming lines to a topic."""
    return TopicProducerJob(spark, job_path, open_topic(broker, topic)).run(
        read_line_stream(spark, source), until
    )


@command
def live_consume_topic(
    spark: SparkSession,
    broker: str,
    job_path: str,
    *,
    topic: str = BEHAVIOR_TOPIC,
    start: StartPosition = "earliest",
    echo: bool = False,
    label: str | None = None,
    until: Until = "stopped",
) -> DataFrame | None:
    """Subscribe to a topic and store its values as text, printing them too with --echo."""
    records = open_topic(broker, topic).subscribe(spark, start, job_path)
    return TextConsumerJob(spark, job_path, echo, label).run(records, until)


@command
def live_ingest_topic(
    spark: SparkSession,
    broker: str,
    job_path: str,
    *,
    topic: str = BEHAVIOR_TOPIC,
    start: StartPosition = "earliest",
    until: Until = "stopped",
) -> DataFrame | None:
    """Ingest a behaviour topic into a typed, deduplicated table."""
    return LandingJob(spark, job_path).run(
        open_topic(broker, topic).subscribe(spark, start, job_path), until
    )


@command
def forward_lines_to_topic(
    spark: SparkSession,
    data_dir: str,
    *,
    broker: str | None = None,
    topic: str = FEED_TOPIC,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Replay the stored text feed to a topic and read the records back."""
    job = TopicProducerJob(
        spark,
        None,
        open_topic(broker or create_scratch_folder(spark, "records"), topic),
    )
    return job.replay(replay_stream(spark, data_dir, "text_feed", deliveries))


@command
def consume_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the behaviour topic from the stored records and return its values as text."""
    return live_consume_topic(
        spark,
        table_path(data_dir, RECORD_TABLE),
        create_scratch_folder(spark, "stream"),
        until="end",
    )


@command
def ingest_topic_stream(
    spark: SparkSession, data_dir: str, *, deliveries: int = DELIVERIES
) -> DataFrame:
    """Replay the stored topic into a typed table, dropping duplicates from producer retries."""
    return LandingJob(spark).replay(replay_topic(spark, data_dir, deliveries))


@command
def drain_topic(
    spark: SparkSession,
    broker: str,
    groups_path: str,
    *,
    topic: str = BEHAVIOR_TOPIC,
    group: str = CONSUMER_GROUP,
    start: StartPosition = "earliest",
    batch_limit: int = 1_000_000,
) -> DataFrame:
    """Consume a topic's backlog in size-limited batches. Each consumer group resumes from its own checkpoint."""
    job = RecordConsumerJob(
        spark, f"{groups_path}/group-{quote(group, safe='').replace('%', '+')}/{topic}"
    )
    for stream in open_topic(broker, topic, {"group.id": group}).backlog(
        spark, start, job.path, batch_limit
    ):
        job.catch_up(stream)
    return job.result()


@command
def drain_topic_backlog(
    spark: SparkSession, data_dir: str, *, batches: int = 4
) -> DataFrame:
    """Consume the stored behaviour topic as a new consumer group, by default a quarter of its records per batch."""
    records_path = table_path(data_dir, RECORD_TABLE)
    batch_limit = max(
        1,
        math.ceil(
            open_topic(records_path, BEHAVIOR_TOPIC).read(spark).count() / batches
        ),
    )
    consumed = drain_topic(
        spark,
        records_path,
        create_scratch_folder(spark, "groups"),
        batch_limit=batch_limit,
    )
    return consumed.select(
        "partition_no",
        "msg_offset",
        F.length("msg_value").alias("value_bytes"),
        "batch_no",
    )
