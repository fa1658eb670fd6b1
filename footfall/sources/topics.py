"""Message topics backed by Kafka or by a Parquet directory that emulates it."""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Literal, get_args
from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.clock import floor_div
from footfall.operators.ordered import order_within_keys
from footfall.sources.lines import BEHAVIOR_FORMAT
from footfall.sources.tables import SCHEMAS, read_table_stream
from footfall.storage.files import Location

StartPosition = Literal["earliest", "latest"]

BEHAVIOR_TOPIC = "behavior"
KAFKA_SCHEME = "kafka://"
RECORD_TABLE = "behavior_topic"

# Options for Spark's Kafka source. All other settings are passed to the Kafka client.
SOURCE_OPTIONS = (
    "maxOffsetsPerTrigger",
    "minOffsetsPerTrigger",
    "maxTriggerDelay",
    "minPartitions",
    "failOnDataLoss",
)

# ``monotonically_increasing_id`` stores the per-partition row number in its lower 33 bits.
_ROWS_PER_TASK = 1 << 33


@dataclass(frozen=True)
class Topic(ABC):
    """A topic identified by address and name. Records follow the ``behavior_topic`` table schema.

    ``settings`` are passed to the broker and excluded from ``repr`` because they may contain credentials.
    """

    address: str
    name: str
    settings: Mapping[str, str] = field(default_factory=dict, repr=False)

    def subscribe(
        self, spark: SparkSession, start: StartPosition, consumer_path: str
    ) -> DataFrame:
        """Stream the topic's records, starting at the ``earliest`` record or after the ``latest`` one.

        ``start`` only applies to the first run: a job that reuses its ``consumer_path`` resumes where it stopped.
        """
        return self._subscribe(spark, _validate_start_position(start), consumer_path)

    def backlog(
        self,
        spark: SparkSession,
        start: StartPosition,
        consumer_path: str,
        batch_limit: int,
    ) -> Iterator[DataFrame]:
        """Subscribe with at most ``batch_limit`` records per micro-batch. Drain each yielded stream in turn."""
        if batch_limit < 1:
            raise ValueError(f"a batch holds at least one record, not {batch_limit}")
        return self._backlog(
            spark, _validate_start_position(start), consumer_path, batch_limit
        )

    def send(self, lines: DataFrame) -> None:
        """Publish each ``line`` of a batch as a record with a null key, in parallel across executors."""
        self._append(encode_records(lines, self.name))

    @abstractmethod
    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records currently in the topic as a batch."""

    @abstractmethod
    def _subscribe(
        self, spark: SparkSession, start: StartPosition, consumer_path: str
    ) -> DataFrame: ...

    @abstractmethod
    def _backlog(
        self,
        spark: SparkSession,
        start: StartPosition,
        consumer_path: str,
        batch_limit: int,
    ) -> Iterator[DataFrame]: ...

    @abstractmethod
    def _append(self, records: DataFrame) -> None: ...


class KafkaTopic(Topic):
    """A Kafka topic on the brokers at ``address``. Requires Spark's Kafka connector on the classpath."""

    def client_options(self) -> dict[str, str]:
        """Return the connection options shared by reads and writes."""
        kafka_options = {
            f"kafka.{key}": value
            for key, value in self.settings.items()
            if key not in SOURCE_OPTIONS
        }
        return {"kafka.bootstrap.servers": self.address, **kafka_options}

    def options(self, start: StartPosition) -> dict[str, str]:
        """Return the connector options for reading this topic."""
        source_options = {
            key: value for key, value in self.settings.items() if key in SOURCE_OPTIONS
        }
        return {
            **self.client_options(),
            **source_options,
            "subscribe": self.name,
            "startingOffsets": start,
        }

    def read(self, spark: SparkSession) -> DataFrame:
        return from_kafka_columns(
            spark.read.load(format="kafka", **self.options("earliest"))
        )

    def _subscribe(
        self, spark: SparkSession, start: StartPosition, consumer_path: str
    ) -> DataFrame:
        return from_kafka_columns(
            spark.readStream.load(format="kafka", **self.options(start))
        )

    def _backlog(
        self,
        spark: SparkSession,
        start: StartPosition,
        consumer_path: str,
        batch_limit: int,
    ) -> Iterator[DataFrame]:
        rate_limited = KafkaTopic(
            self.address,
            self.name,
            {**self.settings, "maxOffsetsPerTrigger": str(batch_limit)},
        )
        yield rate_limited.subscribe(spark, start, consumer_path)

    def _append(self, records: DataFrame) -> None:
        to_kafka_columns(records).write.save(
            format="kafka", mode="append", **self.client_options()
        )


class FolderTopic(Topic):
    """A topic stored as Parquet files in the ``address`` directory. Supports only one producer at a time."""

    def read(self, spark: SparkSession) -> DataFrame:
        return filter_by_topic(
            spark.read.schema(SCHEMAS[RECORD_TABLE]).parquet(self.address), self.name
        )

    def _subscribe(
        self, spark: SparkSession, start: StartPosition, consumer_path: str
    ) -> DataFrame:
        records = filter_by_topic(
            read_table_stream(spark, self.address, RECORD_TABLE), self.name
        )
        return _after(records, self._start_offsets(spark, start, consumer_path))

    def _backlog(
        self,
        spark: SparkSession,
        start: StartPosition,
        consumer_path: str,
        batch_limit: int,
    ) -> Iterator[DataFrame]:
        """Copy each batch to the consumer's inbox, since a file source cannot split a file across micro-batches."""
        inbox, staging = (
            Location(spark, consumer_path) / name
            for name in ("inbox", f"waiting-{uuid.uuid4().hex}")
        )
        schema = SCHEMAS[RECORD_TABLE]
        batch_glob = f"{inbox.path}/*"
        batch_count = len(inbox.names())
        records = _after(
            self.read(spark), self._start_offsets(spark, start, consumer_path)
        )
        if batch_count:
            yield spark.readStream.schema(schema).parquet(batch_glob)
            records = _after(
                records,
                _get_latest_offsets(spark.read.schema(schema).parquet(batch_glob)),
            )
        numbered = (
            order_within_keys(records, [], ["msg_offset", "partition_no"])
            .with_running_sum("batch", F.lit(1))
            .rows
        )
        batch_key = F.format_string("%019d", floor_div(F.col("batch") - 1, batch_limit))
        numbered.withColumn("batch", batch_key).write.parquet(
            staging.path, partitionBy="batch"
        )
        inbox.make_folder()
        try:
            for index, name in enumerate(
                [name for name in staging.names() if name.startswith("batch=")],
                batch_count,
            ):
                (staging / name).move_to(inbox / str(index))
                yield spark.readStream.schema(schema).parquet(batch_glob)
        finally:
            staging.remove()

    def _start_offsets(
        self, spark: SparkSession, start: StartPosition, consumer_path: str
    ) -> list[Sequence[int]]:
        offsets_file = Location(spark, consumer_path) / "start-offsets.json"
        if not offsets_file.exists():
            offsets_file.write_json(
                _get_latest_offsets(self.read(spark)) if start == "latest" else []
            )
        return offsets_file.read_json()

    def _append(self, records: DataFrame) -> None:
        # Every append adds files, so a base offset derived from the file count exceeds all earlier offsets.
        base_offset = (
            Location(records.sparkSession, self.address).file_count() * _ROWS_PER_TASK
        )
        records.select(
            "topic",
            F.spark_partition_id().alias("partition_no"),
            (F.monotonically_increasing_id() % _ROWS_PER_TASK + base_offset).alias(
                "msg_offset"
            ),
            F.current_timestamp().alias("appended_at"),
            "msg_key",
            "msg_value",
        ).write.mode("append").parquet(self.address)


def open_topic(
    broker: str, name: str, settings: Mapping[str, str] | None = None
) -> Topic:
    """Return a ``KafkaTopic`` for ``kafka://HOST:PORT[,HOST:PORT...]``, or a ``FolderTopic`` for any other path.

    A broker URL accepts settings as query parameters, e.g. ``kafka://HOST:PORT?security.protocol=SSL&group.id=shop``.
    """
    if not broker.startswith(KAFKA_SCHEME):
        return FolderTopic(broker, name)
    address, _, query = broker.removeprefix(KAFKA_SCHEME).partition("?")
    return KafkaTopic(
        address,
        name,
        {**dict(parse_qsl(query, keep_blank_values=True)), **(settings or {})},
    )


def filter_by_topic(records: DataFrame, name: str) -> DataFrame:
    """Return the records that belong to the given topic."""
    return records.where(F.col("topic") == name)


def decode_records(records: DataFrame) -> DataFrame:
    """Decode each value into a ``line``, keeping its partition and offset. Invalid UTF-8 becomes U+FFFD."""
    line = F.make_valid_utf8(F.col("msg_value").cast("string"))
    return records.select("partition_no", "msg_offset", line.alias("line"))


def behavior_events(records: DataFrame, *, strict: bool = False) -> DataFrame:
    """Parse record values into typed behaviour events, ignoring records with a null value."""
    return BEHAVIOR_FORMAT.parse(
        decode_records(records.where(F.col("msg_value").isNotNull())), strict=strict
    )


def encode_records(lines: DataFrame, topic: str) -> DataFrame:
    """Encode each ``line`` as a record with a UTF-8 value and a null key."""
    return lines.select(
        F.lit(topic).alias("topic"),
        F.lit(None).cast("binary").alias("msg_key"),
        F.col("line").cast("binary").alias("msg_value"),
    )


def from_kafka_columns(kafka_df: DataFrame) -> DataFrame:
    """Map the columns of Spark's Kafka source to the record schema."""
    selected_df = kafka_df.select(
        "topic", "partition", "offset", "timestamp", "key", "value"
    )
    return selected_df.toDF(
        "topic", "partition_no", "msg_offset", "appended_at", "msg_key", "msg_value"
    )


def to_kafka_columns(records: DataFrame) -> DataFrame:
    """Map records to the schema expected by Spark's Kafka sink."""
    return records.select(
        "topic", F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
    )


def _validate_start_position(start: StartPosition) -> StartPosition:
    if start not in get_args(StartPosition):
        raise ValueError(
            f"the start position is one of {get_args(StartPosition)}, not {start!r}"
        )
    return start


def _get_latest_offsets(records: DataFrame) -> list[Sequence[int]]:
    return records.groupBy("partition_no").max("msg_offset").collect()


def _after(records: DataFrame, offsets: Sequence[Sequence[int]]) -> DataFrame:
    """Keep records after the given (partition, offset) pairs. Unlisted partitions are not filtered."""
    if not offsets:
        return records
    offset_by_partition = F.create_map(
        *[F.lit(value).cast("bigint") for pair in offsets for value in pair]
    )
    last_offset = F.try_element_at(
        offset_by_partition, F.col("partition_no").cast("bigint")
    )
    return records.where(last_offset.isNull() | (F.col("msg_offset") > last_offset))
