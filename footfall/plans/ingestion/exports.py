"""Batch exports to text files and message topics."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.commands import command
from footfall.functions.text import delimited_line
from footfall.plans.events import read_events
from footfall.sinks.text import write_lines
from footfall.sources.lines import BEHAVIOR_FORMAT
from footfall.sources.replay import replay_files
from footfall.sources.text import read_lines
from footfall.sources.topics import BEHAVIOR_TOPIC, open_topic
from footfall.storage.scratch import create_scratch_folder

logger = logging.getLogger(__name__)


def export_events(events: DataFrame, path: str, *, files: int | None = None) -> int:
    """Overwrite ``path`` with the events as delimited behaviour lines and return the number of rows written."""
    line = delimited_line(*[field.name for field in BEHAVIOR_FORMAT.fields])
    rows_written = write_lines(events.select(line.alias("line")), path, files=files)
    logger.info("exported %s events to %s", rows_written, path)
    return rows_written


@command
def export_text_counted(
    spark: SparkSession,
    data_dir: str,
    *,
    export_path: str | None = None,
    files: int | None = None,
) -> DataFrame:
    """Export shop events as text and return the exported lines with the row count recorded during the write."""
    path = export_path or create_scratch_folder(spark, "export")
    rows_written = export_events(read_events(spark, data_dir), path, files=files)
    return read_lines(spark, path).select(
        "line", F.lit(rows_written).cast("bigint").alias("rows_counted")
    )


@command
def publish_files(
    spark: SparkSession, input_path: str, broker: str, *, topic: str = BEHAVIOR_TOPIC
) -> None:
    """Publish each line of the input text files to a topic, unchanged and without a message key."""
    open_topic(broker, topic).send(read_lines(spark, input_path))


@command
def publish_file_to_topic(
    spark: SparkSession,
    data_dir: str,
    *,
    broker: str | None = None,
    topic: str = BEHAVIOR_TOPIC,
) -> DataFrame:
    """Replay the stored raw behaviour lines to a topic, then count the topic's records by message value."""
    broker = broker or create_scratch_folder(spark, "records")
    publish_files(
        spark, replay_files(spark, data_dir, "behavior_lines"), broker, topic=topic
    )
    records = open_topic(broker, topic).read(spark)
    line = F.col("msg_value").cast("string").alias("line")
    return records.groupBy("topic", line).agg(F.count("*").alias("records"))
