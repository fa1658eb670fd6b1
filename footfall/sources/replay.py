"""Replay stored tables as file or streaming input for jobs, without modifying any rows."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.sinks.text import save_lines
from footfall.sources.tables import SCHEMAS, read_table
from footfall.sources.topics import BEHAVIOR_TOPIC, RECORD_TABLE, filter_by_topic
from footfall.storage.scratch import create_scratch_folder

DELIVERIES = 2

# Arrival timestamp column per table. Tables not listed here use ``seq`` for arrival order.
ARRIVAL_TIME_COLUMNS = {RECORD_TABLE: "appended_at", "text_feed": "received_at"}


def replay_files(spark: SparkSession, data_dir: str, name: str) -> str:
    """Write a stored table's lines to text files and return the output directory."""
    replay_dir = create_scratch_folder(spark, name)
    save_lines(read_table(spark, data_dir, name).select("line"), replay_dir, "append")
    return replay_dir


def replay_stream(
    spark: SparkSession, data_dir: str, name: str, deliveries: int = DELIVERIES
) -> Iterator[DataFrame]:
    """Replay a stored table as a file stream in arrival order, yielding the stream after each batch is written.

    The arrival column's range is split into ``deliveries`` equal intervals, one per micro-batch, so batch
    boundaries depend only on the data, not on the file layout or the cluster. More batches keep a job's state
    smaller, and let a job with a watermark drop more of the late rows that a live run would have dropped.
    """
    replay_dir = create_scratch_folder(spark, name)
    for batch_df in _iter_deliveries(spark, data_dir, name, deliveries):
        batch_df.write.mode("append").parquet(replay_dir)
        yield spark.readStream.schema(SCHEMAS[name]).parquet(replay_dir)


def replay_lines(
    spark: SparkSession, data_dir: str, name: str, deliveries: int = DELIVERIES
) -> Iterator[DataFrame]:
    """Replay a table of raw lines as a text file stream, batched as in ``replay_stream``."""
    replay_dir = create_scratch_folder(spark, name)
    for batch_df in _iter_deliveries(spark, data_dir, name, deliveries):
        save_lines(batch_df.select("line"), replay_dir, "append")
        yield spark.readStream.text(replay_dir).toDF("line")


def replay_topic(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> Iterator[DataFrame]:
    """Replay the behaviour topic's stored records using ``replay_stream``."""
    for records in replay_stream(spark, data_dir, RECORD_TABLE, deliveries):
        yield filter_by_topic(records, BEHAVIOR_TOPIC)


def _iter_deliveries(
    spark: SparkSession, data_dir: str, name: str, deliveries: int
) -> Iterator[DataFrame]:
    """Yield one DataFrame per batch. Range filters are pushed down to the scan, so the table is never shuffled."""
    if deliveries < 1:
        raise ValueError(f"a replay takes at least one delivery, not {deliveries}")
    df = read_table(spark, data_dir, name)
    arrival = F.col(ARRIVAL_TIME_COLUMNS.get(name, "seq"))
    to_number, from_number = (
        (F.unix_micros, F.timestamp_micros)
        if name in ARRIVAL_TIME_COLUMNS
        else (F.lit, F.lit)
    )
    lower, upper = (
        bound or 0
        for bound in df.agg(
            to_number(F.min(arrival)), to_number(F.max(arrival))
        ).first()
    )
    boundaries = {
        lower + (upper + 1 - lower) * i // deliveries for i in range(deliveries + 1)
    }
    for start, stop in pairwise(sorted(boundaries)):
        yield df.where(
            arrival.between(from_number(F.lit(start)), from_number(F.lit(stop - 1)))
        )
