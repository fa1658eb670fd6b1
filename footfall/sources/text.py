"""UTF-8 text sources: files and sockets."""

from __future__ import annotations

import logging
from collections.abc import Callable
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from footfall.functions.text import BYTE_ORDER_MARK
from footfall.operators.joins import lookup_join
from footfall.sources.lines import LineFormat, line_counts
from footfall.sources.tables import create_stream_reader
from footfall.storage.scratch import store_with_metrics

logger = logging.getLogger(__name__)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, directory or glob into ``file_name`` and ``line`` columns."""
    return spark.read.text(path).select(
        "_metadata.file_name", F.col("value").alias("line")
    )


def read_written_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read back each ``line`` exactly as it was passed to Spark's text writer, along with any partition columns.

    Spark's reader strips a leading byte order mark (U+FEFF). Affected files are detected by comparing the file size
    with the bytes read, and the BOM is restored on their first line.
    """
    text_df = spark.read.text(path, lineSep="\n")
    lines = text_df.select(
        "*", "_metadata.file_path", "_metadata.file_size", "_metadata.file_block_start"
    )
    positioned_df = lines.withColumn(
        "place", F.struct("file_block_start", F.monotonically_increasing_id())
    )
    file_stats = positioned_df.groupBy("file_path", "file_size").agg(
        F.sum(F.octet_length("value") + 1).alias("read_size"),
        F.min_by(F.struct(*text_df.columns), "place").alias("first"),
    )
    stripped = file_stats.where(F.col("read_size") < F.col("file_size")).select(
        "file_path", "first.*"
    )
    stripped, (stripped_count,) = store_with_metrics(stripped, F.count("*"))
    if stripped_count:
        matched, unmatched = (
            lookup_join(lines, stripped, stripped.rows.columns, how)
            for how in ("left_semi", "left_anti")
        )
        first_lines = stripped.rows.select(text_df.columns)
        restored = first_lines.withColumn(
            "value", F.concat(F.lit(BYTE_ORDER_MARK), "value")
        )
        text_df = (
            unmatched.select(text_df.columns)
            .union(matched.select(text_df.columns).exceptAll(first_lines))
            .union(restored)
        )
    return text_df.withColumnRenamed("value", "line")


def read_line_stream(spark: SparkSession, source: str) -> DataFrame:
    """Stream text from a directory or ``socket://HOST:PORT`` into a ``line`` column.

    The socket source is for testing only: it runs on a single node and cannot be replayed after a restart.
    """
    url = urlsplit(source)
    if url.scheme == "socket":
        return spark.readStream.load(
            format="socket", host=url.hostname, port=url.port
        ).toDF("line")
    return create_stream_reader(spark).text(source).select(F.col("value").alias("line"))


def read_ordered_line_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream each ``line`` from a directory, with a ``place`` sort key that orders files and their blocks."""
    sort_key = F.struct(
        "_metadata.file_modification_time",
        "_metadata.file_path",
        "_metadata.file_block_start",
    )
    return (
        create_stream_reader(spark)
        .text(path)
        .select(sort_key.alias("place"), F.col("value").alias("line"))
    )


def summarize_files(
    spark: SparkSession,
    path: str,
    line_format: LineFormat,
    summarize: Callable[[DataFrame], DataFrame],
    *,
    strict: bool = False,
) -> DataFrame:
    """Parse text files, materialize the result of ``summarize`` and log the number of skipped lines."""
    lines = read_lines(spark, path)
    observation = Observation()
    parsed_df = line_format.parse(lines, strict=strict, counts=observation)
    summary, (row_count,) = store_with_metrics(summarize(parsed_df), F.count("*"))
    # When a result is empty, Spark prunes the upstream stages along with their observed metrics.
    counts = (
        observation.get
        if row_count
        else line_format.check(lines).agg(*line_counts()).first()
    )
    logger.info(
        "skipped %s of %s %s lines",
        counts["skipped"],
        counts["lines"],
        line_format.name,
    )
    return summary.rows
