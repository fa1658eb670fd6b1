"""Parse raw lines into typed tables and quarantine invalid lines."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from footfall.commands import command
from footfall.functions.clock import day_number, format_day
from footfall.sinks.tables import replace_table
from footfall.sources.lines import (
    ACCESS_FORMAT,
    BEHAVIOR_FORMAT,
    MEMBER_FORMAT,
    LineFormat,
)
from footfall.sources.tables import read_table
from footfall.sources.text import read_lines
from footfall.storage.files import Location
from footfall.storage.scratch import create_scratch_folder

logger = logging.getLogger(__name__)

RAW_TABLES = {
    "behavior_lines": BEHAVIOR_FORMAT,
    "access_lines": ACCESS_FORMAT,
    "member_lines": MEMBER_FORMAT,
}


class InvalidLinesError(ValueError):
    """Raised in strict mode when an input line fails format validation."""


def ingest_lines(
    lines: DataFrame, line_format: LineFormat, path: str, *, strict: bool = False
) -> DataFrame:
    """Replace ``path/part=events`` with the valid lines, by day, and ``path/part=quarantine`` with the rest.

    Both are written in one pass. With ``strict``, the lines are checked first, and an invalid one stops the
    run before anything is replaced. Returns the events as read back.
    """
    if strict and (invalid_row := line_format.rejected(lines).first()):
        raise InvalidLinesError(
            f"invalid {line_format.name} line ({invalid_row.reason}): {invalid_row.line}"
        )
    is_valid = F.col("reason").isNull()
    observation = Observation()
    classified_lines = line_format.check(lines).withColumns(
        {
            "line": F.when(~is_valid, F.col("line")),
            "event_time_ms": F.when(is_valid, F.col("ts_s") * 1000),
            "part": F.when(is_valid, "events").otherwise("quarantine"),
            "day_utc": F.when(is_valid, format_day(day_number("ts_s"))).otherwise(
                "unknown"
            ),
        }
    )
    output_table = replace_table(
        classified_lines.observe(observation, F.count("reason").alias("refused")),
        path,
        "part",
        "day_utc",
    )
    logger.info("quarantined %s %s lines", observation.get["refused"], line_format.name)
    return output_table.where(F.col("part") == "events").drop("line", "reason", "part")


def quarantine_lines(tables: Mapping[str, DataFrame], path: str) -> DataFrame:
    """Overwrite ``path/quarantine`` with invalid lines and write counts by source and reason to ``path/totals.json``."""
    rejected_dfs = [
        RAW_TABLES[source]
        .rejected(lines)
        .select(F.lit(source).alias("source"), "seq", "line", "reason")
        for source, lines in tables.items()
    ]
    quarantine = replace_table(
        reduce(DataFrame.union, rejected_dfs), f"{path}/quarantine"
    )
    rejection_counts = [
        row.asDict()
        for row in sorted(quarantine.groupBy("source", "reason").count().collect())
    ]
    Location(quarantine.sparkSession, f"{path}/totals.json").write_json(
        rejection_counts
    )
    logger.info("quarantined lines: %s", rejection_counts)
    return quarantine


@command
def ingest_behavior_files(
    spark: SparkSession, input_path: str, table_path: str, *, strict: bool = False
) -> DataFrame:
    """Ingest behaviour text files into the typed event table and quarantine invalid lines."""
    return ingest_lines(
        read_lines(spark, input_path), BEHAVIOR_FORMAT, table_path, strict=strict
    )


@command
def ingest_access_files(
    spark: SparkSession, input_path: str, table_path: str, *, strict: bool = False
) -> DataFrame:
    """Ingest access log files into the typed request table and quarantine invalid lines."""
    return ingest_lines(
        read_lines(spark, input_path), ACCESS_FORMAT, table_path, strict=strict
    )


@command
def ingest_behavior(
    spark: SparkSession,
    data_dir: str,
    *,
    table_path: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Ingest the stored raw behaviour lines into the typed event table and quarantine invalid lines."""
    lines = read_table(spark, data_dir, "behavior_lines")
    events = ingest_lines(
        lines,
        BEHAVIOR_FORMAT,
        table_path or create_scratch_folder(spark, "events"),
        strict=strict,
    )
    return events.select(
        "seq", "user_id", "item_id", "category_id", "behavior", "ts_s", "event_time_ms"
    )


@command
def ingest_access_log(
    spark: SparkSession,
    data_dir: str,
    *,
    table_path: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Ingest the stored access log lines into the typed request table and quarantine invalid lines."""
    lines = read_table(spark, data_dir, "access_lines")
    requests = ingest_lines(
        lines,
        ACCESS_FORMAT,
        table_path or create_scratch_folder(spark, "requests"),
        strict=strict,
    )
    return requests.select("seq", "ip", "user_id", "event_time_ms", "method", "url")


@command
def rejected_lines(
    spark: SparkSession, data_dir: str, *, table_path: str | None = None
) -> DataFrame:
    """List every stored raw line that fails validation, with its source and rejection reason."""
    tables = {source: read_table(spark, data_dir, source) for source in RAW_TABLES}
    return quarantine_lines(
        tables, table_path or create_scratch_folder(spark, "rejected")
    )
