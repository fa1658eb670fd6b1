"""Text file sink."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from footfall.functions.text import BYTE_ORDER_MARK
from footfall.storage.files import Location


def write_lines(lines: DataFrame, path: str, *, files: int | None = None) -> int:
    """Overwrite ``path`` with one line per row of a single-column DataFrame, and return the row count.

    The count is observed during the write, and retried tasks are not double-counted.
    """
    Location(lines.sparkSession, path).check_replaceable()
    observation = Observation()
    output_df = lines.repartition(files) if files else lines
    save_lines(
        output_df.observe(observation, F.count("*").alias("rows")), path, "overwrite"
    )
    return observation.get["rows"]


def save_lines(lines: DataFrame, path: str, mode: str) -> None:
    """Write a single-column DataFrame as text files so that every line round-trips unchanged.

    Each task writes one file. If its first line starts with U+FEFF, an extra BOM is prepended for readers to strip.
    """
    line = lines[0]
    is_first = F.monotonically_increasing_id() == F.shiftleft(
        F.spark_partition_id().cast("bigint"), 33
    )
    escaped = F.when(
        is_first & line.startswith(BYTE_ORDER_MARK),
        F.concat(F.lit(BYTE_ORDER_MARK), line),
    ).otherwise(line)
    lines.select(escaped.alias("line")).write.mode(mode).option(
        "maxRecordsPerFile", 0
    ).text(path)
