"""Reader for lookup files supplied with a job."""

from __future__ import annotations

from pathlib import PurePosixPath

from pyspark.sql import SparkSession

from footfall.storage.files import Location
from footfall.storage.scratch import StoredTable

READ_OPTIONS = {
    "parquet": {},
    "json": {"mode": "FAILFAST"},
    "csv": {"mode": "FAILFAST", "header": "true", "escape": '"', "multiLine": "true"},
}


def read_side_file(spark: SparkSession, path: str, schema: str) -> StoredTable:
    """Read a ``.parquet``, ``.json`` (JSON Lines) or ``.csv`` (with a header) file for ``lookup_join``."""
    file_format = PurePosixPath(path).suffix.removeprefix(".")
    if file_format not in READ_OPTIONS:
        raise ValueError(
            f"a side file must be one of {', '.join(READ_OPTIONS)}: {path}"
        )
    df = spark.read.load(path, file_format, schema, **READ_OPTIONS[file_format])
    return StoredTable(df, Location(spark, path))
