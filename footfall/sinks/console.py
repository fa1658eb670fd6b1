"""Console sink for human-readable output."""

from __future__ import annotations

from pyspark.sql import DataFrame


def print_rows(df: DataFrame, label: str | None = None) -> None:
    """Print each row as comma-separated values, prefixed with ``label> `` if a label is given.

    Rows are fetched to the driver one partition at a time. Use this for summaries; write large results to files.
    """
    prefix = f"{label}> " if label else ""
    for row in df.toLocalIterator():
        print(prefix + ",".join("" if value is None else str(value) for value in row))
