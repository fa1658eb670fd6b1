"""Column expressions. All run inside the JVM and are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(col: Column | str) -> Column:
    """Convert a column name to a Column, as Spark's built-in functions do. Columns pass through unchanged."""
    return F.col(col) if isinstance(col, str) else col
