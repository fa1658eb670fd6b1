"""Top-N ranking per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_n(
    df: DataFrame, groups: Sequence[str], score: str, key: str, n: int
) -> DataFrame:
    """Return each group's ``n`` highest-scoring rows with a 1-based ``rank``. Ties are broken by ascending key.

    Spark applies the limit in every task before the shuffle, so a group of any size shuffles at most ``n`` rows
    per task. This holds for ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, 1,000 by default.
    """
    if n < 1:
        raise ValueError(f"a ranking needs at least one place, not {n}")
    window = Window.partitionBy(*groups).orderBy(F.desc(score), key)
    return df.withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= n)
