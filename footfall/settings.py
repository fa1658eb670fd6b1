"""Tuning settings read from the Spark session config. They do not affect results unless noted."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import SparkSession

from footfall.session import is_local

MIB = 1 << 20
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class Setting:
    """An integer session setting with a default."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the session's configured value, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Minimum row count for splitting a hot key, regardless of its share of the input.
HOT_KEY_ROWS = Setting("spark.footfall.hotKeyRows", 50_000)

# Approximate maximum rows per sort or aggregation task, for steps that choose their own task count.
TASK_ROWS = Setting("spark.footfall.taskRows", 500_000)

# Maximum uncompressed size of a table that is broadcast to the executors.
BROADCAST_BYTES = Setting("spark.footfall.broadcastBytes", 32 * MIB)

# Maximum files per micro-batch in a streaming job; 0 means no limit. Like the trigger interval, this shifts
# batch boundaries, so it can change which rows a job with a watermark treats as late.
MAX_FILES_PER_TRIGGER = Setting("spark.footfall.maxFilesPerTrigger", 0)


def get_parallelism(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, or the number of cores if unset.

    On a cluster, executors may still be starting, so the fallback is at least Spark's default partition count.
    """
    shuffle_partitions = spark.conf.get(SHUFFLE_PARTITIONS, None)
    cores = spark.sparkContext.defaultParallelism
    if shuffle_partitions:
        return int(shuffle_partitions)
    return (
        cores
        if is_local(spark)
        else max(cores, int(spark.conf.get(SHUFFLE_PARTITIONS)))
    )


def estimate_task_count(spark: SparkSession, row_count: float) -> int:
    """Estimate the number of tasks needed to sort or aggregate ``row_count`` rows."""
    return math.ceil(row_count / TASK_ROWS.of(spark))
