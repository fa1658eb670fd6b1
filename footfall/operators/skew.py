"""Data skew handling: detect and salt hot keys, and scale partition counts to keep tasks small."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.settings import HOT_KEY_ROWS, get_parallelism, estimate_task_count
from footfall.storage.sizes import quoted_col

# Expected sample size for a key at the hot-key threshold, which keeps the estimate within about 10%.
SAMPLED_ROWS_PER_HOT_KEY = 500


@dataclass(frozen=True)
class KeySkewStats:
    """Estimated total and hot-key row counts. ``is_hot`` is a predicate for the hot keys, or None if there are none."""

    rows: float
    hot_rows: float
    is_hot: Column | None


def estimate_key_skew(
    df: DataFrame, keys: Sequence[str], min_rows: int | None = None
) -> KeySkewStats:
    """Estimate the row count of ``df`` and detect its hot keys. A total below ``min_rows`` is reported as zero.

    A key is hot if it has at least ``min_rows`` rows (by default the session's setting) and exceeds either the average
    shuffle partition size or the target task size, so there are fewer hot keys than tasks. Counts are estimated from a
    sample. The estimate only selects between exact plans; every row is processed either way.
    """
    spark = df.sparkSession
    min_rows = min_rows or HOT_KEY_ROWS.of(spark)
    num_partitions = get_parallelism(spark)
    fraction = min(1.0, SAMPLED_ROWS_PER_HOT_KEY / min_rows)
    sampled = (
        df.select(*keys)
        .sample(fraction, seed=0)
        .select(_hash_keys(keys).alias("digest"))
    )
    key_counts = (
        sampled.rollup("digest").count().where(F.col("count") >= min_rows * fraction)
    )
    key_counts = key_counts.orderBy(F.desc("count"), "digest")
    top_counts = dict(key_counts.take(num_partitions))
    total = top_counts.get(None, 0)
    num_tasks = max(num_partitions, estimate_task_count(spark, total / fraction))
    if (
        len(top_counts) == num_partitions < num_tasks
        and min(top_counts.values()) * num_tasks > total
    ):
        top_counts = dict(key_counts.take(num_tasks))
    hot_counts = {
        digest: count
        for digest, count in top_counts.items()
        if digest is not None and count * num_tasks > total
    }
    return KeySkewStats(
        total / fraction,
        sum(hot_counts.values()) / fraction,
        _hash_keys(keys).isin(list(hot_counts)) if hot_counts else None,
    )


def hot_key_predicate(
    df: DataFrame, keys: Sequence[str], min_rows: int | None = None
) -> Column | None:
    """Return a predicate matching the hot keys detected by ``estimate_key_skew``, or None if there are none."""
    return estimate_key_skew(df, keys, min_rows).is_hot


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], row_count: float
) -> DataFrame:
    """Repartition by key ahead of per-key sorts and aggregations, sizing partitions for ``row_count`` total rows.

    Spark coalesces shuffle partitions by compressed size, down to one per core, so task size would grow with the
    input. This scales the partition count instead. Input that fits into one task per core is returned unchanged.
    """
    spark = df.sparkSession
    num_partitions = estimate_task_count(spark, row_count)
    if num_partitions <= min(
        get_parallelism(spark), spark.sparkContext.defaultParallelism
    ):
        return df
    return df.repartition(num_partitions, *keys)


def row_salt_hash(df: DataFrame) -> Column:
    """Return a row hash for salting hot keys. Unlike a random number, it is stable across task retries.

    The partition ID keeps duplicate rows from all getting the same salt. Maps are skipped as Spark cannot hash them.
    """
    hashable_cols = [
        quoted_col(name) for name, data_type in df.dtypes if "map<" not in data_type
    ]
    return F.xxhash64(F.spark_partition_id(), *hashable_cols)


@dataclass(frozen=True)
class Salt:
    """An extra join key, ``name``, that splits one side's hot keys into ``ways`` salt buckets."""

    name: str
    is_hot: Column
    ways: int

    def scatter(self, df: DataFrame) -> DataFrame:
        """Assign a salt value to each hot-key row. Other rows get 0."""
        salt_value = F.pmod(row_salt_hash(df), F.lit(self.ways)).cast("int")
        return df.withColumn(self.name, F.when(self.is_hot, salt_value).otherwise(0))

    def copy(self, df: DataFrame) -> DataFrame:
        """Replicate the hot-key rows on the other side of the join, once per salt value."""
        max_salt = F.when(self.is_hot, self.ways - 1).otherwise(0)
        return df.withColumn(self.name, F.explode(F.sequence(F.lit(0), max_salt)))


def _hash_keys(keys: Sequence[str]) -> Column:
    """Hash the keys as strings, so that an int on one side of a join matches a bigint on the other."""
    return F.xxhash64(*[F.col(key).cast("string") for key in keys])
