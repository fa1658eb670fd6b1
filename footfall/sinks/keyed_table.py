"""A merge-on-read table with one current row per key, stored as plain Parquet.

An upsert writes only the changed rows to a new directory, and readers select the latest row per key. A directory
is committed once its ``_SUCCESS`` marker exists, so an interrupted upsert leaves the table unchanged. Tiered
compaction merges every 16 batches into one directory, then every 256, and so on, to limit read amplification.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.joins import lookup_join
from footfall.storage.files import Location
from footfall.storage.scratch import store_with_metrics

BATCHES_PER_COMPACTION = 16


class KeyedTable:
    """A table deduplicated on ``keys``, keeping the row with the highest ``version`` (the batch ID by default).

    Files are sorted by the first key to enable data skipping on range lookups. If lookups use scattered keys,
    set ``buckets`` to sort files by a hash bucket of the keys instead.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        *,
        version: str = "_batch_id",
        buckets: int = 0,
    ):
        self.spark = spark
        self.location = Location(spark, path)
        self.keys = list(keys)
        self.version = version
        self.buckets = buckets
        self._sorted_by = "_bucket" if buckets else self.keys[0]
        self._written: set[str] = set()

    def upsert(self, rows: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Upsert ``rows``, which must be unique per key, and return them read back from storage.

        ``batch_id`` defaults to the next batch. Replaying a batch is idempotent.
        """
        if batch_id is None:
            batch_id = max(
                (_parse_batch_range(name).stop for name in self._current()), default=0
            )
        self._compact(batch_id)
        batch_df = rows.withColumn("_batch_id", F.lit(batch_id).cast("bigint"))
        if self.buckets:
            batch_df = batch_df.withColumn("_bucket", self._bucket())
        return self.spark.read.schema(rows.schema).parquet(
            self._write(batch_df, range(batch_id, batch_id + 1))
        )

    def exists(self, before: int | None = None) -> bool:
        """Return whether any batch is committed, considering only batches earlier than ``before`` if given."""
        return bool(self._current(before))

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding batch ``before``."""
        dir_names = self._current(before)
        return self._newest(self._scan(dir_names), dir_names).drop(
            "_batch_id", "_bucket"
        )

    def matching(
        self, lookup_df: DataFrame, before: int
    ) -> tuple[DataFrame, DataFrame]:
        """Materialize ``lookup_df`` and return it with the matching rows from the snapshot preceding batch ``before``.

        ``lookup_df`` should have few rows per key. The scan is pruned to its key range or buckets, and only
        matching rows are deduplicated by version.
        """
        dir_names = self._current(before)
        first_key = F.col(self.keys[0])
        if self.buckets:
            lookup_table, (bucket_ids,) = store_with_metrics(
                lookup_df, F.collect_set(self._bucket())
            )
            pruning_filter = F.expr(
                f"_bucket in ({', '.join(map(str, bucket_ids)) or 'null'})"
            )
        else:
            lookup_table, key_bounds = store_with_metrics(
                lookup_df, F.min(first_key), F.max(first_key)
            )
            pruning_filter = first_key.between(*key_bounds)
        matched_df = lookup_join(
            self._scan(dir_names).where(pruning_filter),
            lookup_table,
            self.keys,
            "left_semi",
        )
        return lookup_table.rows, self._newest(matched_df, dir_names).drop(
            "_batch_id", "_bucket"
        )

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")

    def _scan(self, dir_names: list[str]) -> DataFrame:
        if not dir_names:
            raise FileNotFoundError(f"nothing is stored in {self.location.path}")
        return self.spark.read.parquet(
            *[(self.location / name).path for name in dir_names]
        )

    def _newest(self, rows: DataFrame, dir_names: list[str]) -> DataFrame:
        if len(dir_names) == 1:
            return rows
        value_columns = [column for column in rows.columns if column not in self.keys]
        latest_df = rows.groupBy(*self.keys).agg(
            F.max_by(F.struct(*value_columns), self.version).alias("_row")
        )
        return latest_df.select(*self.keys, "_row.*").select(*rows.columns)

    def _current(self, before: int | None = None) -> list[str]:
        """Return the minimal list of committed directories covering each batch exactly once, oldest first."""
        active_dirs, next_batch_id = [], 0
        for name in sorted(
            self.location.names(),
            key=lambda name: (
                _parse_batch_range(name).start,
                -len(_parse_batch_range(name)),
            ),
        ):
            batches = _parse_batch_range(name)
            is_candidate = (
                batches
                and batches.start >= next_batch_id
                and (before is None or batches.stop <= before)
            )
            if is_candidate and (self.location / name / "_SUCCESS").exists():
                active_dirs.append(name)
                next_batch_id = batches.stop
        return active_dirs

    def _write(self, rows: DataFrame, batches: range) -> str:
        name = f"{batches.start}-{batches.stop}-{uuid.uuid4().hex}"
        writer = rows.sortWithinPartitions(self._sorted_by).write
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet((self.location / name).path)
        self._written.add(name)
        return (self.location / name).path

    def _compact(self, batch_id: int) -> None:
        batch_count = 1
        while batch_id and batch_id % (batch_count * BATCHES_PER_COMPACTION) == 0:
            batch_count *= BATCHES_PER_COMPACTION
        if batch_count == 1:
            return
        # Delete directories superseded by the previous compaction; they were retained for in-flight readers.
        for name in self._written.difference(self._current()):
            (self.location / name).remove()
            self._written.remove(name)
        batches = range(batch_id - batch_count, batch_id)
        source_dirs = [
            name
            for name in self._current(batch_id)
            if _parse_batch_range(name).start in batches
        ]
        if len(source_dirs) > 1:
            self._write(self._newest(self._scan(source_dirs), source_dirs), batches)


def _parse_batch_range(dir_name: str) -> range:
    """Parse the batch ID range from a directory name, returning an empty range if the name does not match."""
    match = re.fullmatch(r"(\d+)-(\d+)-\w+", dir_name)
    return range(int(match[1]), int(match[2])) if match else range(0)
