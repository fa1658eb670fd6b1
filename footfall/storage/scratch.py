"""Working folders under ``spark.checkpoint.dir``, and intermediate results kept in them.

An intermediate result is a Parquet table on shared storage. It outlives any executor, ends the lineage
of the rows that it holds and has a size that can be measured.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from footfall.session import is_local
from footfall.storage.files import Location
from footfall.storage.sizes import total_bytes

_scoped_locations: ContextVar[list[Location] | None] = ContextVar(
    "made_in_scope", default=None
)


@dataclass(frozen=True)
class StoredTable:
    """A DataFrame with its storage location and, if measured at write time, its estimated in-memory size."""

    rows: DataFrame
    location: Location
    written_bytes: int | None = None

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> StoredTable:
        """Open the Parquet table at ``path``."""
        return cls(spark.read.parquet(path), Location(spark, path))

    def renamed(self, column_mapping: dict[str, str]) -> StoredTable:
        """Return a copy with renamed columns, so the table can be joined a second time."""
        return replace(self, rows=self.rows.withColumnsRenamed(column_mapping))

    def memory_bytes(self) -> int:
        """Return the estimated in-memory size, scanning the table if it was not measured at write time."""
        return (
            self.rows.agg(total_bytes(self.rows)).first()[0]
            if self.written_bytes is None
            else self.written_bytes
        )


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local sessions fall back to a temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="footfall-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a directory that is deleted when the enclosing ``scratch_scope`` exits, or else on application exit."""
    scratch_dir = Location(
        spark, f"{get_shared_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    )
    scratch_dir.make_folder()
    scratch_dir.remove_on_exit()
    scoped_dirs = _scoped_locations.get()
    if scoped_dirs is not None:
        scoped_dirs.append(scratch_dir)
    return scratch_dir.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Clean up scratch directories created inside the block, so they do not accumulate in long-running jobs."""
    scoped_dirs: list[Location] = []
    token = _scoped_locations.set(scoped_dirs)
    try:
        yield
    finally:
        _scoped_locations.reset(token)
        for scratch_dir in scoped_dirs:
            scratch_dir.remove()


def store(df: DataFrame) -> StoredTable:
    """Materialize ``df`` in a scratch directory and record its size."""
    return store_with_metrics(df)[0]


def store_with_metrics(
    df: DataFrame, *aggregates: Column
) -> tuple[StoredTable, list[Any]]:
    """Like ``store``, but also collect ``aggregates`` as observed metrics during the write to avoid a second job."""
    observation = Observation()
    metric_cols = [
        expr.alias(f"measure_{index}")
        for index, expr in enumerate([total_bytes(df), *aggregates])
    ]
    table = _write(df.observe(observation, *metric_cols))
    size_bytes, *metrics = observation.get.values()
    return replace(table, written_bytes=size_bytes), metrics


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch storage and read it back. Use this to avoid recomputing an expensive result."""
    return _write(df).rows


def _write(df: DataFrame) -> StoredTable:
    spark = df.sparkSession
    path = create_scratch_folder(spark, "rows")
    df.write.mode("append").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(path)
    return StoredTable(
        spark.read.schema(df.schema).parquet(path), Location(spark, path)
    )
