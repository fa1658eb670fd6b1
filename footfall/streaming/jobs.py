"""Streaming job lifecycle (start, resume, finish) and base classes for append, windowed and upsert output."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from footfall.session import apply_missing_settings
from footfall.settings import SHUFFLE_PARTITIONS, get_parallelism
from footfall.sinks.console import print_rows
from footfall.sinks.keyed_table import KeyedTable
from footfall.sinks.tables import read_batches, write_batch
from footfall.sources.lines import LINE_COUNTS
from footfall.storage.files import Location
from footfall.storage.scratch import create_scratch_folder, scratch_scope

logger = logging.getLogger(__name__)

# Termination mode: "stopped" runs until the job is stopped, "idle" processes the available input,
# and "end" also treats the input as complete and flushes any pending state.
Until = Literal["stopped", "idle", "end"]

TRIGGER_INTERVAL_S = 2

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class StreamJob(ABC):
    """A streaming job that resumes from the state under ``path``, which defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = path or create_scratch_folder(spark, "stream")
        self.checkpoint_path = f"{self.path}/checkpoint"
        self.result_path = f"{self.path}/result"
        self.skipped_lines = 0
        self.late_rows = 0

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the stream writer for this input, without a checkpoint location or trigger."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return all output written so far."""

    def finish(self) -> None:
        """Flush pending results at the end of the input. A no-op by default, as most jobs buffer nothing."""

    def start(
        self, stream: DataFrame, interval_s: int = TRIGGER_INTERVAL_S
    ) -> StreamingQuery:
        """Process the input in the background, one micro-batch per interval."""
        return self._start(stream, processingTime=f"{interval_s} seconds")

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available input, then stop."""
        self._await(self._start(stream, availableNow=True))

    def run(
        self,
        stream: DataFrame,
        until: Until = "stopped",
        interval_s: int = TRIGGER_INTERVAL_S,
    ) -> DataFrame | None:
        """Run on a live source and return the result, or None if no input has ever arrived."""
        if until == "stopped":
            self._await(self.start(stream, interval_s))
        else:
            self.catch_up(stream)
        if self.last_batch_id() is None:
            return None
        if until == "end":
            self.finish()
        return self.result()

    def replay(self, streams: Iterable[DataFrame]) -> DataFrame:
        """Process each stream from ``replay_stream``, flush pending state and return the result."""
        # No-data micro-batches are unnecessary: closed windows are emitted by the next batch or the final flush.
        with _temporary_defaults(
            self.spark, {"spark.sql.streaming.noDataMicroBatches.enabled": False}
        ):
            for stream in streams:
                self.catch_up(stream)
        self.finish()
        return self.result()

    def pin(self, **parameters: int) -> None:
        """Persist the parameters that the job's state depends on. Raise ``ValueError`` if they differ on resume."""
        params_file = Location(self.spark, f"{self.path}/parameters.json")
        if self.last_batch_id() is None:
            params_file.write_json(parameters)
        elif params_file.read_json() != parameters:
            raise ValueError(
                f"{self.path} was started with {params_file.read_json()}; use a new folder for {parameters}"
            )

    def count_late(self, row_count: int | None) -> None:
        """Count and log late rows that were dropped from one or more of their windows."""
        if row_count:
            logger.warning(
                "%s rows came too late for a window and were left out of it", row_count
            )
            self.late_rows += row_count

    def last_batch_id(self) -> int | None:
        """Return the ID of the last committed micro-batch, or None if there is none."""
        commits = Location(self.spark, f"{self.checkpoint_path}/commits").names()
        return max((int(name) for name in commits if name.isdigit()), default=None)

    def _start(self, stream: DataFrame, **trigger: str | bool) -> StreamingQuery:
        with _temporary_defaults(self.spark, _get_state_store_settings(self.spark)):
            return (
                self.writer(stream)
                .trigger(**trigger)
                .start(checkpointLocation=self.checkpoint_path)
            )

    def _await(self, query: StreamingQuery) -> None:
        """Wait for the query to terminate, accumulating skipped-line and late-row counts from its progress."""
        last_counted_id, terminated = -1, False
        try:
            while not terminated:
                terminated = query.awaitTermination(10)
                for progress in query.recentProgress:
                    if progress.numInputRows and progress.batchId > last_counted_id:
                        self._count(progress)
                        last_counted_id = progress.batchId
        finally:
            query.stop()

    def _count(self, progress: StreamingQueryProgress) -> None:
        counts = progress.observedMetrics.get(LINE_COUNTS)
        if counts and counts["skipped"]:
            logger.info("skipped %s of %s lines", counts["skipped"], counts["lines"])
            self.skipped_lines += counts["skipped"]
        # Spark applies the watermark after pre-aggregating a batch, so each late group counts as one row.
        self.count_late(
            sum(
                operator.numRowsDroppedByWatermark
                for operator in progress.stateOperators
            )
        )


class MicroBatchJob(StreamJob):
    """A job that writes its output with ``foreachBatch``. By default, rows are appended to the result.

    Spark retries interrupted micro-batches, so ``write`` must be idempotent.
    """

    output_mode = "append"
    print_label: str | None = None

    @abstractmethod
    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of ``transform`` output. ``batch_df`` should be evaluated only once."""
        self.show(write_batch(batch_df, self.result_path, batch_id))

    def printing(self, label: str | None) -> MicroBatchJob:
        """Also print output rows to the console, prefixed with ``label``. Pass None to disable printing."""
        self.print_label = label
        return self

    def show(self, output_df: DataFrame) -> None:
        """Print rows sorted by the first column, if console output is enabled."""
        if self.print_label is not None:
            print_rows(output_df.orderBy(output_df.columns[0]), self.print_label)

    def result(self) -> DataFrame:
        return read_batches(self.spark, self.result_path)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._write_scoped)
        )

    def _write_scoped(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            self.write(batch_df, batch_id)


class WindowJob(MicroBatchJob):
    """Appends each window of a watermarked aggregation once, when it closes and Spark evicts its state.

    ``transform`` must end in a single aggregate named ``count``. Its state then equals its result,
    so ``finish`` can read windows that the watermark will never close directly from the state store.
    """

    @abstractmethod
    def label(self, windows: DataFrame) -> DataFrame:
        """Format closed windows for output."""

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        super().write(self.label(batch_df), batch_id)

    def finish(self) -> None:
        """Flush open windows as the next batch, which is overwritten if more input arrives."""
        state_df = self.spark.read.format("statestore").load(self.checkpoint_path)
        self.write(state_df.select("key.*", "value.*"), self.last_batch_id() + 1)


class UpsertJob(MicroBatchJob):
    """Maintains the result table of a streaming aggregation by upserting the rows changed in each micro-batch."""

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        path: str | None,
        aggregate: Callable[[DataFrame], DataFrame],
        keys: Sequence[str],
    ):
        super().__init__(spark, path)
        self.aggregate = aggregate
        self.table = KeyedTable(spark, self.result_path, keys)

    def transform(self, stream: DataFrame) -> DataFrame:
        return self.aggregate(stream)

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        self.show(self.table.upsert(batch_df, batch_id))

    def result(self) -> DataFrame:
        return self.table.read()


def _get_state_store_settings(spark: SparkSession) -> dict[str, str | int | bool]:
    """Return state store settings that use RocksDB to keep unbounded state off the JVM heap."""
    return {
        SHUFFLE_PARTITIONS: get_parallelism(spark),
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True,
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": False,
    }


@contextmanager
def _temporary_defaults(
    spark: SparkSession, wanted: Mapping[str, str | int | bool]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs, so queries started inside the block inherit them."""
    applied_keys = apply_missing_settings(spark, wanted)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
