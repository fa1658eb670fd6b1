"""State storage for rows that remain pending across micro-batches."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from footfall.storage.files import Location
from footfall.storage.scratch import store_with_metrics

# Number of incremental batch directories that accumulate before they are compacted into one.
LONGEST_CHAIN = 16


class PendingRowStore:
    """Persists the pending rows and the stream clock (maximum event time seen) after each micro-batch.

    Used by jobs that buffer rows until the global stream clock makes them ready, then process them together.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.location = Location(spark, path)
        self._written: set[int] = set()

    def save(self, batch_id: int, rows: DataFrame, clock: int | None) -> None:
        """Save a full snapshot of the rows that are pending after this batch."""
        self._write(batch_id, batch_id, rows, F.lit(clock).cast("bigint"))

    def add(
        self,
        batch_id: int,
        rows: DataFrame,
        event_time: Column,
        filter_pending: Callable[[DataFrame], DataFrame],
        *aggregates: Column,
    ) -> list[Any]:
        """Append pending rows, advance the clock to their maximum ``event_time`` and return their ``aggregates``.

        Writes are incremental, so readers must filter out rows that are no longer pending. Earlier rows are
        periodically filtered with ``filter_pending`` and compacted.
        """
        prev_metadata = self._record(batch_id - 1)
        clock = F.greatest(F.max(event_time), F.lit(prev_metadata["clock"]))
        first_id = (
            batch_id if prev_metadata["clock"] is None else prev_metadata["first_id"]
        )
        if batch_id - first_id < LONGEST_CHAIN:
            return self._write(batch_id, first_id, rows, clock, *aggregates)
        metrics = self._write(batch_id, batch_id, rows, clock, *aggregates)
        filter_pending(self.before(batch_id)[0]).write.mode("append").parquet(
            f"{self.location.path}/{batch_id}"
        )
        return metrics

    def before(self, batch_id: int) -> tuple[DataFrame | None, int | None]:
        """Return the stored rows and clock at the start of this batch. Both are None until an event time is seen."""
        prev_metadata = self._record(batch_id - 1)
        if prev_metadata["clock"] is None:
            return None, None
        paths = [
            f"{self.location.path}/{prev_id}"
            for prev_id in range(prev_metadata["first_id"], batch_id)
        ]
        return (
            self.spark.read.schema(prev_metadata["schema"]).parquet(*paths),
            prev_metadata["clock"],
        )

    def clock_before(self, batch_id: int) -> int | None:
        """Return the clock at the start of this batch without loading the rows."""
        return self._record(batch_id - 1)["clock"]

    def _record(self, batch_id: int) -> dict[str, Any]:
        return (
            (self.location / f"{batch_id}/_record.json").read_json()
            if batch_id >= 0
            else {"clock": None}
        )

    def _write(
        self, batch_id: int, first_id: int, rows: DataFrame, *aggregates: Column
    ) -> list[Any]:
        """Write a batch's rows and metadata. The first aggregate must be the clock; the rest are returned."""
        batch_dir = self.location / str(batch_id)
        observation = Observation()
        observed_df = rows.observe(
            observation,
            *[expr.alias(str(index)) for index, expr in enumerate(aggregates)],
        )
        observed_df.write.mode("overwrite").parquet(batch_dir.path)
        clock, *metrics = observation.get.values()
        (batch_dir / "_record.json").write_json(
            {"clock": clock, "first_id": first_id, "schema": rows.schema.toDDL()}
        )
        # Retain the previous batch's state in case this one is retried. Only delete directories written in this run.
        self._written.add(batch_id)
        min_retained_id = self._record(batch_id - 1).get("first_id", 0)
        for expired_id in [
            written_id for written_id in self._written if written_id < min_retained_id
        ]:
            (self.location / str(expired_id)).remove()
            self._written.remove(expired_id)
        return metrics


def advance_clock(
    rows: DataFrame, time_col: str, clock: int | None
) -> tuple[DataFrame, int | None]:
    """Materialize the rows and return them with the greater of ``clock`` and their maximum ``time_col``."""
    table, (clock,) = store_with_metrics(
        rows, F.greatest(F.max(time_col), F.lit(clock))
    )
    return table.rows, clock


def clock_minus(clock: int | None, seconds: int) -> Column:
    """Return ``clock - seconds`` as a column, which is null if the clock is not set."""
    return F.lit(clock).cast("bigint") - seconds
