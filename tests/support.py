"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from footfall.definitions import load_sql
from footfall.settings import BROADCAST_BYTES, HOT_KEY_ROWS
from footfall.sources.tables import SCHEMAS, table_path, read_table_stream
from footfall.streaming.jobs import MicroBatchJob, StreamJob

# Midnight UTC on 2024-03-01.
T0 = 1_709_251_200

# Force the query plans for hot keys and large lookup tables, even on tiny inputs.
LARGE_SCALE_SETTINGS = {
    HOT_KEY_ROWS.key: 2,
    BROADCAST_BYTES.key: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}

# Rows per task, low enough that a few hundred thousand rows need more tasks than the session's shuffle partition count.
SMALL_TASK_ROWS = 20_000

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}
DUCKDB_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "VARCHAR": "string",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
}


def get_data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def recorded_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written inside the ``with`` block."""
    plans = []
    original_init = DataFrameWriter.__init__

    def record_plan(writer: DataFrameWriter, df: DataFrame) -> None:
        plans.append(get_physical_plan(df))
        original_init(writer, df)

    with mock.patch.object(DataFrameWriter, "__init__", record_plan):
        yield plans


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


def get_shuffle_keys(df: DataFrame) -> list[list[str]]:
    """Return the hash partitioning columns of each shuffle in the plan, last shuffle first."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r"Exchange hashpartitioning\((.*)\)", plan)
    ]


def get_repartition_counts(plans: Iterable[str], *keys: str) -> list[int]:
    """Return the explicit partition count of each repartition on ``keys``. Spark does not coalesce these partitions."""
    keys_pattern = "".join(rf"{key}#\w+, " for key in keys)
    pattern = rf"hashpartitioning\({keys_pattern}(\d+)\), REPARTITION_BY_NUM"
    return [
        int(num_partitions)
        for plan in plans
        for num_partitions in re.findall(pattern, plan)
    ]


def table(spark: SparkSession, name: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from ``rows`` using the named table's schema."""
    return spark.createDataFrame(list(rows), SCHEMAS[name])


def create_table_with_seq(
    spark: SparkSession, name: str, rows: Iterable[Sequence], first_seq: int = 1
) -> DataFrame:
    """Create a DataFrame like ``table``, prepending an incrementing ``seq`` to each row."""
    return table(spark, name, [(seq, *row) for seq, row in enumerate(rows, first_seq)])


def write_table(path: Path, name: str, rows: Iterable[Sequence]) -> None:
    """Write rows to a Parquet file using the named table's schema."""
    columns = [column.split() for column in SCHEMAS[name].split(", ")]
    schema = pa.schema(
        [(column, ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


class FileFeed:
    """Streaming file source for tests that writes one file per step and assigns sequence numbers to its rows."""

    def __init__(self, spark: SparkSession, folder: Path):
        self.spark = spark
        self.folder = folder
        self.files = count()
        self.seq = count(1)

    def deliver(self, name: str, rows: Iterable[Sequence]) -> DataFrame:
        staging_path = self.folder / "_arriving"
        write_table(staging_path, name, rows)
        staging_path.rename(self.folder / f"{next(self.files)}.parquet")
        return read_table_stream(self.spark, str(self.folder), name)

    def deliver_records(self, *values: str | None) -> DataFrame:
        now = datetime.now(timezone.utc)
        return self.deliver(
            "behavior_topic",
            [("behavior", 0, next(self.seq), now, None, value) for value in values],
        )

    def rows(self, job: StreamJob, name: str, *rows: Sequence) -> list[tuple]:
        """Prepend ``seq`` to the new rows, run the job on them and return its full output so far."""
        job.catch_up(self.deliver(name, [(next(self.seq), *row) for row in rows]))
        return collect_sorted(job.result())

    def records(self, job: StreamJob, *values: str | None) -> list[tuple]:
        """Run the job on new topic records with the given values and return its full output so far."""
        job.catch_up(self.deliver_records(*values))
        return collect_sorted(job.result())


def crash_after_writing(job: MicroBatchJob, stream_df: DataFrame) -> None:
    """Simulate a crash after the job writes its next micro-batch but before Spark commits it."""
    original_write = job.write

    def write_and_fail(batch_df: DataFrame, batch_id: int) -> None:
        original_write(batch_df, batch_id)
        raise RuntimeError("planned crash")

    with mock.patch.object(job, "write", write_and_fail), pytest.raises(
        Exception, match="planned crash"
    ):
        job.catch_up(stream_df)


def sorted_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return rows as tuples in a deterministic order, comparing float values last."""

    def sort_key(row: tuple) -> list:
        floats_last = sorted(row, key=lambda value: isinstance(value, float))
        return [(value is not None, value) for value in floats_last]

    return sorted(map(tuple, rows), key=sort_key)


def collect_sorted(df: DataFrame) -> list[tuple]:
    return sorted_rows(df.collect())


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with each table in ``data_dir`` registered as a view."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(table_path(data_dir, name))
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    actual = sorted_rows(actual)
    expected = sorted_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_row = tuple(
                pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
                for value in expected_row
            )
            assert actual_row == approx_row


def assert_matches_reference_sql(result_df: DataFrame, name: str, data_dir: str) -> int:
    """Assert that the schema and rows match the reference SQL for ``name``, and return the row count."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(load_sql(name))
        expected_types = [DUCKDB_TYPES[str(data_type)] for data_type in expected.types]
        assert result_df.dtypes == list(zip(expected.columns, expected_types))
        expected_rows = expected.fetchall()
    assert_same_rows(result_df.collect(), expected_rows)
    return len(expected_rows)
