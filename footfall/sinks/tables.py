"""Parquet table sinks for full overwrites and incremental micro-batch writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.storage.files import Location


def replace_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite the table at ``path`` and return the rows read back from storage."""
    Location(df.sparkSession, path).check_replaceable()
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.parquet(path, partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_batch(df: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Write a micro-batch to its own partition and read it back. A retry overwrites the previous attempt."""
    return replace_table(df, f"{path}/batch_id={batch_id}")


def has_batch(spark: SparkSession, path: str, batch_id: int) -> bool:
    """Return whether ``write_batch`` has already created this micro-batch's partition directory."""
    return Location(spark, f"{path}/batch_id={batch_id}").exists()


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """Read all rows written by ``write_batch``."""
    return spark.read.parquet(path).drop("batch_id")
