"""Partitioning of an ordered corpus into contiguous shards of nearly equal size."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.batches import lengths_to_offsets
from footfall.llm.corpus import pack_row, read_corpus, unpack_row
from footfall.settings import get_parallelism
from footfall.storage.scratch import materialize

# The size of a record excluding its text.
RECORD_OVERHEAD_BYTES = 8


def assign_shards(
    df: DataFrame, shards: int, *, size: Column, order: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add each row's 0-based ``shard`` and its ``slot``, a consecutive 0-based index within that shard.

    Rows are sorted by ``order``, and their cumulative size is split into ``shards`` equal ranges. A row goes to the
    shard containing its midpoint, so no shard deviates from the target size by more than the largest row. A row's
    offset is the prefix sum within its range partition plus the totals of the preceding partitions. This takes one
    shuffle, and only one row per partition and one per shard are collected to the driver.

    Nulls sort first. Tied rows, including duplicates, get adjacent positions in ascending order of size. A null size,
    or one below 1, counts as 1. Some shards are empty if there are too few rows. Other columns are preserved;
    ``shard`` and ``slot`` are overwritten.
    """
    if shards < 1:
        raise ValueError(f"there must be at least one shard, not {shards}")
    num_partitions = get_parallelism(df.sparkSession)
    packed = pack_row(
        df,
        size=F.greatest(size, F.lit(1)).cast("bigint"),
        origin=F.spark_partition_id(),
    )
    sort_keys = [*(F.col("row")[name] for name in order), "size", "origin"]
    partitioned = packed.repartitionByRange(
        num_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    partitioned = partitioned.select(
        "row", "size", F.spark_partition_id().alias("range")
    )
    prefix_sum_schema = partitioned.withColumns(
        dict.fromkeys(["bytes_before", "rows_before"], F.lit(None).cast("bigint"))
    ).schema
    # Range boundaries are resampled on every evaluation, so materialize to keep the partitions stable.
    partitioned = materialize(
        partitioned.mapInArrow(_sum_within_partition, prefix_sum_schema)
    )

    partition_totals = np.zeros((num_partitions, 2), np.int64)
    for partition_id, *totals in (
        partitioned.groupBy("range").agg(F.sum("size"), F.count("*")).collect()
    ):
        partition_totals[partition_id] = totals
    byte_offsets = lengths_to_offsets(partition_totals[:, 0])
    row_offsets = lengths_to_offsets(partition_totals[:, 1])
    twice_midpoint = 2 * (
        F.lit(byte_offsets)[F.col("range")] + F.col("bytes_before")
    ) + F.col("size")
    twice_total = F.lit(2 * max(int(byte_offsets[-1]), 1))
    sharded = partitioned.select(
        "row",
        F.call_function(
            "div", twice_midpoint.cast("decimal(20, 0)") * shards, twice_total
        )
        .cast("int")
        .alias("shard"),
        (F.lit(row_offsets)[F.col("range")] + F.col("rows_before")).alias("place"),
    )
    shard_starts = np.zeros(shards, np.int64)
    for shard, start in sharded.groupBy("shard").agg(F.min("place")).collect():
        shard_starts[shard] = start
    return unpack_row(
        sharded.withColumn(
            "slot", F.col("place") - F.lit(shard_starts)[F.col("shard")]
        ),
        "shard",
        "slot",
    )


def record_bytes() -> Column:
    """Return a document's size: the UTF-8 byte length of its ``text`` (0 if null) plus the record overhead."""
    return (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
        + RECORD_OVERHEAD_BYTES
    )


def write_shards(docs: DataFrame, path: str, shards: int) -> None:
    """Write documents to the new directory ``path`` as Parquet, with one ``shard=N`` partition per shard."""
    sharded = assign_shards(docs, shards, size=record_bytes())
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _sum_within_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    total_bytes = total_rows = 0
    for batch in batches:
        byte_offsets = total_bytes + lengths_to_offsets(batch["size"].to_numpy())
        row_offsets = total_rows + np.arange(len(batch), dtype=np.int64)
        yield batch.append_column(
            "bytes_before", pa.array(byte_offsets[:-1])
        ).append_column("rows_before", pa.array(row_offsets))
        total_bytes = byte_offsets[-1]
        total_rows = total_rows + len(batch)


def shard_manifest(
    spark: SparkSession, data_dir: str, *, shards: int = 24
) -> DataFrame:
    """Return each document's shard and slot when the corpus is split, in id order, into shards of equal byte size."""
    checksum = F.coalesce(F.crc32(F.col("text").cast("binary")), F.lit(0))
    entries = read_corpus(spark, data_dir, "documents").select(
        "doc_id", record_bytes().alias("size"), checksum.alias("text_crc32")
    )
    # Materialize the small per-document entries, or sampling the range boundaries would read every text again.
    sharded = assign_shards(
        materialize(entries), shards, size=F.col("size"), order=["doc_id", "text_crc32"]
    )
    # Always null: with byte-balanced shards, adding a shard moves every boundary, so no assignment is stable.
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        grown_shard,
    )
