"""Tests that shards are contiguous, balanced and independent of partitioning."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from footfall.llm.corpus import read_corpus
from footfall.llm.sharding import (
    assign_shards,
    record_bytes,
    shard_manifest,
    write_shards,
)
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    get_reference_rows,
    documents,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, get_data_dir, collect_sorted, settings


def brute_force_shards(rows: list[tuple], num_shards: int) -> list[tuple]:
    doc_sizes = sorted(
        (doc_id is not None, doc_id, len((text or "").encode()) + 8)
        for doc_id, text in rows
    )
    total_bytes = sum(size for *_, size in doc_sizes)
    offset = 0
    next_slot = Counter()
    assignments = []
    for _, doc_id, size in doc_sizes:
        shard = (2 * offset + size) * num_shards // (2 * total_bytes)
        assignments.append((doc_id, shard, next_slot[shard]))
        offset, next_slot[shard] = offset + size, next_slot[shard] + 1
    return assignments


@pytest.mark.parametrize("partitions", [1, 13])
def test_shard_assignment_matches_global_running_sum_for_edge_cases(spark, partitions):
    rng = random.Random(5)
    rows = [(i * 7, "é" * rng.randrange(300)) for i in range(300)]
    rows += [
        (None, "no id"),
        (3, None),
        (4, ""),
        (5, "x" * 40_000),
        *[(700, "a third of the rows")] * 150,
    ]
    rng.shuffle(rows)
    with settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        sharded_df = assign_shards(
            add_conflicting_columns(documents(spark, rows)), 7, size=record_bytes()
        )
    assert_same_rows(
        sharded_df.select("doc_id", "shard", "slot").collect(),
        brute_force_shards(rows, 7),
    )
    assert_conflicting_columns_preserved(sharded_df)


def test_petabyte_sizes_do_not_overflow(spark):
    df = spark.range(4).toDF("doc_id")
    sharded_df = assign_shards(df, 40_000, size=F.lit(10**16))
    assert collect_sorted(sharded_df) == [
        (0, 5_000, 0),
        (1, 15_000, 0),
        (2, 25_000, 0),
        (3, 35_000, 0),
    ]


def test_empty_input_returns_no_shards(spark):
    assert assign_shards(documents(spark, []), 3, size=record_bytes()).collect() == []


def test_written_shards_contain_all_documents(spark, tmp_path):
    rows = [(doc_id, "equal") for doc_id in range(12)]
    write_shards(documents(spark, rows), str(tmp_path / "shards"), 3)
    written_df = spark.read.parquet(str(tmp_path / "shards")).select(
        "doc_id", "text", "shard", "slot"
    )
    assert collect_sorted(written_df) == [
        (doc_id, "equal", *divmod(doc_id, 4)) for doc_id in range(12)
    ]


def test_manifest_matches_reference_sql(spark):
    data_dir = get_data_dir("sf0.01")
    manifest_df = shard_manifest(spark, data_dir)
    assert_same_rows(
        manifest_df.drop("text_crc32").collect(),
        get_reference_rows("shard_places", data_dir),
    )
    doc_rows = read_corpus(spark, data_dir, "documents").collect()
    checksums = [(row.doc_id, zlib.crc32(row.text.encode())) for row in doc_rows]
    assert_same_rows(manifest_df.select("doc_id", "text_crc32").collect(), checksums)
