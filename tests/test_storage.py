"""Test scratch storage and KeyedTable upserts and compaction."""

from __future__ import annotations

import os
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from footfall.sinks import keyed_table
from footfall.sinks.keyed_table import KeyedTable
from footfall.storage.files import Location
from footfall.storage.scratch import (
    create_scratch_folder,
    scratch_scope,
    get_shared_root,
    store_with_metrics,
)
from tests.support import collect_sorted


def test_scratch_folder_is_under_shared_root_and_deleted_on_scope_exit(spark):
    outer = Location(spark, create_scratch_folder(spark, "outer"))
    with scratch_scope():
        inner = Location(spark, create_scratch_folder(spark, "inner"))
        assert inner.path.startswith(get_shared_root(spark)) and inner.exists()
    assert outer.exists() and not inner.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_root_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=context))
    assert (
        get_shared_root(
            SimpleNamespace(
                conf={"spark.checkpoint.dir": "/shared"}, sparkContext=context
            )
        )
        == "/shared"
    )


def test_store_with_metrics_handles_empty_dataframe(spark):
    empty_df = spark.range(10).where("id > 10").groupBy("id").count()
    stored, metrics = store_with_metrics(empty_df, F.count("*"), F.max("id"))
    assert (
        metrics == [0, None]
        and stored.rows.isEmpty()
        and stored.rows.columns == ["id", "count"]
    )


@pytest.fixture
def counts(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path), ["key"])


def make_key_value_df(spark, *rows):
    return spark.createDataFrame(rows, "key string, value int").coalesce(1)


def test_upsert_overwrites_by_key_and_keeps_earlier_versions_readable(spark, counts):
    assert not counts.exists()
    counts.upsert(make_key_value_df(spark, ("a", 1), ("b", 1), (None, 1)))
    counts.upsert(make_key_value_df(spark, ("b", None), ("c", 2), (None, 2)))
    assert collect_sorted(counts.read()) == [(None, 2), ("a", 1), ("b", None), ("c", 2)]
    assert collect_sorted(counts.read(before=1)) == [(None, 1), ("a", 1), ("b", 1)]
    assert not counts.exists(before=0)


def test_failed_upsert_leaves_table_unchanged(spark, counts):
    counts.upsert(make_key_value_df(spark, ("a", 1)))
    failing_value = F.when(F.col("id") < 7, 2).otherwise(
        F.raise_error(F.lit("interrupted"))
    )
    with pytest.raises(Exception, match="interrupted"):
        counts.upsert(
            spark.range(8).select(
                F.col("id").cast("string").alias("key"), failing_value.alias("value")
            )
        )
    assert collect_sorted(counts.read()) == [("a", 1)]
    counts.upsert(make_key_value_df(spark, ("a", 3)))
    assert collect_sorted(counts.read()) == [("a", 3)]


def test_compaction_reduces_files_read_and_deletes_only_current_run_files(
    spark, counts, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "BATCHES_PER_COMPACTION", 2)
    KeyedTable(spark, str(tmp_path), ["key"]).upsert(
        make_key_value_df(spark, ("first", 0))
    )
    (previous_run_dir,) = os.listdir(tmp_path)
    for batch_id in [*range(1, 9), 8]:
        counts.upsert(
            make_key_value_df(spark, (f"k{batch_id % 3}", batch_id)), batch_id
        )
    assert collect_sorted(counts.read()) == [
        ("first", 0),
        ("k0", 6),
        ("k1", 7),
        ("k2", 8),
    ]
    assert collect_sorted(counts.read(before=8)) == [
        ("first", 0),
        ("k0", 6),
        ("k1", 7),
        ("k2", 5),
    ]
    assert len({os.path.dirname(file) for file in counts.read().inputFiles()}) == 2
    assert previous_run_dir in os.listdir(tmp_path) and len(os.listdir(tmp_path)) <= 5
