"""Tests for running the corpus jobs from the command line."""

from __future__ import annotations

from footfall.cli import build_parser, main
from footfall.llm.__main__ import JOBS
from tests.support import get_data_dir

COMMANDS = {job.__name__: job for job in JOBS}


def test_help_lists_every_job():
    assert all(name in build_parser(COMMANDS).format_help() for name in COMMANDS)


def test_job_applies_options_and_writes_output(spark, tmp_path):
    output_path = str(tmp_path / "manifest")
    main(
        [
            "shard_manifest",
            get_data_dir("sf0.001"),
            "--shards",
            "3",
            "--output",
            output_path,
        ],
        spark,
        COMMANDS,
    )
    assert {row.shard for row in spark.read.parquet(output_path).collect()} == {0, 1, 2}
