"""Tests for batch job output, row counts, validation and idempotency."""

from __future__ import annotations

import json
import logging

import pytest

from footfall.plans.ingestion.catalogue import add_category_names
from footfall.plans.ingestion.exports import export_events
from footfall.plans.ingestion.members import MemberTable
from footfall.plans.ingestion.raw_lines import (
    InvalidLinesError,
    ingest_lines,
    quarantine_lines,
)
from footfall.plans.traffic.backfill import INITIAL_LOAD, HourlyTraffic
from footfall.plans.traffic.totals import count_page_views, page_views_from_files
from footfall.plans.trending.urls import hot_urls_from_files
from footfall.sources.lines import BEHAVIOR_FORMAT
from footfall.sources.tables import read_table
from tests.support import get_data_dir, create_table_with_seq, collect_sorted

# Synthetic test data. The invalid lines are intentionally malformed.
VALID_LINES = ["1, 2 ,3, pv ,5,extra", "+7,-2,03,,253402300799"]
INVALID_LINES = ["user,item,category,behavior,time", "1,2,3", "1,2,3,buy,253402300800"]
REQUEST_LINE = "192.0.2.1 - - 01/01/1970:00:00:01 +0000 GET /a"


def behavior_lines(spark, lines):
    return create_table_with_seq(
        spark, "behavior_lines", [("export.csv", line) for line in lines]
    )


def make_view_events(spark, *views):
    return create_table_with_seq(
        spark, "behavior_events", [(user, 1, 1, "pv", ts_s) for user, ts_s in views]
    )


def test_ingestion_parses_or_quarantines_every_line_and_is_idempotent(spark, tmp_path):
    for _ in range(2):
        events = ingest_lines(
            behavior_lines(spark, VALID_LINES + INVALID_LINES),
            BEHAVIOR_FORMAT,
            str(tmp_path),
        )
    assert collect_sorted(
        events.select("seq", "user_id", "item_id", "category_id", "behavior", "day_utc")
    ) == [
        (1, 1, 2, 3, "pv", "1970-01-01"),
        (2, 7, -2, 3, "", "9999-12-31"),
    ]
    quarantine = spark.read.parquet(f"{tmp_path}/part=quarantine").select(
        "seq", "file_name", "line", "reason"
    )
    assert collect_sorted(quarantine) == [
        (3, "export.csv", INVALID_LINES[0], "bad_number"),
        (4, "export.csv", INVALID_LINES[1], "too_few_fields"),
        (5, "export.csv", INVALID_LINES[2], "bad_number"),
    ]


def test_strict_ingestion_fails_before_overwriting_table(spark, tmp_path):
    ingest_lines(
        behavior_lines(spark, VALID_LINES), BEHAVIOR_FORMAT, str(tmp_path), strict=True
    )
    with pytest.raises(InvalidLinesError, match="too_few_fields"):
        ingest_lines(
            behavior_lines(spark, ["1,2,3"]),
            BEHAVIOR_FORMAT,
            str(tmp_path),
            strict=True,
        )
    assert spark.read.parquet(f"{tmp_path}/part=events").count() == 2


def test_quarantined_lines_are_counted_by_source_and_reason(spark, tmp_path):
    members = create_table_with_seq(spark, "member_lines", [("7,Ann,30",), ("",)])
    quarantine_lines(
        {
            "behavior_lines": behavior_lines(spark, INVALID_LINES),
            "member_lines": members,
        },
        str(tmp_path),
    )
    assert json.loads((tmp_path / "totals.json").read_text()) == [
        {"source": "behavior_lines", "reason": "bad_number", "count": 2},
        {"source": "behavior_lines", "reason": "too_few_fields", "count": 1},
        {"source": "member_lines", "reason": "too_few_fields", "count": 1},
    ]


@pytest.mark.parametrize(
    ("job", "lines", "message"),
    [
        (
            page_views_from_files,
            VALID_LINES + INVALID_LINES,
            "skipped 3 of 5 behaviour lines",
        ),
        (page_views_from_files, INVALID_LINES, "skipped 3 of 3 behaviour lines"),
        (
            hot_urls_from_files,
            [REQUEST_LINE, REQUEST_LINE, ""],
            "skipped 1 of 3 access log lines",
        ),
    ],
)
def test_file_jobs_log_skipped_line_counts(
    spark, tmp_path, caplog, job, lines, message
):
    (tmp_path / "lines.txt").write_text("\n".join(lines) + "\n")
    with caplog.at_level(logging.INFO, "footfall"):
        job(spark, str(tmp_path))
    assert message in caplog.messages


def test_strict_file_job_fails_on_invalid_line_even_if_filtered_out(spark, tmp_path):
    (tmp_path / "lines.txt").write_text("1,2,3,pv,5\n1,2,3,buy,soon\n")
    with pytest.raises(
        Exception, match=r"invalid behaviour line \(bad_number\): 1,2,3,buy,soon"
    ):
        page_views_from_files(spark, str(tmp_path), strict=True)


def test_member_upsert_is_idempotent_and_order_independent(spark, tmp_path):
    older_batch = create_table_with_seq(
        spark, "member_lines", [("7,Ann,30",), ("8,Bo,40",), ("7,Anne,31",)]
    )
    newer_batch = create_table_with_seq(
        spark, "member_lines", [("+7,,32",), ("8,Bob,old",)], first_seq=10
    )
    members = MemberTable(spark, str(tmp_path))
    for batch in (newer_batch, older_batch, older_batch):
        members.merge(batch)
    assert collect_sorted(members.read()) == [(7, "", 32, 10), (8, "Bo", 40, 2)]


def test_backfill_rewrites_only_affected_hours_and_is_idempotent(spark, tmp_path):
    traffic = HourlyTraffic(spark, str(tmp_path))
    traffic.merge(make_view_events(spark, (1, 0), (None, 0), (1, 3600)), INITIAL_LOAD)
    for _ in range(2):
        traffic.merge(make_view_events(spark, (1, 10), (2, 10), (2, 7200)), "2024.03")
    assert collect_sorted(traffic.read()) == [
        (3_600_000, 4, 2, 2),
        (7_200_000, 1, 1, 0),
        (10_800_000, 1, 1, 1),
    ]
    assert spark.read.parquet(f"{tmp_path}/hours/1-2-*").count() == 2
    with pytest.raises(ValueError, match="delivery name"):
        traffic.merge(make_view_events(spark), "../hours")


def test_export_overwrites_previous_export(spark, tmp_path):
    assert (
        export_events(
            make_view_events(spark, *[(user, 5) for user in range(50)]),
            str(tmp_path),
            files=3,
        )
        == 50
    )
    assert len(list(tmp_path.glob("part-*"))) == 3
    assert export_events(make_view_events(spark, (None, 5)), str(tmp_path)) == 1
    assert (
        "".join(file.read_text() for file in tmp_path.glob("part-*")) == ",1,1,pv,5\n"
    )


def test_unrelated_files_are_not_overwritten(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="notes.txt"):
        export_events(make_view_events(spark, (1, 5)), str(tmp_path))
    with pytest.raises(FileExistsError, match="notes.txt"):
        ingest_lines(
            behavior_lines(spark, VALID_LINES),
            BEHAVIOR_FORMAT,
            str(tmp_path / "notes.txt"),
        )
    assert (tmp_path / "notes.txt").read_text() == "keep"


@pytest.mark.parametrize(
    ("name", "content"),
    [
        ("side.csv", 'category_id,parent_id,category_name\n1,,"a, ""b"" "\n'),
        ("side.json", '{"category_id": 1, "category_name": "a, \\"b\\" "}\n'),
    ],
)
def test_text_lookup_files_preserve_commas_quotes_and_spaces(
    spark, tmp_path, name, content
):
    (tmp_path / name).write_text(content)
    events = spark.createDataFrame([(1,), (2,), (None,)], "category_id bigint")
    enriched = add_category_names(events, str(tmp_path / name))
    assert collect_sorted(enriched) == [
        (None, None, False),
        (1, 'a, "b" ', True),
        (2, None, False),
    ]


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, capsys):
    count_page_views(
        read_table(spark, get_data_dir("sf0.001"), "behavior_events")
    ).explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(behavior,pv), IsNotNull(ts_s)" in plan
    assert "ReadSchema: struct<behavior:string,ts_s:bigint>" in plan
