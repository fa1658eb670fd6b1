"""End-to-end CLI tests covering console and file output, using synthetic log lines."""

from __future__ import annotations

import pytest

from footfall.cli import all_commands, build_parser, main
from tests.support import get_data_dir, collect_sorted


@pytest.fixture
def inbox(tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    return input_dir


@pytest.fixture
def run(spark, capsys):
    def run_command(*args) -> str:
        main([str(arg) for arg in args], spark)
        return capsys.readouterr().out

    return run_command


def test_help_lists_every_command():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in all_commands())


def test_hot_items_prints_one_report_per_window(run, inbox):
    (inbox / "a.csv").write_text("1,9,3,pv,61\n2,9,3,pv,62\n")
    (inbox / "b.csv").write_text("1,8,3,pv,63\r\n1,7,3,pv,64\r\n1,6,3,buy,65")
    output = run(
        "hot_items_from_files", inbox, "--window-s", 60, "--slide-s", 60, "--top", 2
    )
    expected_lines = [
        "时间: 1970-01-01 00:02:00.0",
        "No.1: 商品ID=9 浏览量=2",
        "No.2: 商品ID=7 浏览量=1",
        "=" * 40,
    ]
    assert output.splitlines()[:4] == expected_lines


def test_reports_are_written_in_time_order(run, inbox, tmp_path):
    (inbox / "a.csv").write_text("1,9,3,pv,300\n")
    run("hot_items_from_files", inbox, "--report-path", tmp_path / "reports")
    text = "".join(
        file.read_text() for file in sorted((tmp_path / "reports").glob("part-*"))
    )
    headers = text.splitlines()[::3]
    assert headers == [
        f"时间: 1970-01-01 {minute // 60:02}:{minute % 60:02}:00.0"
        for minute in range(10, 70, 5)
    ]


def test_page_views_and_visitors_are_printed_with_label_prefix(run, inbox):
    (inbox / "a.csv").write_text("+7,9,3,pv,0\n007,9,3,pv,3599\n7,9,3,pv,3600\n")
    assert run("page_views_from_files", inbox).startswith(
        "pv count> 3600000,2\npv count> 7200000,1\n"
    )
    assert run("unique_visitors_from_files", inbox, "--window-s", 7200).startswith(
        "uv count> 7200000,1\n"
    )


def test_streaming_job_waits_for_files_and_reports_at_end_of_input(
    run, inbox, tmp_path
):
    command = (
        "live_hot_urls",
        inbox,
        tmp_path / "job",
        "--window-s",
        10,
        "--slide-s",
        10,
        "--until",
    )
    assert run(*command, "idle") == ""
    (inbox / "a.log").write_text("192.0.2.1 - - 01/01/1970:00:00:01 +0000 GET /a\n")
    assert "No.1" not in run(*command, "idle")
    expected_lines = ["时间：1970-01-01 00:00:10.0", "No.1: URL=/a 访问量=1", "=" * 54]
    assert run(*command, "end").splitlines()[:3] == expected_lines


def test_provisional_reports_are_printed_before_allowed_lateness_expires(
    run, inbox, tmp_path
):
    times = ["00:00:01", "00:00:11"]
    (inbox / "a.log").write_text(
        "".join(f"192.0.2.1 - - 01/01/1970:{time} +0000 GET /a\n" for time in times)
    )
    options = (
        "--window-s",
        10,
        "--slide-s",
        10,
        "--prints",
        "provisional",
        "--until",
        "idle",
    )
    assert run("live_hot_urls", inbox, tmp_path / "job", *options).startswith(
        "时间：1970-01-01 00:00:10.0\nNo.1"
    )


def test_output_option_writes_result_but_rejects_existing_directory(
    spark, run, tmp_path
):
    command = "order_expiry", get_data_dir("sf0.001"), "--output", tmp_path / "expired"
    run(*command)
    expected = all_commands()["order_expiry"](spark, get_data_dir("sf0.001"))
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "expired"))
    ) == collect_sorted(expected)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        run(*command)


def test_streaming_counts_can_be_printed(run, inbox, tmp_path):
    def run_and_parse_rows(command, source, *options):
        output = run(
            command,
            source,
            tmp_path / command,
            "--print-label",
            "now",
            "--until",
            "end",
            *options,
        )
        return [
            line.removeprefix("now> ").split(",")
            for line in output.splitlines()
            if line.startswith("now> ")
        ]

    (inbox / "a.csv").write_text("7,8,9,pv,5\n7,8,9,pv,6\n8,8,9,pv,7\n")
    run("publish_files", inbox, tmp_path / "broker")
    assert run_and_parse_rows(
        "live_page_views", tmp_path / "broker", "--start", "earliest"
    ) == [["3600000", "3"]]
    assert run_and_parse_rows("live_bitmap_visitors", inbox) == [["3600000", "2"]]
    assert [
        row[2]
        for row in run_and_parse_rows(
            "live_running_visitors", inbox, "--source-format", "text"
        )
    ] == ["1", "1", "2"]


def test_each_ranking_revision_is_printed_once(run, inbox, tmp_path):
    def ingest_and_get_rankings(file_name, *requests):
        lines = [
            f"192.0.2.1 - - 01/01/1970:00:00:{second:02} +0000 GET {url}\n"
            for url, second in requests
        ]
        (inbox / file_name).write_text("".join(lines))
        options = (
            "--window-s",
            10,
            "--slide-s",
            10,
            "--top",
            1,
            "--prints",
            "--until",
            "idle",
        )
        output = run("live_provisional_urls", inbox, tmp_path / "job", *options)
        return [line for line in output.splitlines() if line.startswith("No.")]

    assert ingest_and_get_rankings("1.log", ("/a", 1), ("/clock", 11), ("/b", 2)) == [
        "No.1: URL=/a 访问量=1"
    ]
    assert ingest_and_get_rankings("2.log", ("/c", 3), ("/b", 3), ("/a", 3)) == [
        "No.1: URL=/b 访问量=2",
        "No.1: URL=/a 访问量=2",
    ]
