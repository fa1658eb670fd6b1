"""Tests for column expressions against known values and pure Python reference implementations."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from footfall.functions import clock, text
from footfall.functions.bits import VisitorHash
from footfall.operators.bitmaps import count_bits, build_bitmaps
from tests.support import T0


def evaluate_expression(spark, expression, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(expression("value")).collect()]


def assert_expression_results(spark, expression, cases, data_type="string"):
    assert (
        dict(zip(cases, evaluate_expression(spark, expression, cases, data_type)))
        == cases
    )


@pytest.mark.parametrize(
    ("expression", "pattern"),
    [
        (clock.report_time, "%Y-%m-%d %H:%M:%S.0"),
        (clock.minute_bucket, "%Y-%m-%d--%H%M"),
        (clock.hour_text, "%Y-%m-%d %H"),
    ],
)
def test_timestamps_are_formatted_in_utc(spark, expression, pattern):
    # 1710037800 is 02:30 UTC, a wall-clock time that falls in a DST gap in the test session's time zone.
    seconds = [0, -1, -86401, T0 - 1, T0, 1710037800, 253402300799]
    expected = [
        (datetime(1970, 1, 1) + timedelta(seconds=value)).strftime(pattern)
        for value in seconds
    ]
    assert evaluate_expression(spark, expression, seconds, "bigint") == expected


def test_window_start_is_inclusive_and_end_is_exclusive(spark):
    assert_expression_results(
        spark,
        clock.window_end_ms,
        {-1: 0, 0: 3_600_000, 3599: 3_600_000, 3600: 7_200_000},
        "bigint",
    )


def test_floor_division_is_exact_for_large_and_negative_numbers(spark):
    values = [2**63 - 1, 2**53 + 1, -1, -7, -8, 0]
    assert evaluate_expression(
        spark, lambda value: clock.floor_div(value, 7), values, "bigint"
    ) == [v // 7 for v in values]


def test_integer_parsing_requires_ascii_digits_in_bigint_range(spark):
    invalid_inputs = ["", "+", " 7", "7\n", "7.0", "1e3", "٧", "7L", str(2**63)]
    valid_cases = {"+7": 7, "-0": 0, "0" * 30 + "7": 7, str(-(2**63)): -(2**63)}
    assert_expression_results(
        spark, text.whole_number, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_strip_padding_trims_only_spaces_and_c0_control_characters(spark):
    assert_expression_results(
        spark,
        text.strip_padding,
        {"\x00\t a b\r\x1f": "a b", "\u00a0a\x7f": "\u00a0a\x7f", " \t": ""},
    )


def test_log_time_requires_valid_date_and_exact_format(spark):
    invalid_inputs = [
        "29/02/2023:00:00:00",
        "32/05/2015:10:05:03",
        "1/03/2024:00:00:00",
        "01/03/2024:00:00:00.5",
        "",
    ]
    valid_cases = {"29/02/2024:23:59:59": T0 - 1, "\t10/03/2024:02:30:00": 1710037800}
    assert_expression_results(
        spark, text.log_time, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_words_keep_leading_and_inner_empty_tokens(spark):
    assert_expression_results(
        spark,
        text.words,
        {
            "a  b  ": ["a", "", "b"],
            " a": ["", "a"],
            "": [""],
            "  ": [],
            "a\tb": ["a\tb"],
        },
    )


def test_page_path_extraction_and_static_file_detection(spark):
    assert_expression_results(
        spark, text.page_of, {"/A?x#y": "/A", "/a#y?x": "/a", "?x": "", "/a/": "/a/"}
    )
    assert_expression_results(
        spark,
        text.is_static,
        {"/a.CSS": True, "/a.js": True, "/a.json": False, "/js": False},
    )


def test_delimited_line_replaces_line_breaks_with_spaces(spark):
    line = text.delimited_line(F.lit(None), F.lit(-3), F.lit("a\r\nb,"), F.lit(None))
    assert spark.range(1).select(line).first()[0] == ",-3,a  b,,"


def test_visitor_hash_offsets_match_known_values(spark):
    expected_offsets = {
        0: 48,
        7: 55,
        -5: 2798,
        543462: 398203944,
        2**63 - 1: 206843804,
        1386072: 506989027,
        3000800: 506989027,
    }
    assert_expression_results(
        spark, VisitorHash().offset, expected_offsets | {None: None}, "bigint"
    )


@pytest.mark.parametrize(
    ("bits", "multiplier"), [(1, 61), (64, 61), (2**27, 31), (2**52, 2**61 - 1)]
)
def test_visitor_hash_offsets_match_polynomial_hash(spark, bits, multiplier):
    def compute_polynomial_hash(user_id):
        value = 0
        for character in str(user_id):
            value = (value * multiplier + ord(character)) % bits
        return value

    users = [0, 9, 10, -10, 7300017065057, 2**63 - 1, -(2**63)]
    assert evaluate_expression(
        spark, VisitorHash(bits, multiplier).offset, users, "bigint"
    ) == [compute_polynomial_hash(user) for user in users]


@pytest.mark.parametrize("bits", [0, -8, 100, 2**53])
def test_invalid_bitmap_sizes_are_rejected(bits):
    with pytest.raises(ValueError, match="power of two"):
        VisitorHash(bits)


def test_bitmap_sets_one_bit_per_distinct_position(spark):
    positions = [0, 63, 63, 64, -1, -64, -65, 2**63 - 1, -(2**63)]
    df = spark.createDataFrame(
        [(position,) for position in positions], "position bigint"
    )
    assert build_bitmaps(df, [], F.col("position")).agg(count_bits()).first()[0] == len(
        set(positions)
    )
