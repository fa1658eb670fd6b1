"""Column expressions for trimming, parsing and tokenizing raw text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions import as_column

# Space and all control characters below it. Non-breaking spaces are not trimmed.
TRIM_CHARS = "".join(map(chr, range(0x21)))
TRIM_PATTERN = r"[\x00-\x20]*+"

# Readers treat this character as an encoding marker at the start of a file and strip it.
BYTE_ORDER_MARK = "\ufeff"

# Access log timestamp format, as a datetime pattern and as a strict validation regex.
LOG_TIME_PATTERN = "dd/MM/yyyy:HH:mm:ss"
LOG_TIME_REGEX = r"\d\d/\d\d/\d{4}:\d\d:\d\d:\d\d"

# Extensions of static assets, which are loaded by a page rather than requested by a visitor.
STATIC_SUFFIXES = ("css", "js", "ico", "png", "jpg")


def strip_padding(text: Column | str) -> Column:
    """Strip ``TRIM_CHARS`` from both ends. Spark's default ``trim`` would leave tabs and carriage returns."""
    return F.btrim(text, F.lit(TRIM_CHARS))


def whole_number(
    text: Column | str, data_type: str = "bigint", *, padded: bool = False
) -> Column:
    """Parse optionally signed ASCII digits as an integer, returning null for malformed or out-of-range input."""
    text = as_column(text)
    padding_pattern = TRIM_PATTERN if padded else ""
    return F.when(
        text.rlike(rf"\A{padding_pattern}[+-]?[0-9]++{padding_pattern}\z"),
        text.try_cast(data_type),
    )


def log_time(text: Column | str) -> Column:
    """Parse an optionally padded access log timestamp as UTC, returning epoch seconds or null if invalid."""
    text = as_column(text)
    timestamp = F.try_to_timestamp(
        F.concat(strip_padding(text), F.lit("Z")), F.lit(LOG_TIME_PATTERN + "X")
    )
    return F.when(
        text.rlike(rf"\A{TRIM_PATTERN}{LOG_TIME_REGEX}{TRIM_PATTERN}\z"),
        F.unix_seconds(timestamp),
    )


def words(line: Column | str) -> Column:
    """Split a line on single spaces. Empty tokens are kept, except at the end of a non-empty line."""
    line = as_column(line)
    trimmed = F.rtrim(line)
    return F.when((trimmed != "") | (line == ""), F.split(trimmed, " ")).otherwise(
        F.array()
    )


def normalize_name(text: Column | str) -> Column:
    """Lowercase a tag or place name and trim surrounding spaces, returning null if the result is empty."""
    return F.lower(F.nullif(F.trim(text), F.lit("")))


def page_of(url: Column | str) -> Column:
    """Strip the query string and fragment from a URL."""
    return F.substring_index(F.substring_index(url, "?", 1), "#", 1)


def is_static(page: Column | str) -> Column:
    """Return whether the page is a static asset: a stylesheet, script or image."""
    return as_column(page).rlike(rf"(?i)\.({'|'.join(STATIC_SUFFIXES)})\z")


def delimited_line(*fields: Column | str, separator: str = ",") -> Column:
    """Concatenate fields without quoting. Nulls become empty fields and line breaks become spaces."""
    string_fields = [
        F.coalesce(as_column(field).cast("string"), F.lit("")) for field in fields
    ]
    line = F.concat_ws(separator, *string_fields)
    return F.replace(F.replace(line, F.lit("\r"), F.lit(" ")), F.lit("\n"), F.lit(" "))
