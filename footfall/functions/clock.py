"""Arithmetic and UTC formatting for timestamps in epoch seconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions import as_column

MINUTE_S = 60
HOUR_S = 3600
DAY_S = 86400


def floor_to(value: Column | str, step: int) -> Column:
    """Round down to a multiple of ``step``. Negative values round towards negative infinity."""
    value = as_column(value)
    return value - F.pmod(value, F.lit(step))


def floor_div(value: Column | str, divisor: int) -> Column:
    """Floor-divide by ``divisor``. Unlike ``/``, this is exact for all 64-bit values."""
    return F.call_function("div", floor_to(value, divisor), F.lit(divisor))


def day_number(seconds: Column | str) -> Column:
    """Return the number of UTC days since 1970-01-01."""
    return floor_div(seconds, DAY_S)


def hour_of_day(seconds: Column | str) -> Column:
    """Return the UTC hour, from 0 to 23."""
    return (F.pmod(seconds, F.lit(DAY_S)) / HOUR_S).cast("int")


def window_end_ms(seconds: Column | str, size_s: int = HOUR_S) -> Column:
    """Return the end of the epoch-aligned tumbling window containing the timestamp, in epoch milliseconds."""
    if size_s <= 0:
        raise ValueError(f"a window must last at least a second, not {size_s}")
    return ((floor_to(seconds, size_s) + size_s) * 1000).alias("window_end_ms")


def format_day(epoch_day: Column | str) -> Column:
    """Format days since the epoch as ``yyyy-MM-dd``."""
    return F.ltrim(
        F.date_from_unix_date(as_column(epoch_day).cast("int")).cast("string"),
        F.lit("+"),
    )


def hour_text(seconds: Column | str) -> Column:
    """Format epoch seconds as ``yyyy-MM-dd HH``."""
    return F.concat_ws(
        " ", format_day(day_number(seconds)), _two_digits(seconds, HOUR_S, 24)
    )


def minute_bucket(seconds: Column | str) -> Column:
    """Format epoch seconds as ``yyyy-MM-dd--HHmm``, which is safe to use in directory names."""
    hour = _two_digits(seconds, HOUR_S, 24)
    minute = _two_digits(seconds, MINUTE_S, 60)
    return F.concat(format_day(day_number(seconds)), F.lit("--"), hour, minute)


def report_time(seconds: Column | str) -> Column:
    """Format epoch seconds as ``yyyy-MM-dd HH:mm:ss.0``."""
    minute = _two_digits(seconds, MINUTE_S, 60)
    second = _two_digits(seconds, 1, 60)
    return F.concat(F.concat_ws(":", hour_text(seconds), minute, second), F.lit(".0"))


def _two_digits(seconds: Column | str, unit_s: int, modulus: int) -> Column:
    return F.lpad(
        F.pmod(floor_div(seconds, unit_s), F.lit(modulus)).cast("string"), 2, "0"
    )
