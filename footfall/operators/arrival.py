"""The event-time clock of a stream, recomputed from the arrival order of stored rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.ordered import order_within_keys


@dataclass(frozen=True)
class LatenessPolicy:
    """The watermark delay and allowed lateness of a window, measured on the stream's event-time clock.

    A window first fires ``disorder_s`` after its end, then accepts late rows for another ``allowed_s``.
    """

    disorder_s: int = 0
    allowed_s: int = 0

    def __post_init__(self) -> None:
        if min(self.disorder_s, self.allowed_s) < 0:
            raise ValueError("disorder and allowed lateness cannot be negative")

    @property
    def total_s(self) -> int:
        """Seconds from a window's end until it stops accepting late rows."""
        return self.disorder_s + self.allowed_s


def with_stream_clock(events: DataFrame, start_s: int | None = None) -> DataFrame:
    """Add ``clock_s``, the inclusive running maximum of ``ts_s`` in ``seq`` order, with ``start_s`` as a lower bound."""
    return (
        order_within_keys(events, [], ["seq"])
        .with_running_max("clock_s", F.greatest("ts_s", F.lit(start_s)))
        .rows
    )
