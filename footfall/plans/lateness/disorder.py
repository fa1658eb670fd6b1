"""Detect out-of-order events and measure arrival delays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.commands import command
from footfall.functions.clock import floor_div, window_end_ms
from footfall.operators.arrival import with_stream_clock
from footfall.operators.windows import SlidingWindows, with_window_spans
from footfall.plans.events import read_events, read_requests, with_known
from footfall.plans.trending.items import ITEM_WINDOWS
from footfall.storage.scratch import materialize

DELAY_PERMILLES = (500, 900, 990, 999)

# The relative rank error of percentile_approx is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000


def add_stream_clock(requests: DataFrame, *columns: str) -> DataFrame:
    """Select ``seq``, ``ts_s`` and ``columns``, and add ``clock_s``. Materializes so raw lines are parsed only once."""
    return with_stream_clock(materialize(requests.select("seq", "ts_s", *columns)))


def find_out_of_order(
    events: DataFrame, windows: SlidingWindows = ITEM_WINDOWS
) -> DataFrame:
    """Return out-of-order events with their lag and the number of their windows that had ended on arrival."""
    events_with_clock = with_stream_clock(
        with_known(events, "ts_s").select("seq", "ts_s")
    )
    late_events = with_window_spans(events_with_clock.where("ts_s < clock_s"), windows)
    closed_windows = (
        floor_div(F.least("last_end", "clock_s") - F.col("first_end"), windows.slide_s)
        + 1
    )
    lag_s = F.col("clock_s") - F.col("ts_s")
    return late_events.select(
        "seq",
        "ts_s",
        lag_s.alias("lag_s"),
        closed_windows.cast("int").alias("closed_windows"),
    )


def estimate_delay_quantiles(
    requests: DataFrame, permilles: Sequence[int] = DELAY_PERMILLES
) -> DataFrame:
    """Estimate hourly quantiles of request lag behind the stream clock, using a bounded-size sketch."""
    requests_with_clock = add_stream_clock(requests)
    probabilities = [permille / 1000 for permille in permilles]
    delay_quantiles = F.percentile_approx(
        F.col("clock_s") - F.col("ts_s"), probabilities, QUANTILE_ACCURACY
    )
    hourly_stats = requests_with_clock.groupBy(window_end_ms("ts_s")).agg(
        F.count("*").alias("requests"), delay_quantiles.alias("delay_s")
    )
    exploded_quantiles = F.inline(
        F.arrays_zip(F.lit(list(permilles)).alias("permille"), "delay_s")
    )
    return hourly_stats.select("window_end_ms", "requests", exploded_quantiles).select(
        "window_end_ms", "permille", "requests", "delay_s"
    )


@command
def out_of_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """List shop events that arrived out of event-time order and the number of windows each would miss."""
    return find_out_of_order(read_events(spark, data_dir))


@command
def delay_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly quantiles of access log arrival delay to help tune allowed lateness."""
    return estimate_delay_quantiles(read_requests(spark, data_dir))
