"""Event table readers, filters and aggregates shared by several analyses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.behaviors import VIEW, is_behavior
from footfall.functions.text import is_static, page_of
from footfall.sources.lines import ACCESS_FORMAT
from footfall.sources.tables import read_table

VALID_RATINGS = range(1, 6)


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed shop events."""
    return read_table(spark, data_dir, "behavior_events")


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored access log and parse its valid lines into typed columns."""
    return ACCESS_FORMAT.parse(read_table(spark, data_dir, "access_lines"))


def views(events: DataFrame, *required: str) -> DataFrame:
    """Return the page views with no nulls in the ``required`` columns."""
    return events.where(is_behavior(VIEW)).transform(with_known, *required)


def with_known(rows: DataFrame, *required: str) -> DataFrame:
    """Drop rows with a null in any ``required`` column. Unlike ``dropna``, these filters are pushed down to the scan."""
    for column in required:
        rows = rows.where(F.col(column).isNotNull())
    return rows


def page_requests(requests: DataFrame) -> DataFrame:
    """Add a ``page`` column and filter out requests for static files."""
    return requests.withColumn("page", page_of("url")).where(~is_static("page"))


def get_valid_login_attempts(logins: DataFrame) -> DataFrame:
    """Return logins with a user, a timestamp and a valid outcome, replacing ``outcome`` with a boolean ``failed``."""
    valid_logins = with_known(logins, "user_id", "ts_s").where(
        F.col("outcome").isin("success", "fail")
    )
    return valid_logins.withColumn("failed", F.col("outcome") == "fail").drop("outcome")


def is_order_event(*event_types: str) -> Column:
    """Return a predicate matching order events of the given types that have a non-null timestamp."""
    return F.col("event_type").isin(*event_types) & F.col("ts_s").isNotNull()


def earliest_creation(*columns: str) -> Column:
    """Aggregate an order's events to the ``ts_s``, ``seq`` and given columns of its earliest create event, or null."""
    return F.min(F.when(is_order_event("create"), F.struct("ts_s", "seq", *columns)))


def earliest_event_time(*event_types: str) -> Column:
    """Aggregate an order's events to the earliest timestamp among the given event types, or null."""
    return F.min(F.when(is_order_event(*event_types), F.col("ts_s")))


def orders(order_events: DataFrame, *columns: str) -> DataFrame:
    """Return one row per created order, with ``ts_s`` and the given columns from its earliest create event."""
    created = (
        order_events.where(is_order_event("create"))
        .groupBy("order_id")
        .agg(earliest_creation(*columns).alias("row"))
    )
    return created.select("order_id", "row.*").drop("seq")


def is_valid_rating() -> Column:
    """Return a predicate matching feedback rows that are ratings from 1 to 5."""
    return (F.col("kind") == "rate") & F.col("rating").between(
        VALID_RATINGS[0], VALID_RATINGS[-1]
    )
