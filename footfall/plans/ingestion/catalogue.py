"""Enrich shop events with category names from the catalogue and report data quality issues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.commands import command
from footfall.functions.behaviors import BEHAVIORS, is_behavior
from footfall.functions.clock import day_number, format_day
from footfall.operators.joins import lookup_join
from footfall.plans.events import read_events
from footfall.sources.side_files import read_side_file
from footfall.sources.tables import SCHEMAS, table_path
from footfall.storage.scratch import StoredTable


def add_category_names(events: DataFrame, side_file: str) -> DataFrame:
    """Look up each event's ``category_name`` in a side file, and flag matched categories in ``is_known``."""
    catalogue = read_side_file(events.sparkSession, side_file, SCHEMAS["categories"])
    category_names = catalogue.rows.select(
        "category_id", "category_name", F.lit(True).alias("is_known")
    )
    enriched = lookup_join(
        events, StoredTable(category_names, catalogue.location), ["category_id"], "left"
    )
    return enriched.fillna({"is_known": False}).select(
        *events.columns, "category_name", "is_known"
    )


def build_quality_report(events: DataFrame, side_file: str) -> DataFrame:
    """Return daily counts of events, null IDs, unknown categories, invalid behaviours and duplicates."""
    event_counts = events.groupBy(
        "user_id", "item_id", "category_id", "behavior", "ts_s"
    ).count()
    checks = {
        "null_users": F.col("user_id").isNull(),
        "null_items": F.col("item_id").isNull(),
        "null_categories": F.col("category_id").isNull(),
        "unknown_categories": F.col("category_id").isNotNull() & ~F.col("is_known"),
        "odd_behaviors": F.col("behavior").isNull() | ~is_behavior(*BEHAVIORS),
    }
    daily = (
        add_category_names(event_counts, side_file)
        .groupBy(day_number("ts_s").alias("day_utc"))
        .agg(
            F.sum("count").alias("events"),
            *[
                F.sum(F.when(condition, F.col("count")).otherwise(0)).alias(name)
                for name, condition in checks.items()
            ],
            F.sum(F.col("count") - 1).alias("resent"),
        )
    )
    return daily.withColumn(
        "day_utc", F.coalesce(format_day("day_utc"), F.lit("unknown"))
    )


@command
def enrich_from_side_file(
    spark: SparkSession, data_dir: str, *, side_file: str | None = None
) -> DataFrame:
    """Enrich every event with its category name from a side file, by default the stored catalogue."""
    events = read_events(spark, data_dir).select("seq", "item_id", "category_id")
    return add_category_names(events, side_file or table_path(data_dir, "categories"))


@command
def behavior_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values, unknown codes and duplicate events per day, to validate the data behind the metrics."""
    return build_quality_report(
        read_events(spark, data_dir), table_path(data_dir, "categories")
    )
