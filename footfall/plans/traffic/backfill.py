"""A persisted hourly traffic table that supports backfilling late-arriving data."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.commands import command
from footfall.functions.clock import window_end_ms
from footfall.operators.joins import semi_join_with_pushdown
from footfall.plans.events import read_events, views
from footfall.sinks.keyed_table import KeyedTable
from footfall.sinks.tables import replace_table
from footfall.sources.lines import BEHAVIOR_FORMAT
from footfall.sources.tables import read_table
from footfall.sources.text import read_lines
from footfall.storage.scratch import materialize, create_scratch_folder

INITIAL_LOAD = "first-load"


class HourlyTraffic:
    """Hourly views and unique visitors, with ``added_pv`` counting the views backfilled after the initial load.

    Distinct counts are not additive, so view counts per hour and user are stored in one partition per delivery
    (a named batch of events). Merges are idempotent and recompute only the affected hours. A corrected delivery
    with the same name overwrites the original, and hours that appeared only in the original are also recomputed.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.visits_path = f"{path}/visits"
        self.hours = KeyedTable(spark, f"{path}/hours", ["window_end_ms"])

    def merge(self, events: DataFrame, delivery: str) -> None:
        """Merge a batch of events, identified by ``delivery``, into the hourly table."""
        if not re.fullmatch(r"[\w.-]+", delivery):
            raise ValueError(
                f"a delivery name has only letters, digits and _ . - but got {delivery!r}"
            )
        views_per_user = (
            views(events, "ts_s").groupBy(window_end_ms("ts_s"), "user_id").count()
        )
        delivery_visits = replace_table(
            views_per_user.sortWithinPartitions("window_end_ms"),
            f"{self.visits_path}/delivery={delivery}",
        )
        schema = delivery_visits.withColumn("delivery", F.lit(delivery)).schema
        affected_hours = delivery_visits.select("window_end_ms")
        if self.hours.exists():
            existing_hours = self.hours.read().where(
                F.array_contains("deliveries", delivery)
            )
            affected_hours = affected_hours.union(
                existing_hours.select("window_end_ms")
            )
        affected_hours = materialize(affected_hours.distinct())
        visits = semi_join_with_pushdown(
            self.spark.read.schema(schema).parquet(self.visits_path),
            affected_hours,
            "window_end_ms",
        )
        visits = visits.unionByName(
            affected_hours.withColumn("count", F.lit(0)), allowMissingColumns=True
        )
        backfilled_views = F.when(
            F.col("delivery") != INITIAL_LOAD, F.col("count")
        ).otherwise(0)
        self.hours.upsert(
            visits.groupBy("window_end_ms").agg(
                F.sum("count").alias("pv"),
                F.count_distinct("user_id").alias("uv"),
                F.sum(backfilled_views).alias("added_pv"),
                F.collect_set("delivery").alias("deliveries"),
            )
        )

    def read(self) -> DataFrame:
        """Return the current hourly traffic, excluding hours with no views."""
        return self.hours.read().where(F.col("pv") > 0).drop("deliveries")


@command
def backfill_from_files(
    spark: SparkSession,
    input_path: str,
    table_path: str,
    delivery: str,
    *,
    strict: bool = False,
) -> DataFrame:
    """Merge a named delivery of behaviour text files into the hourly traffic table."""
    traffic = HourlyTraffic(spark, table_path)
    traffic.merge(
        BEHAVIOR_FORMAT.parse(read_lines(spark, input_path), strict=strict), delivery
    )
    return traffic.read()


@command
def backfill_hourly_traffic(
    spark: SparkSession, data_dir: str, *, table_path: str | None = None
) -> DataFrame:
    """Load hourly traffic from the typed events, then backfill the raw behaviour lines as a late delivery."""
    traffic = HourlyTraffic(
        spark, table_path or create_scratch_folder(spark, "hourly-traffic")
    )
    traffic.merge(read_events(spark, data_dir), INITIAL_LOAD)
    traffic.merge(
        BEHAVIOR_FORMAT.parse(read_table(spark, data_dir, "behavior_lines")),
        "behavior_lines",
    )
    return traffic.read()
