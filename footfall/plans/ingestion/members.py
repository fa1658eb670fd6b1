"""Upsert member registrations and enrich members with their cities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.commands import command
from footfall.operators.joins import many_to_many_join
from footfall.plans.events import with_known
from footfall.sinks.keyed_table import KeyedTable
from footfall.sources.lines import MEMBER_FORMAT
from footfall.sources.tables import read_table
from footfall.storage.scratch import create_scratch_folder


class MemberTable:
    """Table of the latest registration per member. Merges are idempotent and independent of batch order."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, ["id"], version="last_seq")

    def merge(self, lines: DataFrame) -> None:
        """Upsert a batch of (``seq``, ``line``) rows, skipping invalid lines."""
        record = F.struct("name", "age", F.col("seq").alias("last_seq"))
        latest_records = (
            MEMBER_FORMAT.parse(lines)
            .groupBy("id")
            .agg(F.max_by(record, "seq").alias("record"))
        )
        self.table.upsert(latest_records.select("id", "record.*"))

    def read(self) -> DataFrame:
        """Return the current record for each member."""
        return self.table.read()


def attach_cities(members: DataFrame, member_cities: DataFrame) -> DataFrame:
    """Join members to cities on member id. The join is many-to-many, so duplicate keys on either side fan out."""
    cities = with_known(member_cities, "user_id").select(
        F.col("user_id").alias("id"), "city"
    )
    return many_to_many_join(members.select("id", "name"), cities, ["id"])


@command
def upsert_members(
    spark: SparkSession, data_dir: str, *, table_path: str | None = None
) -> DataFrame:
    """Upsert the stored registration lines into the member table in two batches, split at the median ``seq``."""
    member_table = MemberTable(
        spark, table_path or create_scratch_folder(spark, "members")
    )
    lines = read_table(spark, data_dir, "member_lines")
    median_seq = lines.agg(F.percentile_approx("seq", 0.5)).first()[0] or 0
    member_table.merge(lines.where(F.col("seq") <= median_seq))
    member_table.merge(lines.where(F.col("seq") > median_seq))
    return member_table.read()


@command
def join_member_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join registered members with their delivery cities."""
    members = MEMBER_FORMAT.parse(read_table(spark, data_dir, "member_lines"))
    return attach_cities(members, read_table(spark, data_dir, "member_cities"))
