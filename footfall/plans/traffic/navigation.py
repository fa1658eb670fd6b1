"""Page transitions, PageRank and engagement metrics. Visitors are identified by IP address."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.commands import command
from footfall.operators.graphs import page_rank
from footfall.operators.joins import lookup_join
from footfall.operators.ordered import order_within_keys
from footfall.plans.events import page_requests, read_requests
from footfall.plans.traffic.journeys import SESSION_GAP_S
from footfall.storage.scratch import materialize


def count_transitions(requests: DataFrame, gap_s: int = SESSION_GAP_S) -> DataFrame:
    """Count page-to-page transitions (``moves``) and their ``share`` of all transitions from the source page.

    A transition is two consecutive page requests from the same IP address, at most ``gap_s`` apart.
    """
    return _count_page_transitions(_materialize_page_requests(requests), gap_s)


def compute_page_rank_scores(
    requests: DataFrame, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Compute each page's PageRank ``score`` on the transition graph, weighted by transition frequency."""
    page_views = _materialize_page_requests(requests)
    pages = page_views.select(F.col("page").alias("node")).distinct()
    transitions = _count_page_transitions(page_views, SESSION_GAP_S).select(
        "from_page", "to_page", "share"
    )
    scores = page_rank(
        pages,
        transitions.toDF("source", "target", "share"),
        damping=damping,
        iterations=iterations,
    )
    return scores.withColumnRenamed("node", "page")


def compute_page_engagement(
    requests: DataFrame, gap_s: int = SESSION_GAP_S
) -> DataFrame:
    """Compute entrances, exits, bounces and mean time on page (until the session's next request) for each page.

    A request that continues a session also emits a record for the previous page, marking it as a non-exit and, if it
    was the landing page, a non-bounce. Using only preceding rows keeps this to one ordered scan.
    """
    time_on_page_s = F.col("ts_s") - F.col("before.ts_s")
    lagged_views = (
        order_within_keys(_materialize_page_requests(requests), ["ip"], ["ts_s", "seq"])
        .with_previous("before", F.struct("ts_s", "page"))
        .with_column("stay_s", F.when(time_on_page_s <= gap_s, time_on_page_s))
        .with_previous("from_entrance", F.col("stay_s").isNull())
        .rows
    )
    view = F.struct(
        "page",
        F.col("stay_s").isNull().alias("entrance"),
        F.lit(None).cast("bigint").alias("stay_s"),
    )
    transition = F.struct(
        "before.page", F.col("from_entrance").alias("entrance"), "stay_s"
    )
    is_transition = F.col("stay_s").isNotNull()
    is_entrance = F.col("entrance")
    page_events = lagged_views.select(
        F.inline(
            F.when(is_transition, F.array(view, transition)).otherwise(F.array(view))
        )
    )
    view_count = F.count_if(~is_transition)
    entrances = F.count_if(~is_transition & is_entrance)
    bounces = entrances - F.count_if(is_transition & is_entrance)
    return page_events.groupBy("page").agg(
        view_count.alias("view_count"),
        entrances.alias("entrances"),
        (view_count - F.count_if(is_transition)).alias("exits"),
        bounces.alias("bounces"),
        F.try_divide(bounces, entrances).alias("bounce_rate"),
        F.avg("stay_s").alias("mean_stay_s"),
    )


def _materialize_page_requests(requests: DataFrame) -> DataFrame:
    return materialize(page_requests(requests).select("ip", "ts_s", "seq", "page"))


def _count_page_transitions(page_views: DataFrame, gap_s: int) -> DataFrame:
    lagged_views = (
        order_within_keys(page_views, ["ip"], ["ts_s", "seq"])
        .with_previous("before", F.struct("ts_s", "page"))
        .rows
    )
    transitions = materialize(
        lagged_views.where(F.col("ts_s") - F.col("before.ts_s") <= gap_s)
        .groupBy(
            F.col("before.page").alias("from_page"), F.col("page").alias("to_page")
        )
        .agg(F.count("*").alias("moves"))
    )
    totals = transitions.groupBy("from_page").agg(F.sum("moves").alias("total"))
    return (
        lookup_join(transitions, totals, ["from_page"])
        .withColumn("share", F.col("moves") / F.col("total"))
        .drop("total")
    )


@command
def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page-to-page transitions."""
    return count_transitions(read_requests(spark, data_dir))


@command
def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score pages by PageRank on the page transition graph."""
    return compute_page_rank_scores(read_requests(spark, data_dir))


@command
def page_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report entrances, exits, bounces and mean time on page for each page."""
    return compute_page_engagement(read_requests(spark, data_dir))
