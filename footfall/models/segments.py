"""User segmentation by k-means clustering on behaviour shares."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.commands import command
from footfall.functions.behaviors import BEHAVIORS, is_behavior
from footfall.plans.events import read_events, with_known
from footfall.sinks.tables import replace_table
from footfall.storage.scratch import (
    materialize,
    create_scratch_folder,
    store_with_metrics,
)

Centroid = list[float]

SHARE_COLUMNS = tuple(f"{behavior}_share" for behavior in BEHAVIORS)
NUM_SEGMENTS = 4

# K-means can converge to a poor local optimum, so keep the best of this many initialisations.
NUM_INITS = 2


def segment_users(
    events: DataFrame, model_path: str, k: int = NUM_SEGMENTS
) -> DataFrame:
    """Return each user's behaviour shares and k-means ``segment``, saving centroids and sizes under ``segments``."""
    valid_events = with_known(events, "user_id").where(is_behavior(*BEHAVIORS))
    shares = [
        (F.count_if(is_behavior(code)) / F.count("*")).alias(name)
        for code, name in zip(BEHAVIORS, SHARE_COLUMNS)
    ]
    user_shares = materialize(valid_events.groupBy("user_id").agg(*shares))
    segmented = user_shares.withColumn(
        "segment", _nearest_centroid(_fit_centroids(user_shares, k))
    )
    summary = segmented.groupBy("segment").agg(
        F.count("*").alias("users"), *[F.avg(s).alias(s) for s in SHARE_COLUMNS]
    )
    replace_table(summary, f"{model_path}/segments")
    return segmented


def _fit_centroids(user_shares: DataFrame, k: int) -> list[Centroid]:
    """Fit k-means on distinct share vectors weighted by user count, since many users have identical shares."""
    points, (point_count,) = store_with_metrics(
        user_shares.groupBy(*SHARE_COLUMNS).count(), F.count("*")
    )
    if point_count <= k:
        return sorted(
            list(point) for point in points.rows.select(*SHARE_COLUMNS).collect()
        )
    vectors = VectorAssembler(
        inputCols=list(SHARE_COLUMNS), outputCol="features"
    ).transform(points.rows)
    models = [
        KMeans(k=k, weightCol="count", maxIter=100, tol=1e-3, seed=seed).fit(vectors)
        for seed in range(NUM_INITS)
    ]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(
        fill_empty_clusters(
            points.rows,
            [centroid.tolist() for centroid in best_model.clusterCenters()],
            k,
        )
    )


def fill_empty_clusters(
    points: DataFrame, centroids: list[Centroid], k: int
) -> list[Centroid]:
    """Reseed each empty cluster at the point farthest from its centroid. Requires at least ``k`` distinct points."""
    while True:
        farthest_expr = F.max(
            F.struct(F.array_min(_squared_distances(centroids)), *SHARE_COLUMNS)
        )
        farthest_by_cluster = dict(
            points.groupBy(_nearest_centroid(centroids)).agg(farthest_expr).collect()
        )
        if len(farthest_by_cluster) == k:
            return centroids
        _, *farthest_point = max(farthest_by_cluster.values())
        centroids = [
            *(centroids[cluster] for cluster in sorted(farthest_by_cluster)),
            farthest_point,
        ]


def _squared_distances(centroids: list[Centroid]) -> Column:
    return F.array(
        *[
            sum((F.col(s) - value) ** 2 for s, value in zip(SHARE_COLUMNS, centroid))
            for centroid in centroids
        ]
    )


def _nearest_centroid(centroids: list[Centroid]) -> Column:
    distances = _squared_distances(centroids).cast("array<double>")
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


@command
def user_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    model_path: str | None = None,
    segments: int = NUM_SEGMENTS,
) -> DataFrame:
    """Segment users by their shares of views, carts, favourites and purchases."""
    return segment_users(
        read_events(spark, data_dir),
        model_path or create_scratch_folder(spark, "model"),
        segments,
    )
