"""Exact top-k search by inner product, with one ball tree per shard (Ram and Gray, KDD 2012).

Each block of queries searches one shard first. Each query's kth score there becomes a lower bound for all other
shards, which prune the nodes that cannot reach it and return only the vectors that do.
"""

from __future__ import annotations

import heapq
import io
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.corpus import read_corpus
from footfall.operators.joins import repartitioned_lookup_join
from footfall.operators.ranking import top_n
from footfall.settings import MIB
from footfall.storage.scratch import StoredTable, materialize, store

LEAF_ROWS = 128
MIN_GROUP_BYTES = MIB
MATCHES_SCHEMA = "query_id bigint, vec_id bigint, score bigint"

# Doubles represent integers exactly up to this value. Bounds are widened by far more than their rounding error.
MAX_EXACT_DOUBLE = 2.0**53
BOUND_TOLERANCE = 1e-9

# Vectors with a smaller squared norm have inner products that fit in 64 bits and exceed ``NO_SCORE``.
MAX_SQUARED_NORM = 9.2e18
NO_SCORE = -(2**63) + 1


@dataclass(frozen=True)
class BallTree:
    """A ball tree of integer vectors, stored in tree order. Node ``i`` covers the rows ``spans[i]``, all within
    ``radii[i]`` of ``centres[i]``. Its children are ``children[i]`` and ``children[i] + 1``; 0 marks a leaf.
    """

    ids: np.ndarray
    points: np.ndarray
    spans: np.ndarray
    centres: np.ndarray
    radii: np.ndarray
    children: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, points: np.ndarray, leaf_rows: int = LEAF_ROWS
    ) -> BallTree:
        """Build a tree by repeatedly splitting nodes at the median along the axis between two distant points."""
        order = np.argsort(ids)
        spans = [(0, len(ids))]
        centres = []
        radii = []
        children = []
        for start, end in spans:
            node_points = points[order[start:end]].astype(np.float64)
            centres.append(node_points.mean(axis=0))
            distances = np.linalg.norm(node_points - centres[-1], axis=1)
            radii.append(distances.max())
            children.append(len(spans) if end - start > leaf_rows else 0)
            if children[-1]:
                pivot = node_points[distances.argmax()]
                axis = (
                    node_points[np.linalg.norm(node_points - pivot, axis=1).argmax()]
                    - pivot
                )
                order[start:end] = order[start:end][
                    np.argsort(node_points @ axis, kind="stable")
                ]
                spans += [(start, (start + end) // 2), ((start + end) // 2, end)]
        min_dtype = np.min_scalar_type(-int(np.abs(points).max(initial=0)) - 1)
        return cls(
            ids[order],
            points[order].astype(min_dtype),
            *map(np.array, (spans, centres, radii, children)),
        )

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(buffer, **vars(self))
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> BallTree:
        return cls(**np.load(io.BytesIO(data)))

    def search(self, queries: np.ndarray, top_k: TopKMatches) -> int:
        """Update ``top_k`` with every row that could qualify, and return the number of scores computed.

        Nodes are visited best-first by their upper bound, centre · query + radius × |query|, and are pruned for
        queries whose current kth score exceeds that bound.
        """
        dimensions = self.points.shape[1]
        queries = np.pad(
            queries[:, :dimensions],
            ((0, 0), (0, max(0, dimensions - queries.shape[1]))),
        )
        float_queries = queries.astype(np.float64)
        norms = np.linalg.norm(float_queries, axis=1)
        max_scores = norms * (np.linalg.norm(self.centres[0]) + self.radii[0])
        query_matrix = float_queries if max_scores.max() < MAX_EXACT_DOUBLE else queries

        def make_heap_entry(node: int, active: np.ndarray) -> tuple:
            bounds = (
                float_queries[active] @ self.centres[node]
                + self.radii[node] * norms[active]
            )
            bounds += BOUND_TOLERANCE * max_scores[active]
            return -bounds.max(), node, active, bounds

        frontier = [make_heap_entry(0, np.arange(len(queries)))]
        num_scored = 0
        while frontier:
            _, node, active, bounds = heapq.heappop(frontier)
            active = active[bounds >= top_k.kth[active]]
            if len(active) and self.children[node]:
                heapq.heappush(frontier, make_heap_entry(self.children[node], active))
                heapq.heappush(
                    frontier, make_heap_entry(self.children[node] + 1, active)
                )
            elif len(active):
                rows = slice(*self.spans[node])
                scores = query_matrix[active] @ self.points[rows].T.astype(
                    query_matrix.dtype
                )
                top_k.offer(active, self.ids[rows], scores.astype(np.int64))
                num_scored += scores.size
        return num_scored


class TopKMatches:
    """The running top ``k`` matches of each query, and the ``kth`` score that a new match must reach to qualify."""

    def __init__(
        self, query_ids: np.ndarray, k: int, kth: np.ndarray, exclude_self: bool
    ):
        self.query_ids = query_ids
        self.kth = kth.copy()
        self.exclude_self = exclude_self
        self.scores = np.full((len(query_ids), k), NO_SCORE, np.int64)
        self.ids = np.zeros((len(query_ids), k), np.int64)

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge the candidate ``ids`` and their ``scores`` into the top k of the queries at ``query_indices``."""
        eligible = scores >= self.kth[query_indices, None]
        if self.exclude_self:
            eligible &= ids != self.query_ids[query_indices, None]
        has_candidates = eligible.any(axis=1)
        query_indices, scores = query_indices[has_candidates], np.where(
            eligible[has_candidates], scores[has_candidates], NO_SCORE
        )
        ids = np.hstack([self.ids[query_indices], np.broadcast_to(ids, scores.shape)])
        scores = np.hstack([self.scores[query_indices], scores])
        ranking = np.lexsort((ids, -scores))[:, : self.ids.shape[1]]
        self.ids[query_indices], self.scores[query_indices] = (
            np.take_along_axis(array, ranking, 1) for array in (ids, scores)
        )
        self.kth[query_indices] = np.maximum(
            self.kth[query_indices], self.scores[query_indices, -1]
        )

    def matches(self) -> pa.RecordBatch:
        has_score = self.scores > NO_SCORE
        query_ids = np.repeat(self.query_ids, has_score.sum(axis=1))
        return pa.record_batch(
            {
                "query_id": query_ids,
                "vec_id": self.ids[has_score],
                "score": self.scores[has_score],
            }
        )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    exclude_self: bool = True,
    shard_bytes: int = 32 * MIB,
    block_bytes: int = 2 * MIB,
) -> DataFrame:
    """Return each query's ``k`` highest inner products as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs have a ``vec_id`` and an integer ``vector``. Ties go to the smaller id, and with ``exclude_self`` a
    query does not match its own id. A task holds one shard of up to about ``shard_bytes`` and one query block of about
    ``block_bytes``. Both are hash-partitioned by id, so equal vectors cause no skew. Neither size affects the result.

    Rows are dropped if their id, their vector or one of its components is null, or if their squared norm nearly
    overflows 64 bits. Rows are deduplicated by id, keeping the smallest vector. Shorter vectors are zero-padded.
    Other columns are ignored, and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError(f"a search returns at least one match, not {k}")
    sharded, num_shards = _assign_groups(candidates, "shard", shard_bytes)
    # Give each shard its own task; hash partitioning would put several shards in one partition.
    by_shard = sharded.repartitionById(num_shards, "shard").groupBy("shard")
    trees = store(by_shard.applyInArrow(_build_shard, "shard int, tree binary"))
    queries, _ = _assign_groups(queries, "block", block_bytes)
    initial_shard = F.pmod("block", F.lit(num_shards))

    unbounded_queries = queries.withColumn("kth", F.lit(NO_SCORE))
    initial_matches = materialize(
        _search_shards(
            unbounded_queries, F.array(initial_shard), trees, k, exclude_self
        )
    )
    kth_scores = initial_matches.groupBy(F.col("query_id").alias("vec_id")).agg(
        F.when(F.count("*") == k, F.min("score")).alias("kth")
    )
    bounded_queries = queries.join(kth_scores, "vec_id", "left").withColumn(
        "kth", F.coalesce("kth", F.lit(NO_SCORE))
    )
    remaining_shards = F.array_remove(
        F.sequence(F.lit(0), F.lit(num_shards - 1)), initial_shard
    )
    matches = initial_matches.unionByName(
        _search_shards(bounded_queries, remaining_shards, trees, k, exclude_self)
    )
    return top_n(matches, ["query_id"], "score", "vec_id", k).select(
        "query_id", "rank", "vec_id", "score"
    )


def quantise(vector: Column, scale: int) -> Column:
    """Quantise each component x to floor(``scale`` × x), or null if that is not finite or overflows 64 bits."""

    def quantise_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    return F.transform(vector, quantise_component)


def _assign_groups(
    vectors: DataFrame, name: str, max_bytes: int
) -> tuple[DataFrame, int]:
    """Hash the valid, deduplicated vectors into groups of up to about ``max_bytes``, or smaller to avoid idle cores.
    Return the vectors with their group id in column ``name``, and the number of groups.
    """
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    valid_vectors = vectors.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )
    valid_vectors = valid_vectors.where(
        F.col("vec_id").isNotNull() & (squared_norm < MAX_SQUARED_NORM)
    )
    stored = store(valid_vectors.groupBy("vec_id").agg(F.min("vector").alias("vector")))
    size_bytes = stored.memory_bytes()
    num_cores = vectors.sparkSession.sparkContext.defaultParallelism
    num_groups = max(
        1,
        math.ceil(size_bytes / max_bytes),
        min(num_cores, size_bytes // MIN_GROUP_BYTES),
    )
    return (
        stored.rows.withColumn(
            name, F.pmod(F.xxhash64("vec_id"), F.lit(num_groups)).cast("int")
        ),
        num_groups,
    )


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max()), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _build_shard(rows: pa.Table) -> pa.Table:
    tree = BallTree.build(
        rows["vec_id"].to_numpy(), _to_matrix(rows["vector"].combine_chunks())
    )
    return pa.table({"shard": rows["shard"][:1], "tree": [tree.to_bytes()]})


def _search_shards(
    queries: DataFrame,
    shard_ids: Column,
    trees: StoredTable,
    k: int,
    exclude_self: bool,
) -> DataFrame:
    """Search the trees listed in ``shard_ids`` for each ``block`` of queries, using ``kth`` as the minimum score."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, tree in zip(batch["queries"], batch["tree"]):
                ids, vectors, kth = block.values.flatten()
                top_k = TopKMatches(ids.to_numpy(), k, kth.to_numpy(), exclude_self)
                BallTree.from_bytes(tree.as_py()).search(_to_matrix(vectors), top_k)
                yield top_k.matches()

    blocks = queries.groupBy("block").agg(
        F.collect_list(F.struct("vec_id", "vector", "kth")).alias("queries")
    )
    block_tree_pairs = repartitioned_lookup_join(
        blocks.withColumn("shard", F.explode(shard_ids)), trees, ["shard"], "block"
    )
    return block_tree_pairs.select("queries", "tree").mapInArrow(
        search_partition, MATCHES_SCHEMA
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, *, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Return the top ``k`` neighbours by inner product of every ``query_every``-th embedding, quantised to 1/256."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantise(F.col("embedding"), 256).alias("vector")
    )
    return top_inner_products(
        vectors.where(F.col("vec_id") % query_every == 0), vectors, k
    )
