"""Iterative graph algorithms built on joins and aggregations. Each iteration is materialized to truncate lineage."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.joins import fits_broadcast, lookup_join, repeated_lookup
from footfall.storage.scratch import StoredTable, materialize, store, store_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` label to each ``node`` that has an edge (``source``, ``target``) to another node.

    The label is one of the component's nodes. Each iteration contracts every node into the minimum of itself and its
    neighbours. The ordering alternates between node value, which collapses a star centred on its smallest node in one
    step, and a reseeded hash, which shrinks even a long chain by a constant fraction (Bögeholz, Brand and Todor,
    ICDE 2020).
    """
    label_maps: list[StoredTable] = []
    while True:
        graph, (edge_count,) = store_with_metrics(
            _deduplicate_edges(edges), F.count("*")
        )
        if not edge_count:
            return (
                _compose_labels(label_maps)
                if label_maps
                else graph.rows.toDF("node", "component")
            )
        label_maps.append(store(_min_neighbour_labels(graph.rows, len(label_maps))))
        edges = _relabel(
            _relabel(graph.rows, "source", label_maps[-1]), "target", label_maps[-1]
        )


def page_rank(
    nodes: DataFrame, edges: DataFrame, *, damping: float, iterations: int
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node``. Requires at least one iteration.

    ``edges`` has ``source``, ``target`` and the transition probability ``share``, which sums to 1 per source. Rank
    mass not propagated along an edge is redistributed uniformly over all nodes, so the scores always sum to 1.
    """
    # Iterate on numeric IDs because node names may be long.
    node_ids, (node_count,) = store_with_metrics(
        nodes.withColumn("id", F.monotonically_increasing_id()), F.count("*")
    )
    links = lookup_join(edges, node_ids.renamed({"node": "source"}), ["source"])
    links = lookup_join(
        links,
        node_ids.renamed({"node": "target", "id": "target_id"}),
        ["target"],
        sized_like=edges,
    )
    # Sort by target so contributions to the same node are combined map-side before the shuffle.
    links = materialize(
        links.select("id", "target_id", "share").sort("target_id", "id")
    )

    contribs = None
    base_score = 1 / max(node_count, 1)
    with repeated_lookup(links, ["id"], "left") as join_links:
        for _ in range(iterations):
            scored_links = (
                links.withColumn("received", F.lit(0.0))
                if contribs is None
                else join_links(contribs)
            )
            contrib_sum = (
                F.sum(F.col("share") * F.coalesce("received", F.lit(0.0)))
                + F.sum("share") * base_score
            )
            next_contribs = (
                scored_links.groupBy("target_id")
                .agg(damping * contrib_sum)
                .toDF("id", "received")
            )
            prev_contribs = contribs
            contribs, (total,) = store_with_metrics(next_contribs, F.sum("received"))
            base_score = (1 - (total or 0.0)) / max(node_count, 1)
            if prev_contribs:
                prev_contribs.location.remove()
    score = F.coalesce("received", F.lit(0.0)) + base_score
    return lookup_join(node_ids.rows, contribs, ["id"], "left").select(
        "node", score.alias("score")
    )


def find_ancestors(tree: DataFrame) -> StoredTable:
    """Compute the reflexive transitive closure of a (``node``, ``parent``) table as (``node``, ``ancestor``) pairs.

    An unknown parent ends a path, and cycles are allowed. Uses path doubling: in each iteration, a node
    inherits the known ancestors of its farthest known ancestor.
    """
    self_paths = tree.select(
        "node", F.col("node").alias("ancestor"), F.lit(0).alias("steps")
    )
    parent_paths = tree.select(
        "node", F.col("parent").alias("ancestor"), F.lit(1).alias("steps")
    )
    paths = self_paths.unionByName(
        parent_paths.join(self_paths.select("ancestor"), "ancestor", "left_semi")
    )
    max_steps = 1
    while True:
        shortest_paths = paths.groupBy("node", "ancestor").agg(
            F.min("steps").alias("steps")
        )
        stored, (frontier_count,) = store_with_metrics(
            shortest_paths, F.count_if(F.col("steps") == max_steps)
        )
        paths = stored.rows
        if not frontier_count:
            return replace(stored, rows=paths.drop("steps"))
        frontier = paths.where(F.col("steps") == max_steps).select(
            "node", F.col("ancestor").alias("via")
        )
        extensions = paths.select(
            F.col("node").alias("via"),
            "ancestor",
            (F.col("steps") + max_steps).alias("steps"),
        )
        paths = paths.unionByName(frontier.join(extensions, "via").drop("via"))
        max_steps *= 2


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    endpoints = F.least("source", "target").alias("source"), F.greatest(
        "source", "target"
    ).alias("target")
    return edges.where(F.col("source") != F.col("target")).select(*endpoints).distinct()


def _min_neighbour_labels(edges: DataFrame, iteration: int) -> DataFrame:
    endpoints = F.array("source", "target")
    neighbours = edges.withColumn("node", F.explode(endpoints)).withColumn(
        "neighbour", F.explode(endpoints)
    )
    priority = (
        F.xxhash64(F.lit(f"pass {iteration}"), "neighbour")
        if iteration % 2
        else F.col("neighbour")
    )
    return neighbours.groupBy("node").agg(
        F.min_by("neighbour", priority).alias("component")
    )


def _compose_labels(label_maps: list[StoredTable]) -> DataFrame:
    """Compose the progressively smaller per-iteration label mappings to get each original node's final component."""
    first, *rest = label_maps
    if len(rest) > 1 and not fits_broadcast(rest[1]):
        rest = [store(_compose_labels(rest))]
    return reduce(
        lambda labels, label_map: _relabel(labels, "component", label_map),
        rest,
        first.rows,
    )


def _relabel(df: DataFrame, column: str, label_map: StoredTable) -> DataFrame:
    """Replace the nodes in ``column`` with their component labels, leaving unmatched nodes unchanged."""
    labelled = lookup_join(
        df, label_map.renamed({"component": "_label", "node": column}), [column], "left"
    )
    return labelled.withColumn(column, F.coalesce("_label", column)).select(*df.columns)
