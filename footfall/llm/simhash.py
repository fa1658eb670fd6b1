"""Near-duplicate detection by SimHash fingerprints (Charikar, STOC 2002), searched with BK-trees.

Two fingerprints within Hamming distance r agree on two of any r + 2 bit blocks (Manku, Jain and Das Sarma, WWW 2007).
Each distinct fingerprint is therefore assigned to one bucket per pair of blocks, and oversized buckets are split again
on the bits in which their members differ. Buckets are divided into shards of bounded size. Each shard is indexed by a
BK-tree (Burkhard and Keller, CACM 1973) that is probed only from its own bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.batches import expand_ranges
from footfall.llm.corpus import (
    pack_row,
    document_key,
    read_corpus,
    unpack_row,
    configure_arrow_batch_size,
    clean_text,
)
from footfall.operators.graphs import connected_components
from footfall.operators.joins import lookup_join, repartitioned_lookup_join
from footfall.storage.scratch import materialize, store, store_with_metrics

BITS = 64
SHINGLE_SEED = 42
TREE_SCHEMA = "array<struct<fingerprint: bigint, parent: int, distance: int>>"
TREE_ARROW_TYPE = pa.list_(
    pa.struct(
        [("fingerprint", pa.int64()), ("parent", pa.int32()), ("distance", pa.int32())]
    )
)

# The shard count above which a bucket is split, and the maximum split depth. At radius 2 the splits leave 22, 15 and
# then 10 differing bits, so no bucket stays oversized. One that does at a larger radius is still searched in full.
CROWDED_SHARDS, SPLITS = 8, 3

# The number of probes that traverse their trees together, which bounds the size of the search frontier.
QUERY_BATCH_SIZE = 1024


def compute_simhash(text: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash of UTF-8 text: a bit is set if over half of the shingles' XXH64 hashes set it.

    A-Z are lower-cased and words are split on ASCII whitespace. Too few words form one shingle; no words hash to 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def hamming_distance(left: int, right: int) -> int:
    """Return the number of bits in which two signed 64-bit values differ."""
    return ((left ^ right) & 0xFFFF_FFFF_FFFF_FFFF).bit_count()


def build_tree(fingerprints: list[int]) -> list[tuple[int, int, int]]:
    """Build a BK-tree as a list of (fingerprint, parent index, distance to parent) nodes, root first."""
    nodes, children = [(fingerprints[0], -1, 0)], {}
    for fingerprint in fingerprints[1:]:
        edge = (0, hamming_distance(fingerprint, nodes[0][0]))
        while edge in children:
            edge = (
                children[edge],
                hamming_distance(fingerprint, nodes[children[edge]][0]),
            )
        children[edge] = len(nodes)
        nodes.append((fingerprint, *edge))
    return nodes


@dataclass(frozen=True)
class BKForest:
    """Multiple BK-trees concatenated into flat arrays. Each of the sorted ``edges`` encodes a parent and a distance
    as one integer, and ``children`` holds the corresponding child nodes.
    """

    fingerprints: np.ndarray
    roots: np.ndarray
    edges: np.ndarray
    children: np.ndarray

    @classmethod
    def of(cls, trees: pa.ListArray) -> BKForest:
        fingerprints, parents, distances = (
            field.to_numpy() for field in trees.flatten().flatten()
        )
        roots = np.flatnonzero(parents < 0)
        children = np.flatnonzero(parents >= 0)
        edges = _encode_edges(
            parents + np.repeat(roots, trees.value_lengths()), distances
        )[children]
        order = np.argsort(edges)
        return cls(fingerprints, roots, edges[order], children[order])

    def search(
        self, probes: np.ndarray, tree_indices: np.ndarray, radius: int
    ) -> np.ndarray:
        """Return all (probe, fingerprint) pairs within ``radius`` bits, from each probe's tree in ``tree_indices``.

        By the triangle inequality, matches lie only below edges within ``radius`` of the probe's distance to the node.
        """
        nodes = self.roots[tree_indices]
        matches = [np.empty((0, 2), np.int64)]
        while len(nodes):
            candidates = self.fingerprints[nodes]
            distances = np.bitwise_count((probes ^ candidates).view(np.uint64)).astype(
                np.int64
            )
            matches.append(
                np.column_stack(
                    [probes[distances <= radius], candidates[distances <= radius]]
                )
            )
            starts = np.searchsorted(
                self.edges, _encode_edges(nodes, distances - radius)
            )
            counts = (
                np.searchsorted(
                    self.edges, _encode_edges(nodes, distances + radius), "right"
                )
                - starts
            )
            probes = np.repeat(probes, counts)
            nodes = self.children[expand_ranges(starts, counts)]
        return np.concatenate(matches)


def link_fingerprints(
    fingerprints: DataFrame, radius: int, shard_size: int
) -> DataFrame:
    """Return (``source``, ``target``) edges with the same connected components as the graph of all ``fingerprint``
    pairs within Hamming distance ``radius``. Edges that a task finds redundant are omitted.
    """
    buckets = [
        F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask))
        for mask in _block_pair_masks(radius)
    ]
    distinct_fingerprints = materialize(fingerprints.select("fingerprint").distinct())
    members = distinct_fingerprints.withColumn("bucket", F.explode(F.array(*buckets)))
    members = _split_oversized_buckets(
        members, radius, CROWDED_SHARDS * shard_size, SPLITS
    )
    shard = F.pmod(
        F.xxhash64("fingerprint"), F.ceil(F.col("count") / shard_size)
    ).alias("shard")
    shards = members.groupBy("bucket", shard).agg(
        F.sort_array(F.collect_list("fingerprint")).alias("members")
    )

    @F.arrow_udf(TREE_SCHEMA)
    def build_tree_udf(members: pa.Array) -> pa.Array:
        return pa.array(
            (build_tree(shard.as_py()) for shard in members),
            TREE_ARROW_TYPE,
            size=len(members),
        )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            forest = BKForest.of(batch["tree"])
            probes = batch["probes"].flatten().to_numpy()
            tree_indices = pc.list_parent_indices(batch["probes"]).to_numpy()
            for start in range(0, len(probes), QUERY_BATCH_SIZE):
                probe_slice = slice(start, start + QUERY_BATCH_SIZE)
                yield _spanning_links(
                    forest.search(
                        probes[probe_slice], tree_indices[probe_slice], radius
                    )
                )

    trees = store(
        shards.select("bucket", "shard", build_tree_udf("members").alias("tree"))
    )
    # A shard's fingerprints probe its own tree and the earlier trees in its bucket. Each pair can run in any task.
    shard_pairs = trees.rows.select(
        "bucket",
        F.col("shard").alias("home"),
        F.explode(F.sequence(F.lit(0), "shard")).alias("shard"),
        F.col("tree.fingerprint").alias("probes"),
    )
    shard_pairs = repartitioned_lookup_join(
        shard_pairs, trees, ["bucket", "shard"], "home"
    )
    return shard_pairs.select("probes", "tree").mapInArrow(
        search_partition, "source bigint, target bigint"
    )


def find_near_duplicate_groups(
    docs: DataFrame, *, shingle_words: int = 3, radius: int = 2, shard_size: int = 1024
) -> DataFrame:
    """Return each row's ``doc_id``, signed ``fingerprint`` and ``component_id``, the smallest id in its group.

    Groups are the connected components of fingerprints within Hamming distance ``radius``. The search is exact:
    ``shard_size`` only limits tree size. The trees are broadcast if their measured size allows, and shuffled otherwise.

    Null and blank texts have fingerprint 0 and are matched like any other. Duplicate rows are preserved. A row with a
    null id takes its group's id, which is null if no member has one. Other columns are ignored.
    """
    grouped = _assign_duplicate_groups(
        docs, F.col("doc_id"), shingle_words, radius, shard_size
    )
    group_stats = grouped.groupBy("group").agg(
        F.min("key").alias("smallest"), F.count("*").alias("rows")
    )
    labelled = lookup_join(
        grouped, group_stats.where(F.col("rows") > 1).drop("rows"), ["group"], "left"
    )
    component_id = F.coalesce("smallest", "key").alias("component_id")
    return labelled.select(F.col("key").alias("doc_id"), "fingerprint", component_id)


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, radius: int = 2, shard_size: int = 1024
) -> DataFrame:
    """Deduplicate ``docs``, keeping the full row with the smallest id in each group of ``find_near_duplicate_groups``.

    Null ids sort last, ties on id are broken by text hash, and exact duplicates are reduced to one row.
    """
    grouped = _assign_duplicate_groups(
        docs, document_key(), shingle_words, radius, shard_size
    )
    canonical_key = F.min(F.struct(F.col("key.doc_id").isNull(), "key"))["key"].alias(
        "kept"
    )
    duplicate_groups = (
        grouped.groupBy("group")
        .agg(canonical_key, F.count("*").alias("rows"))
        .where(F.col("rows") > 1)
    )
    is_canonical = (F.col("key") == F.col("kept")).alias("stays")
    key_counts = (
        lookup_join(grouped, duplicate_groups.drop("rows"), ["group"])
        .groupBy("key", is_canonical)
        .count()
    )
    duplicate_keys = key_counts.where(~F.col("stays") | (F.col("count") > 1)).drop(
        "count"
    )
    duplicate_keys, (num_repeated_keys,) = store_with_metrics(
        duplicate_keys, F.count_if("stays")
    )
    flagged_docs = lookup_join(
        pack_row(docs, key=document_key()), duplicate_keys, ["key"], "left"
    )
    unique_docs = flagged_docs.where(F.col("stays").isNull())
    return unpack_row(
        unique_docs.unionByName(flagged_docs.where("stays").dropDuplicates(["key"]))
        if num_repeated_keys
        else unique_docs
    )


def _assign_duplicate_groups(
    docs: DataFrame, key: Column, shingle_words: int, radius: int, shard_size: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``group``. A group is identified by one of its fingerprints."""
    if shingle_words < 1 or not 0 <= radius <= BITS - 2:
        raise ValueError(
            f"shingles need a word and the radius is 0 to {BITS - 2}, not {shingle_words} and {radius}"
        )

    @F.arrow_udf("bigint")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    configure_arrow_batch_size(docs.sparkSession)
    fingerprints = materialize(
        docs.select(
            key.alias("key"),
            simhash_udf(clean_text().cast("binary")).alias("fingerprint"),
        )
    )
    components = connected_components(
        link_fingerprints(fingerprints, radius, shard_size)
    )
    labelled = lookup_join(
        fingerprints,
        components.withColumnRenamed("node", "fingerprint"),
        ["fingerprint"],
        "left",
    )
    return labelled.select(
        "key", "fingerprint", F.coalesce("component", "fingerprint").alias("group")
    )


def _block_pair_masks(radius: int) -> list[int]:
    """Return a signed bitmask for each pair of the ``radius`` + 2 bit blocks."""
    boundaries = [BITS * block // (radius + 2) for block in range(radius + 3)]
    block_masks = [(1 << high) - (1 << low) for low, high in pairwise(boundaries)]
    return (
        np.array(
            [left | right for left, right in combinations(block_masks, 2)], np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def _split_oversized_buckets(
    members: DataFrame, radius: int, max_bucket_size: int, remaining_splits: int
) -> DataFrame:
    """Split buckets above ``max_bucket_size``; return the members of each non-singleton ``bucket`` with its ``count``.

    The bits in which a bucket's members differ are assigned round-robin to ``radius`` + 1 blocks. Members within the
    radius agree on at least one block, so they still share a sub-bucket.
    """
    is_oversized = F.col("count") > max_bucket_size
    bucket_sizes = members.groupBy("bucket").count().where(F.col("count") > 1)
    bucket_sizes, (num_oversized,) = store_with_metrics(
        bucket_sizes, F.count_if(is_oversized)
    )
    members = lookup_join(members, bucket_sizes, ["bucket"])
    if not (num_oversized and remaining_splits):
        return members

    def hash_sub_bucket(mask: Column, block: Column) -> Column:
        return F.xxhash64("bucket", block, F.col("fingerprint").bitwiseAND(mask))

    members = materialize(members)
    oversized = members.where(is_oversized)
    differing_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
    bucket_masks = oversized.groupBy("bucket").agg(differing_bits.alias("differing"))
    bucket_masks = bucket_masks.select(
        "bucket", _round_robin_masks(F.col("differing"), radius + 1).alias("masks")
    )
    rebucketed = lookup_join(oversized, bucket_masks, ["bucket"])
    rebucketed = rebucketed.select(
        "fingerprint", F.explode(F.transform("masks", hash_sub_bucket)).alias("bucket")
    )
    return members.where(~is_oversized).unionByName(
        _split_oversized_buckets(
            rebucketed, radius, max_bucket_size, remaining_splits - 1
        )
    )


def _round_robin_masks(bits: Column, num_blocks: int) -> Column:
    """Distribute the set bits of ``bits`` round-robin across ``num_blocks`` masks."""
    set_bits = F.filter(
        F.lit(np.int64(1) << np.arange(BITS)), lambda bit: bits.bitwiseAND(bit) != 0
    )

    def build_mask(block: Column) -> Column:
        block_bits = F.filter(set_bits, lambda _, index: index % num_blocks == block)
        return F.aggregate(
            block_bits, F.lit(0).cast("bigint"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return F.transform(F.sequence(F.lit(0), F.lit(num_blocks - 1)), build_mask)


def _encode_edges(parents: np.ndarray, distances: np.ndarray) -> np.ndarray:
    return parents * (BITS + 1) + np.clip(distances, 0, BITS)


def _spanning_links(pairs: np.ndarray) -> pa.RecordBatch:
    """Reduce the pairs to a spanning forest that links each value to the minimum of its connected component."""
    values, edges = np.unique(pairs, return_inverse=True)
    edges = edges.reshape(-1, 2)
    roots = np.arange(len(values))
    while len(edges := edges[edges[:, 0] != edges[:, 1]]):
        np.minimum.at(roots, np.maximum(*edges.T), np.minimum(*edges.T))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        edges = roots[edges]
    is_non_root = values[roots] != values
    return pa.record_batch(
        {"source": values[is_non_root], "target": values[roots[is_non_root]]}
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal, and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
