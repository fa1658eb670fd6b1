"""Benchmark decontamination: detect test items in training documents, including edited or partly paraphrased copies.

Every word n-gram of a test item is a seed. Frequent n-grams are not filtered out, because a widely copied excerpt makes
its own n-grams frequent. The passages around seed hits are joined to the items containing those seeds, and each
candidate pair is scored by local alignment (Smith and Waterman, 1981) unless an upper bound on its score prunes it. The
corpus is scanned once to split the words around seed hits into fixed-size tiles. Only tiles are shuffled, and each item
is joined only to the tiles around its own seeds, so a document containing an entire benchmark costs no more than the
same items in separate documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.batches import (
    TokenizedTexts,
    lengths_to_offsets,
    split_batches,
    expand_ranges,
)
from footfall.llm.bloom import BloomFilter, BloomConfig, build_bloom_filter
from footfall.llm.corpus import (
    pack_row,
    document_key,
    read_corpus,
    unpack_row,
    configure_arrow_batch_size,
    clean_text,
)
from footfall.operators.joins import lookup_join
from footfall.settings import get_parallelism
from footfall.storage.scratch import StoredTable, materialize, store, store_with_metrics

# Alignment scoring: the reward for a matching word, and the penalties for a substitution and an insertion or deletion.
MATCH, MISMATCH, GAP = 2, 1, 1

TILE_WORDS = 64

# The Bloom filter drops most n-grams before the join and is sized for at most this many keys (48 MiB). Additional
# keys only raise the false positive rate, so more n-grams reach the join.
FILTER_KEYS = 1 << 24
FILTER_BITS_PER_KEY = 24
FILTER_PROBES = 10


@dataclass(frozen=True)
class ContaminationConfig:
    """Thresholds for matching a document to a test item.

    An item is aligned wherever a document shares ``seed_words`` consecutive words with it. To count as a match, the
    alignment must score the equivalent of a ``similarity`` fraction of the item's words, and at least ``least_words``
    words. A score equivalent to ``enough_words`` words is a match regardless of item length.
    """

    seed_words: int = 3
    similarity: float = 0.5
    least_words: int = 6
    enough_words: int = 13

    def least_score(self, item_length: int) -> float:
        return MATCH * max(
            self.least_words, min(self.similarity * item_length, self.enough_words)
        )


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment's score and its earliest end positions in the item and the passage.

    The scoring matrix is filled row by row. Gaps within a row are computed as a cumulative maximum over scores offset
    by the gap penalty.
    """
    gap_offsets = GAP * np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    best = (0, 0, 0)
    for item_end, word in enumerate(item, 1):
        row[1:] = np.maximum(
            row[:-1] + np.where(passage == word, MATCH, -MISMATCH), row[1:] - GAP
        )
        row = np.maximum.accumulate(np.maximum(row, 0) + gap_offsets) - gap_offsets
        passage_end = int(row.argmax())
        if row[passage_end] > best[0]:
            best = (int(row[passage_end]), item_end, passage_end)
    return best


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return one row per matching pair of document and benchmark item (``item_id``, ``text``).

    The output columns are ``doc_id``, ``item_id``, and the best alignment's ``score``, ``similarity`` (1 for a verbatim
    copy of the whole item), ``start_word`` and ``end_word`` in the document. Matching ignores case and punctuation.

    Null or empty texts and items shorter than ``least_words`` never match. Documents are evaluated independently, and
    duplicate rows are reported once. Null ids are preserved. Ties go to the earliest alignment. Other columns are
    ignored, and the result is empty if either input is empty.
    """
    return _find_matches(docs, benchmark, config).select(
        "key.doc_id", "item_id", "best.*"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return the rows not flagged by ``find_contamination``, preserving all columns and duplicates."""
    contaminated_keys = _find_matches(docs, benchmark, config).select("key").distinct()
    return unpack_row(
        lookup_join(
            pack_row(docs, key=document_key()), contaminated_keys, ["key"], "left_anti"
        )
    )


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, config: ContaminationConfig
) -> DataFrame:
    configure_arrow_batch_size(docs.sparkSession)
    n = config.seed_words
    # Search radius: an alignment with a positive score cannot span more tiles than this.
    radius = F.ceil(F.size("item_words") * (1 + MATCH // GAP) / TILE_WORDS)
    items, (max_radius, ngram_count) = store_with_metrics(
        _tokenize_items(benchmark, n).where(F.size("item_words") >= config.least_words),
        F.max(radius),
        F.sum(F.size("grams")),
    )
    bloom_config = BloomConfig.for_keys(
        min(ngram_count or 0, FILTER_KEYS), FILTER_BITS_PER_KEY, FILTER_PROBES
    )
    seeds = store(
        items.rows.select(
            F.explode("grams").alias("gram"), "item", radius.alias("reach")
        )
    )
    texts = docs.select(document_key().alias("key"), clean_text().alias("text"))

    tiles = materialize(
        _build_tiles(
            texts,
            build_bloom_filter(seeds.rows.select("gram"), bloom_config),
            n,
            max_radius or 0,
        )
    )
    candidate_tiles = _tiles_around_seeds(tiles, seeds)
    pairs = candidate_tiles.join(tiles, ["document", "tile"]).repartition(
        get_parallelism(docs.sparkSession), "document", "item"
    )
    pairs = pairs.groupBy("document", "item", "key").agg(
        F.sort_array(F.collect_list(F.struct("tile", "words"))).alias("tiles")
    )
    pairs = lookup_join(pairs, items, ["item"], sized_like=candidate_tiles)
    alignments = _align_pairs(
        pairs.select("key", "item_id", "tiles", "item_words"), config
    )
    alignment = F.struct("score", "similarity", "start_word", "end_word")
    best_alignment = F.max_by(
        alignment, F.struct("score", -F.col("start_word"), "similarity")
    )
    return alignments.groupBy("key", "item_id").agg(best_alignment.alias("best"))


def _tokenize_items(benchmark: DataFrame, n: int) -> DataFrame:
    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = TokenizedTexts.of(batch["text"])
            hashes = words.hashes()
            ngram_starts, ngrams = words.ngrams(hashes, n)
            yield pa.record_batch(
                {
                    "item_id": batch["item_id"],
                    "item_words": pa.ListArray.from_arrays(
                        words.borders, hashes.astype(np.int32)
                    ),
                    "grams": pa.ListArray.from_arrays(
                        np.searchsorted(ngram_starts, words.borders),
                        ngrams.view(np.int64),
                    ),
                }
            )

    items = benchmark.select(
        F.col("item_id").cast("bigint"), clean_text().alias("text")
    ).distinct()
    items = items.mapInArrow(
        tokenize_batches, "item_id bigint, item_words array<int>, grams array<bigint>"
    )
    return items.withColumns(
        {"grams": F.array_distinct("grams"), "item": F.monotonically_increasing_id()}
    )


def _build_tiles(
    texts: DataFrame, seed_filter: BloomFilter, n: int, radius: int
) -> DataFrame:
    """Return each ``document``'s tiles within ``radius`` tiles of a seed, with their ``words`` and matched ``grams``."""

    def extract_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = TokenizedTexts.of(batch["text"])
            hashes = words.hashes()
            ngram_starts, ngrams = words.ngrams(hashes, n)
            hits = seed_filter.may_hold(ngrams)
            if not len(hits):
                continue
            tile_offsets = lengths_to_offsets(-(-words.counts // TILE_WORDS))
            doc_idx = words.owners()[ngram_starts[hits]]
            seed_tiles = (
                tile_offsets[doc_idx]
                + (ngram_starts[hits] - words.borders[doc_idx]) // TILE_WORDS
            )
            tile_ranges = np.clip(
                [seed_tiles - radius, seed_tiles + radius + 1],
                tile_offsets[doc_idx],
                tile_offsets[doc_idx + 1],
            )
            selected_tiles = _range_union(*tile_ranges)
            doc_idx = np.searchsorted(tile_offsets, selected_tiles, "right") - 1
            starts = (
                words.borders[doc_idx]
                + (selected_tiles - tile_offsets[doc_idx]) * TILE_WORDS
            )
            lengths = np.minimum(words.borders[doc_idx + 1] - starts, TILE_WORDS)
            selected_words = hashes[expand_ranges(starts, lengths)].astype(np.int32)
            hit_offsets = np.append(
                np.searchsorted(seed_tiles, selected_tiles), len(hits)
            )
            yield pa.record_batch(
                {
                    "key": batch["key"].take(doc_idx),
                    "document": batch["document"].take(doc_idx),
                    "tile": selected_tiles - tile_offsets[doc_idx],
                    "words": pa.ListArray.from_arrays(
                        lengths_to_offsets(lengths), selected_words
                    ),
                    "grams": pa.ListArray.from_arrays(
                        hit_offsets, ngrams[hits].view(np.int64)
                    ),
                }
            )

    tile_schema = "document bigint, tile bigint, words array<int>, grams array<bigint>"
    texts_with_id = texts.withColumn("document", F.monotonically_increasing_id())
    return texts_with_id.mapInArrow(
        extract_tiles, f"{texts.select('key').schema.toDDL()}, {tile_schema}"
    )


def _range_union(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the sorted integers covered by any of the half-open ranges."""
    return np.flatnonzero(
        np.cumsum(np.bincount(starts, minlength=ends.max() + 1) - np.bincount(ends))
    )


def _tiles_around_seeds(tiles: DataFrame, seeds: StoredTable) -> DataFrame:
    """Return distinct (``document``, ``item``, ``tile``) rows within the item's search radius of a shared seed."""

    def uncovered_tiles(tile: Column, index: Column) -> Column:
        previous_range_end = F.get("seeded", index - 1) + F.col("reach") + 1
        return F.sequence(
            F.greatest(tile - F.col("reach"), previous_range_end, F.lit(0)),
            tile + F.col("reach"),
        )

    hits = lookup_join(
        tiles.select("document", "tile", F.explode("grams").alias("gram")),
        seeds,
        ["gram"],
    )
    pairs = hits.groupBy("document", "item", "reach").agg(
        F.sort_array(F.collect_set("tile")).alias("seeded")
    )
    return pairs.select(
        "document",
        "item",
        F.explode(F.flatten(F.transform("seeded", uncovered_tiles))).alias("tile"),
    )


def _merge_adjacent_tiles(tiles: pa.StructArray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the starting word offset and the words of each run of consecutive tiles."""
    tile_ids = tiles.field("tile").to_numpy()
    words = tiles.field("words").flatten().to_numpy()
    for start, end in pairwise(
        [0, *(np.flatnonzero(tile_ids[1:] - tile_ids[:-1] > 1) + 1), len(tile_ids)]
    ):
        yield int(tile_ids[start]) * TILE_WORDS, words[
            start * TILE_WORDS : end * TILE_WORDS
        ]


def _candidate_positions(
    item: np.ndarray, passage: np.ndarray, min_score: float
) -> np.ndarray:
    """Return the passage positions that an alignment scoring at least ``min_score`` could cover.

    A span's score is bounded by the match reward for each word found in the item, minus the smallest penalty for each
    other word.
    """
    sorted_words = np.sort(item)
    is_shared = (
        sorted_words.take(sorted_words.searchsorted(passage), mode="clip") == passage
    )
    prefix_sums = lengths_to_offsets(np.where(is_shared, MATCH, -min(MISMATCH, GAP)))
    upper_bounds = (
        np.maximum.accumulate(prefix_sums[::-1])[::-1][1:]
        - np.minimum.accumulate(prefix_sums)[:-1]
    )
    return np.flatnonzero(upper_bounds >= min_score)


def _align_pairs(pairs: DataFrame, config: ContaminationConfig) -> DataFrame:
    def find_alignments(batch: pa.RecordBatch) -> Iterator[tuple]:
        for index, (item, tiles) in enumerate(zip(batch["item_words"], batch["tiles"])):
            item = item.values.to_numpy()
            min_score = config.least_score(len(item))
            for passage_start, passage in _merge_adjacent_tiles(tiles.values):
                positions = _candidate_positions(item, passage, min_score)
                if not len(positions):
                    continue
                offset = passage_start + int(positions[0])
                segment = passage[positions[0] : positions[-1] + 1]
                segment_words = set(segment.tolist())
                if (
                    MATCH * sum(word in segment_words for word in item.tolist())
                    < min_score
                ):
                    continue
                score, item_end, end = smith_waterman(item, segment)
                if score >= min_score:
                    *_, length = smith_waterman(
                        item[:item_end][::-1], segment[:end][::-1]
                    )
                    yield index, score, score / (
                        MATCH * len(item)
                    ), offset + end - length, offset + end

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if alignments := list(find_alignments(batch)):
                indexes, *metrics = map(pa.array, zip(*alignments))
                columns = [
                    batch["key"].take(indexes),
                    batch["item_id"].take(indexes),
                    *metrics,
                ]
                yield pa.record_batch(
                    columns,
                    ["key", "item_id", "score", "similarity", "start_word", "end_word"],
                )

    alignment_schema = "item_id bigint, score bigint, similarity double, start_word bigint, end_word bigint"
    return pairs.mapInArrow(
        align_batches, f"{pairs.select('key').schema.toDDL()}, {alignment_schema}"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that contain a benchmark item, with the item id, position and score of each match."""
    return find_contamination(
        read_corpus(spark, data_dir, "documents"),
        read_corpus(spark, data_dir, "benchmark"),
    )
