"""Pack documents into training sequences of equal length and balanced compute cost."""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.batches import split_batches
from footfall.llm.corpus import read_corpus, configure_arrow_batch_size, clean_text
from footfall.llm.tokens import CachingEncoder, read_vocabulary

PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint, "
    "sequence_cost double"
)
PIECES_PER_BATCH = 2048

# The low bits of a sequence id hold a per-task counter, and the high bits hold the partition id.
SEQUENCE_BITS = 33


@dataclass(frozen=True)
class AttentionCost:
    """Cost model for a piece whose tokens attend only to each other, in units of one token's dense-layer compute.

    A transformer layer of width d costs 24*d^2*n for its dense layers and 4*d*n^2 for attention. The default is d = 768.
    """

    linear: float = 1.0
    quadratic: float = 1 / (6 * 768)

    def of(self, length):
        return self.linear * length + self.quadratic * length * length


def pack_documents(
    docs: DataFrame,
    *,
    vocabulary_path: str | None = None,
    capacity: int = 1024,
    eos_id: int = 0,
    cost_model: AttentionCost = AttentionCost(),
    pool_tokens: int = 8_000_000,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id`` and pack the ids into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, its ``start`` in the document, ``length``, ``ids`` (little-endian
    unsigned 32-bit), ``doc_tokens``, ``sequence_id``, its ``offset`` in the sequence, and ``sequence_cost``.

    Each task packs its documents in pools of about ``pool_tokens`` tokens, which avoids a shuffle and bounds memory.
    Unused capacity is less than one sequence per pool. Sequences never span tasks, so a retried task replaces whole
    sequences. Which documents share a sequence depends on the input partitioning. Sequence ids are unique but not
    consecutive.

    A null or empty text produces only the EOS token. Duplicate rows and rows with a null id are packed like any other.
    Other columns are ignored, and an empty input produces an empty result.
    """
    if capacity < 1:
        raise ValueError(f"a sequence holds at least one token, not {capacity}")
    configure_arrow_batch_size(docs.sparkSession)
    vocabulary = docs.sparkSession.sparkContext.broadcast(
        read_vocabulary(vocabulary_path)
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base_sequence_id = TaskContext.get().partitionId() << SEQUENCE_BITS
        for doc_ids, documents in _tokenize_into_pools(
            split_batches(batches), vocabulary.value, eos_id, pool_tokens
        ):
            pieces = plan_sequences(
                [len(token_ids) for token_ids in documents], capacity, cost_model
            )
            yield from _build_piece_batches(
                doc_ids, documents, pieces, base_sequence_id, cost_model
            )
            base_sequence_id += pieces[-1][0] + 1

    return docs.select(
        F.col("doc_id").cast("bigint"), clean_text().alias("text")
    ).mapInArrow(pack_partition, PIECES_SCHEMA)


def plan_sequences(
    lengths: list[int], capacity: int, cost_model: AttentionCost
) -> list[tuple[int, int, int, int, int]]:
    """Bin-pack documents into the fewest sequences. Return (sequence, offset, document, start, length) tuples.

    A document longer than ``capacity`` is first split into full-length chunks and a remainder. Chunks are assigned in
    descending cost order to the lowest-cost sequence with enough free space; ties go to the earlier document and
    sequence. The few chunks that fit in no sequence are split to fill the largest gaps.
    """
    chunks = [
        (min(capacity, length - start), document, start)
        for document, length in enumerate(lengths)
        for start in range(0, length, capacity)
    ]
    chunks.sort(key=lambda chunk: -chunk[0])
    # Chunks are processed longest first, so a sequence with enough free space stays eligible until it is chosen.
    space_heap = [
        (-capacity, sequence, 0.0) for sequence in range(-(-sum(lengths) // capacity))
    ]
    cost_heap, pieces, unassigned = [], [], []
    for length, document, start in chunks:
        while space_heap and -space_heap[0][0] >= length:
            neg_free_space, sequence, load = heapq.heappop(space_heap)
            heapq.heappush(cost_heap, (load, sequence, -neg_free_space))
        if cost_heap:
            load, sequence, free_space = heapq.heappop(cost_heap)
            pieces.append((sequence, capacity - free_space, document, start, length))
            heapq.heappush(
                space_heap,
                (length - free_space, sequence, load + cost_model.of(length)),
            )
        else:
            unassigned.append((length, document, start))

    gaps = [(neg_free_space, sequence) for neg_free_space, sequence, _ in space_heap]
    gaps = sorted(
        gaps + [(-free_space, sequence) for _, sequence, free_space in cost_heap]
    )
    for length, document, start in unassigned:
        while length:
            neg_free_space, sequence = gaps[0]
            piece_length = min(length, -neg_free_space)
            pieces.append(
                (sequence, capacity + neg_free_space, document, start, piece_length)
            )
            heapq.heapreplace(gaps, (neg_free_space + piece_length, sequence))
            start, length = start + piece_length, length - piece_length
    return sorted(pieces)


def _tokenize_into_pools(
    batches: Iterable[pa.RecordBatch], vocabulary: str, eos_id: int, pool_tokens: int
) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    encoder = None
    doc_ids = []
    documents = []
    token_count = 0
    for batch in batches:
        encoder = encoder or CachingEncoder(vocabulary)
        token_ids, offsets = encoder.encode(batch["text"])
        ids_with_eos = np.insert(token_ids, offsets[1:], eos_id)
        doc_ids += batch["doc_id"].to_pylist()
        documents += np.split(ids_with_eos, offsets + np.arange(len(offsets)))[1:-1]
        token_count += len(ids_with_eos)
        if token_count >= pool_tokens:
            yield pa.array(doc_ids, pa.int64()), documents
            doc_ids, documents, token_count = [], [], 0
    if documents:
        yield pa.array(doc_ids, pa.int64()), documents


def _build_piece_batches(
    doc_ids: pa.Array,
    documents: list[np.ndarray],
    pieces: list[tuple],
    base_sequence_id: int,
    cost_model: AttentionCost,
) -> Iterator[pa.RecordBatch]:
    sequence, offset, document, start, length = np.array(pieces, np.int64).T
    doc_tokens = np.array([len(token_ids) for token_ids in documents], np.int64)[
        document
    ]
    sequence_cost = np.bincount(sequence, cost_model.of(length))[sequence]
    for batch_start in range(0, len(pieces), PIECES_PER_BATCH):
        rows = slice(batch_start, batch_start + PIECES_PER_BATCH)
        token_ids = [
            documents[index][begin : begin + size].tobytes()
            for _, _, index, begin, size in pieces[rows]
        ]
        yield pa.record_batch(
            {
                "doc_id": doc_ids.take(document[rows]),
                "start": start[rows],
                "length": length[rows],
                "ids": pa.array(token_ids, pa.binary()),
                "doc_tokens": doc_tokens[rows],
                "sequence_id": sequence[rows] + base_sequence_id,
                "offset": offset[rows],
                "sequence_cost": sequence_cost[rows],
            }
        )


def packing_manifest(
    spark: SparkSession, data_dir: str, *, vocabulary_path: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the 1,024-token sequences, with a checksum of its token ids."""
    pieces = pack_documents(
        read_corpus(spark, data_dir, "documents"), vocabulary_path=vocabulary_path
    )
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )
