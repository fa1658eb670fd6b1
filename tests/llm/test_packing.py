"""Tests that sequence packing is lossless and produces full sequences with balanced attention cost."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from footfall.llm.corpus import read_corpus
from footfall.llm.packing import (
    AttentionCost,
    pack_documents,
    packing_manifest,
    plan_sequences,
)
from footfall.llm.tokens import read_vocabulary
from tests.llm.support import documents, generate_text, add_conflicting_columns
from tests.support import get_data_dir

TOKENIZER = Tokenizer.from_str(read_vocabulary())


def encode_token_ids(text: str | None) -> np.ndarray:
    return np.array(
        [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
    )


def get_contiguous_ends(spans) -> dict:
    """Return each group's end offset from (group, start, length) spans, asserting there are no gaps or overlaps."""
    ends = defaultdict(int)
    for group, start, length in sorted(spans):
        assert start == ends[group] and length > 0
        ends[group] += length
    return ends


@given(st.lists(st.integers(1, 40), min_size=1, max_size=40), st.integers(1, 16))
def test_plan_covers_every_token_once_with_less_than_one_sequence_of_padding(
    lengths, capacity
):
    pieces = plan_sequences(lengths, capacity, AttentionCost())
    assert get_contiguous_ends(piece[2:] for piece in pieces) == dict(
        enumerate(lengths)
    )
    sequence_lengths = get_contiguous_ends(
        (sequence_id, offset, length) for sequence_id, offset, *_, length in pieces
    )
    assert max(sequence_lengths.values()) <= capacity
    assert len(sequence_lengths) * capacity - sum(lengths) < capacity


def test_assigns_document_to_sequence_with_lowest_cost_not_fewest_tokens():
    # When the 2-token document is assigned, sequence 0 has 7 tokens at cost 49 and sequence 1 has 8 at cost 32.
    pieces = plan_sequences([7, 4, 4, 2], 10, AttentionCost(linear=0, quadratic=1))
    assert pieces == [
        (0, 0, 0, 0, 7),
        (1, 0, 1, 0, 4),
        (1, 4, 2, 0, 4),
        (1, 8, 3, 0, 2),
    ]


def test_balances_cost_better_than_sequential_packing():
    rng = random.Random(1)
    cost = AttentionCost(linear=0, quadratic=1)
    lengths = [int(rng.lognormvariate(4, 0.8)) % 400 + 1 for _ in range(3000)]
    sequence_ids, *_, piece_lengths = np.array(plan_sequences(lengths, 1024, cost)).T
    sequential_costs = np.bincount(
        np.cumsum(lengths) // 1024, cost.of(np.array(lengths))
    )
    assert (
        np.bincount(sequence_ids, cost.of(piece_lengths)).std()
        < 0.75 * sequential_costs.std()
    )
    assert len(piece_lengths) < 1.1 * len(lengths)


def test_edge_case_documents_round_trip_across_multiple_pools(spark):
    texts = {
        1: None,
        2: "",
        3: generate_text(3, 30_000),
        4: "  naïve 中文 😀\n\n",
        None: "no id",
    }
    texts |= {doc_id: generate_text(doc_id, doc_id) for doc_id in range(10, 60)}
    rows = pack_documents(
        add_conflicting_columns(documents(spark, texts.items())),
        capacity=64,
        pool_tokens=500,
    ).collect()
    for doc_id, text in texts.items():
        doc_rows = sorted(
            (row for row in rows if row.doc_id == doc_id), key=lambda row: row.start
        )
        assert b"".join(row.ids for row in doc_rows) == encode_token_ids(text).tobytes()
        assert {row.doc_tokens for row in doc_rows} == {len(encode_token_ids(text))}
    assert (
        max(
            get_contiguous_ends(
                (row.sequence_id, row.offset, row.length) for row in rows
            ).values()
        )
        == 64
    )


def test_preserves_duplicate_rows_and_handles_empty_input(spark):
    assert [
        row.length
        for row in pack_documents(documents(spark, [(1, "the same")] * 3)).collect()
    ] == [3, 3, 3]
    assert pack_documents(documents(spark, [])).count() == 0


def test_manifest_checksums_match_sample_corpus(spark):
    data_dir = get_data_dir("sf0.001")
    token_ids = {
        row.doc_id: encode_token_ids(row.text)
        for row in read_corpus(spark, data_dir, "documents").collect()
    }
    rows = packing_manifest(spark, data_dir).collect()
    assert all(
        row.ids_crc32 == zlib.crc32(token_ids[row.doc_id][row.start :][: row.length])
        for row in rows
    )
    assert get_contiguous_ends(row[:3] for row in rows) == {
        doc_id: len(tokens) for doc_id, tokens in token_ids.items()
    }
    sequence_lengths = get_contiguous_ends(
        (row.sequence_id, row.offset, row.length) for row in rows
    )
    assert sum(sequence_lengths.values()) > 0.99 * 1024 * len(sequence_lengths)
