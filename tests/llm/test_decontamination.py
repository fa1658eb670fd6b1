"""Tests that decontamination detects exact and edited copies of benchmark items and preserves clean documents."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from footfall.llm.corpus import read_corpus
from footfall.llm.decontamination import (
    benchmark_leaks,
    drop_contaminated,
    find_contamination,
    smith_waterman,
)
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    create_stored_df,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, get_data_dir

# Synthetic benchmark items.
BENCHMARK_ITEMS = {
    1: generate_text("item 1", 40),
    2: generate_text("item 2", 30),
    3: generate_text("item 3", 600),
    4: "too short to tell",
    5: None,
}
SYMBOLS = st.lists(st.integers(0, 3), max_size=14)


def benchmark(spark, items=BENCHMARK_ITEMS):
    return create_stored_df(
        spark, [*items.items(), *items.items()], "item_id bigint, text string"
    )


@given(SYMBOLS, SYMBOLS)
def test_smith_waterman_matches_full_matrix_reference(item, passage):
    score_matrix = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, item_token in enumerate(item):
        for j, passage_token in enumerate(passage):
            diagonal_score = score_matrix[i, j] + (
                2 if item_token == passage_token else -1
            )
            score_matrix[i + 1, j + 1] = max(
                0,
                diagonal_score,
                score_matrix[i, j + 1] - 1,
                score_matrix[i + 1, j] - 1,
            )
    score, *end = smith_waterman(np.array(item), np.array(passage))
    assert score == score_matrix.max() == score_matrix[tuple(end)]


def test_detects_and_scores_exact_edited_and_partial_copies(spark, both_plans):
    words = BENCHMARK_ITEMS[1].split()
    edited_words = [
        "other" if position % 5 == 2 else word for position, word in enumerate(words)
    ]
    rows = [
        (1, f"{generate_text(1, 10)} {BENCHMARK_ITEMS[1]} {generate_text(2, 10)}"),
        (2, ", ".join(words).upper()),
        (3, " ".join(edited_words)),
        (
            4,
            " ".join(
                [*words[:10], "three", "more", "words", *words[10:20], *words[22:]]
            ),
        ),
        (
            5,
            f"{generate_text(5, 25_000)} {BENCHMARK_ITEMS[2]}. {BENCHMARK_ITEMS[1]}. {generate_text(6, 5000)} {BENCHMARK_ITEMS[2]}",
        ),
        (6, " ".join(BENCHMARK_ITEMS[3].split()[100:160])),
        (12, " ".join(words[5:18])),
        (None, BENCHMARK_ITEMS[2]),
        (7, " ".join(words[:12])),
        (8, " ".join(reversed(words))),
        (9, BENCHMARK_ITEMS[4]),
        (10, None),
        (11, ""),
        *((doc_id, generate_text(doc_id, 200)) for doc_id in range(20, 60)),
    ]
    matches = find_contamination(
        add_conflicting_columns(documents(spark, rows + rows[:2])), benchmark(spark)
    )
    expected = [
        (1, 1, 80, 1.0, 10, 50),
        (2, 1, 80, 1.0, 0, 40),
        (3, 1, 56, 0.7, 0, 40),
        (4, 1, 71, 71 / 80, 0, 41),
        (5, 1, 80, 1.0, 25_030, 25_070),
        (5, 2, 60, 1.0, 25_000, 25_030),
        (6, 3, 120, 0.1, 0, 60),
        (12, 1, 26, 0.325, 0, 13),
        (None, 2, 60, 1.0, 0, 30),
    ]
    assert_same_rows(matches.collect(), expected)


def test_drops_contaminated_documents_when_item_is_in_a_third_of_corpus(spark):
    prefix = " ".join(BENCHMARK_ITEMS[2].split()[:8])
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 9)} {BENCHMARK_ITEMS[2] if doc_id % 3 == 0 else prefix}",
        )
        for doc_id in range(600)
    ]
    rows += [
        (None, None),
        (None, BENCHMARK_ITEMS[1]),
        (3, "a clean text under a leaked id"),
        rows[1],
    ]
    decontaminated = drop_contaminated(
        add_conflicting_columns(documents(spark, rows)), benchmark(spark)
    )
    expected = [
        row
        for row in rows
        if not any(BENCHMARK_ITEMS[item_id] in (row[1] or "") for item_id in (1, 2))
    ]
    assert_same_rows(decontaminated.select("doc_id", "text").collect(), expected)
    assert_conflicting_columns_preserved(decontaminated)


@pytest.mark.parametrize("copies", [50, 3000])
def test_detects_edited_and_partial_copies_regardless_of_document_frequency(
    spark, copies
):
    words = {
        item_id: [f"q{item_id}w{position}" for position in range(40)]
        for item_id in range(3)
    }
    edited_words = [
        "other" if position % 5 == 2 else word for position, word in enumerate(words[0])
    ]
    single_seed_words = words[2][:3] + [
        token for word in words[2][3:] for token in ("and", word)
    ]
    rows, expected = [], []
    for item_id, (passage, score) in enumerate(
        [(edited_words, 56), (words[1][5:18], 26), (single_seed_words, 43)]
    ):
        for doc_id in range(item_id * copies, (item_id + 1) * copies):
            offset = doc_id % 70
            rows.append(
                (
                    doc_id,
                    " ".join(
                        [
                            generate_text(doc_id, offset),
                            *passage,
                            generate_text(-doc_id, 5),
                        ]
                    ),
                )
            )
            expected.append(
                (doc_id, item_id, score, score / 80, offset, offset + len(passage))
            )
    items = benchmark(
        spark, {item_id: " ".join(item_words) for item_id, item_words in words.items()}
    )
    assert_same_rows(
        find_contamination(documents(spark, rows), items).collect(), expected
    )


def test_candidate_pruning_preserves_scores(spark):
    rng = np.random.default_rng(4)
    item = rng.integers(0, 4, 30)
    texts = [
        np.insert(rng.integers(0, 4 + doc_id % 12, 57), doc_id % 57, item[12:15])
        for doc_id in range(600)
    ]
    rows = [(doc_id, " ".join(map(str, text))) for doc_id, text in enumerate(texts)]
    matches = find_contamination(
        documents(spark, rows), benchmark(spark, {1: " ".join(map(str, item))})
    )
    scores = [smith_waterman(item, text)[0] for text in texts]
    expected = [(doc_id, score) for doc_id, score in enumerate(scores) if score >= 26]
    assert 0 < len(expected) < len(texts)
    assert_same_rows(matches.select("doc_id", "score").collect(), expected)


def test_document_containing_entire_benchmark_avoids_quadratic_runtime(spark):
    items = {
        item_id: " ".join(f"q{item_id}w{position}" for position in range(50))
        for item_id in range(4000)
    }
    matches = find_contamination(
        documents(spark, [(1, "\n".join(items.values()))]), benchmark(spark, items)
    )
    assert_same_rows(
        matches.collect(),
        [(1, item_id, 100, 1.0, 50 * item_id, 50 * item_id + 50) for item_id in items],
    )


def test_alignment_extends_far_beyond_single_seed(spark):
    words = [f"w{position}" for position in range(120)]
    padded = [token for word in words[3:] for token in ("and", word)]
    rows = [
        (offset, " ".join(["before"] * offset + words[:3] + padded + ["after"] * 500))
        for offset in (0, 63, 64, 1000)
    ]
    matches = find_contamination(
        documents(spark, [(None, ""), *rows]), benchmark(spark, {1: " ".join(words)})
    )
    assert_same_rows(
        matches.drop("similarity").collect(),
        [(offset, 1, 123, offset, offset + 237) for offset, _ in rows],
    )


def test_empty_corpus_or_benchmark_returns_no_matches(spark):
    assert find_contamination(documents(spark, []), benchmark(spark)).collect() == []
    assert (
        find_contamination(
            documents(spark, [(1, BENCHMARK_ITEMS[1])]), benchmark(spark, {})
        ).collect()
        == []
    )


def test_detects_verbatim_leaks_in_sample_corpus(spark):
    data_dir = get_data_dir("sf0.01")
    items, docs = (
        read_corpus(spark, data_dir, name).collect()
        for name in ("benchmark", "documents")
    )
    verbatim_pairs = {
        (doc.doc_id, item.item_id)
        for doc in docs
        for item in items
        if item.text in doc.text
    }
    leaks = benchmark_leaks(spark, data_dir).collect()
    assert verbatim_pairs and verbatim_pairs <= {
        (leak.doc_id, leak.item_id) for leak in leaks if leak.similarity == 1
    }
    assert len(leaks) <= 1.2 * len(verbatim_pairs)
