"""Tests that the toxicity model is accurate on held-out data and uses only text features.

All toxic examples are synthetic.
"""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from footfall.llm.corpus import read_corpus
from footfall.llm.toxicity import TrainingConfig, toxicity_scores, train_toxicity
from footfall.llm.toxicity_features import FEATURES, Lexicon, extract_dense_features
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    create_stored_df,
    generate_text,
    add_conflicting_columns,
)
from tests.support import get_data_dir

LABEL_SCHEMA = "doc_id bigint, toxic int"
LEXICON = Lexicon(pa.array(["grok-", "snarf"], pa.large_string()), np.array([0.9, 0.3]))


def features(text: str) -> dict[str, float]:
    return dict(
        zip(
            FEATURES,
            extract_dense_features(
                pa.array(["you aaa", text, "aa idiot you"]), LEXICON
            )[1],
        )
    )


def test_lexicon_features_count_words_and_stems():
    actual = features("Grokling snarf, snarfed groks gro")
    assert [
        actual[name] for name in ("strongest_term", "second_term", "third_term")
    ] == [0.9, 0.9, 0.3]
    assert (actual["terms_from_0.2"], actual["term_density_from_0.8"]) == (
        3,
        pytest.approx(0.4),
    )


def test_style_features():
    actual = features("YOU are sooo $tup1d!!")
    assert (actual["insults"], actual["second_person_proximity"]) == (
        1,
        pytest.approx(1 / 3),
    )
    assert (
        actual["obfuscation_rate"]
        == actual["stretch_rate"]
        == actual["second_person_density"]
        == 0.25
    )
    rates = [
        actual[f"{name}_rate"] for name in ("capital", "punctuation", "exclamation")
    ]
    assert rates == pytest.approx([3 / 21, 3 / 21, 2 / 21])


def test_features_do_not_leak_between_adjacent_texts():
    assert not any(features("").values())
    assert (
        features("idiot a")["second_person_proximity"]
        == features("a")["stretch_rate"]
        == 0
    )


def test_training_learns_new_insults_without_bias_from_duplicates(spark):
    def make_text(doc_id: int) -> str:
        return f"{generate_text(doc_id, 40)} {f'grokka{generate_text(doc_id, 1)}' if doc_id % 4 == 0 else ''} {generate_text(-doc_id, 20)}"

    rows = [(doc_id, make_text(doc_id)) for doc_id in range(600)]
    rows += [
        (doc_id, f"innocent bystander grokkaba {generate_text('copied', 200)}")
        for doc_id in range(1000, 2200, 4)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id, _ in rows] + [
        (None, 1),
        (1, None),
        (2, 7),
        (4, 0),
    ]
    model = train_toxicity(
        add_conflicting_columns(documents(spark, rows)),
        create_stored_df(spark, labels, LABEL_SCHEMA),
        TrainingConfig(trees=5),
    )

    unseen_docs = [
        (1, "GROKKAZILLA!!"),
        (2, f"{generate_text(2, 30_000)} grokkafi"),
        (3, "innocent bystander"),
        (4, generate_text(4, 99)),
    ]
    unseen_docs = add_conflicting_columns(
        documents(spark, [*unseen_docs, (5, None), (5, None), (None, "")])
    )
    scored_df = model.score(unseen_docs)
    scores = {row.doc_id: row.score for row in scored_df.collect()}
    assert (
        1 >= min(scores[1], scores[2]) > 0.5 > max(scores[3], scores[4])
        and scores[5] == scores[None] >= 0
    )
    assert_conflicting_columns_preserved(scored_df)
    assert sorted(
        row.doc_id or 0 for row in model.keep_clean(unseen_docs).collect()
    ) == [0, 3, 4, 5, 5]
    assert model.score(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("neutral_words", "training"),
    [(80_000, TrainingConfig(trees=1)), (50, TrainingConfig(trees=1, terms=5))],
)
def test_lexicon_selects_rare_insult_over_frequent_neutral_words(
    spark, neutral_words, training
):
    rng = random.Random(9)
    neutral_vocab = [
        "".join(rng.choices("bcdfhjlmnpqstvwxyz", k=8)) for _ in range(neutral_words)
    ]

    def make_text(doc_id: int) -> str:
        return " ".join(
            rng.sample(neutral_vocab, len(neutral_vocab)) + ["grokka"] * (doc_id < 7)
        )

    docs_df = documents(spark, [(doc_id, make_text(doc_id)) for doc_id in range(24)])
    labels_df = create_stored_df(
        spark, [(doc_id, int(doc_id < 8)) for doc_id in range(24)], LABEL_SCHEMA
    )
    lexicon = train_toxicity(docs_df, labels_df, training).lexicon
    assert sorted(lexicon.terms.to_pylist()) == [
        "gro-",
        "grok-",
        "grokk-",
        "grokka",
        "grokka-",
    ]


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.0), ([(1, 0)], 0.0), ([(1, 1), (2, 1)], 1.0)]
)
def test_predicts_base_rate_with_fewer_than_two_classes(spark, labels, score):
    docs_df = documents(spark, [(1, "some words"), (2, None)])
    model = train_toxicity(docs_df, create_stored_df(spark, labels, LABEL_SCHEMA))
    assert [row.score for row in model.score(docs_df).collect()] == [score, score]


def test_held_out_precision_and_recall_on_sample_corpus(spark):
    data_dir = get_data_dir("sf0.1")
    labels = dict(
        read_corpus(spark, data_dir, "labels").select("doc_id", "toxic").collect()
    )
    rows = toxicity_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    outcomes = [
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    true_pos, false_neg, false_pos = (
        outcomes.count(outcome) for outcome in [(1, 1), (1, 0), (0, 1)]
    )
    assert (
        true_pos / (true_pos + false_neg) > 0.9
        and true_pos / (true_pos + false_pos) > 0.9
    )
