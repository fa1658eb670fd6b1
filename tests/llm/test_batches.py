"""Tests that vectorized text operations match plain string handling and token ids match the reference tokenizer."""

from __future__ import annotations

import os
import re

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from footfall.llm import batches
from footfall.llm.batches import TokenizedTexts, chunk_slices
from footfall.llm.tokens import CachingEncoder, read_vocabulary

TEXT_FRAGMENTS = [
    *"aB 1.,'\n\t\r!é×Жß中😀\u00a0\u0085\u2003\u3000“",
    "'s",
    "'ll",
    "  ",
    "<|endoftext|>",
    "word",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join)
    | st.text(max_size=12),
    max_size=5,
)


@given(TEXTS)
@settings(deadline=None)
def test_splits_words_on_whitespace_and_punctuation(texts):
    tokenized = TokenizedTexts.of(pa.array(["skipped", *texts], pa.string())[1:])
    decoded_words = tokenized.vocabulary.take(tokenized.codes).to_pylist()
    for index, text in enumerate(texts):
        matches = re.findall(
            "[A-Za-z0-9\u00c0-\u1fff\u2080-\u2fff\u3040-\U0010ffff]+", text
        )
        expected = pc.utf8_lower(pa.array(matches, pa.string())).to_pylist()
        assert (
            decoded_words[tokenized.borders[index] : tokenized.borders[index + 1]]
            == expected
        )


def test_ngrams_respect_text_boundaries_and_word_order():
    tokenized = TokenizedTexts.of(pa.array(["a b c", "", "a", "B A b"]))
    start_offsets, ngram_hashes = tokenized.ngrams(tokenized.hashes(), 2)
    assert start_offsets.tolist() == [0, 1, 4, 5]
    assert ngram_hashes[0] == ngram_hashes[3] and len(set(ngram_hashes)) == 3


def test_chunk_slices_cover_every_text_once(monkeypatch):
    monkeypatch.setattr(batches, "PORTION_BYTES", 10)
    texts = ["x" * length for length in (4, 4, 4, 0, 35, 1, 1)]
    chunks = chunk_slices(pa.array(texts))
    assert (
        len(chunks) > 2 and [text for chunk in chunks for text in texts[chunk]] == texts
    )


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    vocabulary = read_vocabulary(
        os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    )
    return CachingEncoder(vocabulary), Tokenizer.from_str(vocabulary)


@given(texts=TEXTS)
@settings(deadline=None, max_examples=300)
def test_caching_encoder_matches_tokenizer_on_arbitrary_text(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    for index, text in enumerate(texts):
        assert (
            ids[offsets[index] : offsets[index + 1]].tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_caching_encoder_matches_tokenizer_on_vocabulary_words_and_compounds(encoders):
    encoder, tokenizer = encoders
    words = [
        word
        for word in tokenizer.decode_batch([[token_id] for token_id in range(49_000)])
        if word.strip().isalpha()
    ]
    texts = words + [
        left + right.strip() + left[-1] * 3 for left, right in zip(words, words[::-7])
    ]
    ids, _ = encoder.encode(pa.array(texts))
    expected = tokenizer.encode_batch(texts, add_special_tokens=False)
    assert ids.tolist() == [
        token_id for encoding in expected for token_id in encoding.ids
    ]
