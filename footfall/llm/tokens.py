"""Batch text tokenization using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import json
import os
import re
import string
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from footfall.llm.batches import to_byte_buffer, from_byte_buffer, bytes_isin

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
TOKEN_ID_DTYPE = np.dtype("<u4")

# Byte-level BPE never merges a letter with whitespace or punctuation. Characters used in special tokens are excluded.
WORD_DELIMITERS = (
    (string.whitespace + string.punctuation).encode().translate(None, b"<>|/_")
)

# Latin or Cyrillic letters with an optional leading space, which the byte-level pre-tokenizer does not split.
SINGLE_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏЀ-ѿ]+")

# Byte-level vocabularies store each byte as a character, mapping unprintable bytes to code points starting at U+0100.
UNPRINTABLE_BYTES = dict(enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD], 0x100))

# Per-task cache limits. Only the first chunks seen are cached, which tend to include the frequent ones.
MAX_CACHED_CHUNKS = 400_000
MAX_CACHED_CHUNK_CHARS = 48


def read_vocabulary(path: str | None = None) -> str:
    """Read a vocabulary file as text, defaulting to the byte-level BPE in ``$TOKENIZER_DIR``."""
    return Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    ).read_text(encoding="utf-8")


class CachingEncoder:
    """Tokenizer wrapper that caches encodings per word and produces the same ids as encoding whole texts."""

    def __init__(self, vocabulary_json: str):
        self._tokenizer = Tokenizer.from_str(vocabulary_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(vocabulary_json)
        self._merger = (
            _build_tiktoken_encoding(config["model"])
            if _is_plain_byte_level_bpe(config)
            else None
        )
        self._memo: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offsets into them. No special tokens are added."""
        buffer, offsets = to_byte_buffer(texts)
        is_boundary = (
            _find_word_boundaries(buffer)
            if self._merger
            else np.zeros(len(buffer) + 1, bool)
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = from_byte_buffer(buffer, boundaries).dictionary_encode()
        get_cached = self._memo.get
        encodings = [
            get_cached(chunk) or self._encode_chunk(chunk)
            for chunk in chunks.dictionary.to_numpy(False)
        ]
        ids, id_offsets = to_byte_buffer(
            pa.array(encodings, pa.large_binary()).take(chunks.indices)
        )
        return (
            ids.view(TOKEN_ID_DTYPE),
            id_offsets[np.searchsorted(boundaries, offsets)] // TOKEN_ID_DTYPE.itemsize,
        )

    def _encode_chunk(self, chunk: str) -> bytes:
        if self._merger and SINGLE_WORD.fullmatch(chunk):
            ids = self._merger.encode_ordinary(chunk)
        else:
            ids = self._tokenizer.encode(chunk, add_special_tokens=False).ids
        encoded = struct.pack(f"<{len(ids)}I", *ids)
        if len(self._memo) < MAX_CACHED_CHUNKS and len(chunk) <= MAX_CACHED_CHUNK_CHARS:
            self._memo[chunk] = encoded
        return encoded


def _is_plain_byte_level_bpe(config: dict) -> bool:
    """Return whether the tokenizer is a plain byte-level BPE, whose tokens never cross word boundaries."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and all(
            re.fullmatch(r"<[\w|/]+>", token["content"])
            and not (token["lstrip"] or token["rstrip"])
            for token in config.get("added_tokens", [])
        )
    )


def _build_tiktoken_encoding(model: dict) -> tiktoken.Encoding | None:
    """Convert the merges to tiktoken, which is several times faster. Return None unless ids follow merge order."""
    pairs = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model.get("merges", [])
    ]
    merged_ids = {
        "".join(pair): model["vocab"].get("".join(pair), -1) for pair in pairs
    }
    if not merged_ids or list(merged_ids.values()) != list(
        range(256, 256 + len(pairs))
    ):
        return None
    vocab = {
        token: token_id for token, token_id in model["vocab"].items() if token_id < 256
    } | merged_ids
    ranks = {
        token.translate(UNPRINTABLE_BYTES).encode("latin-1"): token_id
        for token, token_id in vocab.items()
    }
    return tiktoken.Encoding(
        "words", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
    )


def _find_word_boundaries(buffer: np.ndarray) -> np.ndarray:
    """Return a mask of guaranteed token boundaries: at the end of a word, before a space or around a newline."""
    is_letter_end = bytes_isin(buffer, string.ascii_letters.encode())
    # The two-byte characters from U+00C0 to U+027F and from U+0400 to U+047F are letters, except U+00D7 and U+00F7.
    is_lead_byte = bytes_isin(buffer[:-1], [*range(0xC3, 0xCA), 0xD0, 0xD1])
    is_letter_end[1:] |= is_lead_byte & ~bytes_isin(buffer[1:], b"\x97\xb7")
    is_boundary = np.zeros(len(buffer) + 1, bool)
    is_boundary[1:-1] = is_letter_end[:-1] & bytes_isin(buffer[1:], WORD_DELIMITERS)
    is_visible = is_letter_end | bytes_isin(buffer, range(0x21, 0x7F))
    is_boundary[1:-1] |= is_visible[:-1] & (buffer[1:] == ord(" "))
    starts_visible = bytes_isin(buffer[2:], [*range(0x21, 0x7F), *range(0xC3, 0xE0)])
    is_boundary[2:-1] |= is_visible[:-2] & (buffer[1:-1] == ord("\n")) & starts_visible
    return is_boundary
