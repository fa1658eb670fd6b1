"""Vectorized operations on text batches for use on executors. Avoids allocating a Python object per token."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Intermediate arrays are tens of times larger than the input text, so texts are processed in chunks.
PORTION_BYTES = 2 << 20

# UTF-8 prefix and bytes per character of the Unicode ranges that contain punctuation and spaces:
# U+0080 to U+00BF, U+2000 to U+207F and U+3000 to U+303F.
PUNCTUATION_BLOCKS = (
    (b"\xc2", 2),
    (b"\xe2\x80", 3),
    (b"\xe2\x81", 3),
    (b"\xe3\x80", 3),
)

# An odd hash multiplier with well-distributed bits: 2^64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def chunk_slices(texts: pa.Array) -> list[slice]:
    """Return consecutive slices of about ``PORTION_BYTES`` each, without splitting any text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    split_indices = np.flatnonzero(np.diff(end_offsets // PORTION_BYTES)) + 1
    return [
        slice(start, stop)
        for start, stop in pairwise([0, *split_indices.tolist(), len(texts)])
    ]


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks based on the byte size of their ``text`` column."""
    for batch in batches:
        for chunk in chunk_slices(batch["text"]):
            yield batch[chunk]


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a string or binary array. The array must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from a data buffer and value offsets. Inverse of ``to_byte_buffer``."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert value lengths to start offsets, followed by the end offset of the last value."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def bytes_isin(data: np.ndarray, members: Iterable[int]) -> np.ndarray:
    """Return a boolean mask of the bytes that are in ``members``."""
    lookup_table = np.zeros(256, np.uint8)
    lookup_table[list(members)] = 1
    return np.frombuffer(bytearray(data.data).translate(lookup_table.tobytes()), bool)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(32))) * GOLDEN_RATIO_64
    return values ^ (values >> np.uint64(29))


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded lowercase word tokens. Text ``i`` is ``vocabulary[codes[borders[i]:borders[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    borders: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, symbols: bytes = b"") -> TokenizedTexts:
        """Tokenize on whitespace and punctuation, treating the ASCII ``symbols`` as word characters."""
        data, offsets = to_byte_buffer(texts)
        in_token = bytes_isin(
            data,
            [
                *symbols,
                *(byte for byte in range(256) if byte > 127 or chr(byte).isalnum()),
            ],
        )
        for prefix, length in PUNCTUATION_BLOCKS:
            matches = np.flatnonzero(data == prefix[0])
            matches = matches[data[matches + len(prefix) - 1] == prefix[-1]]
            in_token[matches[:, None] + np.arange(length)] = False
        continues_token = np.zeros(len(data) + 1, bool)
        continues_token[1:-1] = in_token[1:] & in_token[:-1]
        continues_token[offsets] = False
        starts = np.flatnonzero(in_token & ~continues_token[:-1])
        ends = np.flatnonzero(in_token & ~continues_token[1:])
        tokens = from_byte_buffer(
            data[in_token], lengths_to_offsets(ends - starts + 1)
        ).dictionary_encode()
        return cls(
            pc.utf8_lower(tokens.dictionary),
            tokens.indices.to_numpy(),
            np.searchsorted(starts, offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.borders)

    def owners(self) -> np.ndarray:
        """Return the index of each token's source text."""
        return np.repeat(np.arange(len(self.borders) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token that is stable across batches."""
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[self.codes]

    def ngrams(self, token_hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start token index and hash of each n-gram. N-grams never cross text boundaries."""
        num_windows = max(len(token_hashes) - n + 1, 0)
        text_indices = self.owners()
        ngram_hashes = np.zeros(num_windows, np.uint64)
        for offset in range(n):
            ngram_hashes = mix64(
                ngram_hashes + token_hashes[offset : offset + num_windows]
            )
        starts = np.flatnonzero(
            text_indices[:num_windows] == text_indices[n - 1 : n - 1 + num_windows]
        )
        return starts, ngram_hashes[starts]
