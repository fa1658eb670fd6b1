"""Bloom filters over 64-bit hashes, built by a Spark job and probed on executors."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.batches import mix64

WORD_BITS = 64


@dataclass(frozen=True)
class BloomConfig:
    """Maps keys (one or more 64-bit hashes each) to filter bits. Different seeds give different false positives."""

    words: int
    probes: int
    seed: int = 0

    @classmethod
    def for_keys(
        cls, num_keys: int, bits_per_key: int, num_probes: int, seed: int = 0
    ) -> BloomConfig:
        return cls(num_keys * bits_per_key // WORD_BITS + 1, num_probes, seed)

    def bit(
        self, key_columns: Sequence[np.ndarray], probe: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's word index and bit mask for the given probe."""
        hashes = mix64(np.array([self.seed * self.probes + probe + 1], np.uint64))
        for column in key_columns:
            hashes = mix64(hashes + column.view(np.uint64))
        word_indices = (hashes >> np.uint64(6)) % np.uint64(self.words)
        return word_indices.view(np.int64), np.uint64(1) << (
            hashes & np.uint64(WORD_BITS - 1)
        )


@dataclass(frozen=True)
class BloomFilter:
    """A populated Bloom filter. Its size is fixed by ``shape``, regardless of the number of keys inserted."""

    shape: BloomConfig
    bits: Broadcast

    def may_hold(self, *key_columns: np.ndarray) -> np.ndarray:
        """Return the indices of keys that may be present. False positives are possible; false negatives are not."""
        candidates = np.arange(len(key_columns[0]))
        for probe in range(self.shape.probes):
            word_indices, masks = self.shape.bit(key_columns, probe)
            is_set = (self.bits.value[word_indices] & masks) != 0
            candidates, key_columns = candidates[is_set], [
                column[is_set] for column in key_columns
            ]
        return candidates


def build_bloom_filter(keys_df: DataFrame, config: BloomConfig) -> BloomFilter:
    """Build a filter keyed on the hash columns of ``keys_df``. Only the aggregated bits are collected to the driver."""

    def compute_bit_masks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for probe in range(config.probes):
                word_indices, masks = config.bit(
                    [column.to_numpy() for column in batch.columns], probe
                )
                yield pa.record_batch(
                    {"word": word_indices, "mask": masks.view(np.int64)}
                )

    words = (
        keys_df.mapInArrow(compute_bit_masks, "word bigint, mask bigint")
        .groupBy("word")
        .agg(F.bit_or("mask"))
        .toArrow()
    )
    bits = np.zeros(config.words, np.int64)
    bits[words[0].to_numpy()] = words[1].to_numpy()
    return BloomFilter(
        config, keys_df.sparkSession.sparkContext.broadcast(bits.view(np.uint64))
    )
