"""URL filtering with allow and block rules, using a Bloom filter cascade (Larisch et al., IEEE S&P 2017).

A URL's lookup keys are its host and parent domains, each combined with prefixes of its path. The first filter holds
the rule keys. The second holds the first filter's false positives in the corpus, the third holds the rule keys that
pass the second, and so on until no false positives remain. The cascade is exact for that corpus and takes a few bytes
per rule, and the pages are never joined or shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.batches import lengths_to_offsets
from footfall.llm.bloom import BloomFilter, BloomConfig, build_bloom_filter
from footfall.llm.corpus import pack_row, read_corpus, unpack_row, url_host, url_path
from footfall.storage.scratch import materialize, store_with_metrics

# The default rules as (verdict, host, path).
DEFAULT_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
RULES_SCHEMA = "verdict string, host string, path string"

# (bits per key, probes). The first level is tested against every corpus key, at a false positive rate of 1 in 2,000.
FIRST_LEVEL, LATER_LEVELS = (16, 8), (8, 4)
MAX_CASCADE_LEVELS = 64

UNLISTED, ALLOWED, BLOCKED = 0, 1, 2


@dataclass(frozen=True)
class BloomCascade:
    """Membership test that is exact for the keys it was built over. Each key is a pair of 64-bit hashes."""

    levels: Sequence[BloomFilter]

    def members(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Return the indices of the member keys, which are those that pass an odd number of levels."""
        levels_passed = np.zeros(len(high), np.int8)
        candidates = np.arange(len(high))
        for level in self.levels:
            candidates = candidates[level.may_hold(high[candidates], low[candidates])]
            levels_passed[candidates] += 1
        return np.flatnonzero(levels_passed % 2)


def build_cascade(members: DataFrame, universe: DataFrame) -> BloomCascade:
    """Build a cascade separating the distinct (``high``, ``low``) keys of ``members`` from the rest of ``universe``.

    ``universe`` is scanned once and may contain duplicates. Only keys that pass the first level are shuffled.
    """
    levels: list[BloomFilter] = []
    included = members
    num_keys = members.count()
    excluded = universe
    while num_keys:
        if len(levels) == MAX_CASCADE_LEVELS:
            raise RuntimeError(
                f"{num_keys} keys cannot be told from others by their hashes"
            )
        bloom_config = BloomConfig.for_keys(
            num_keys, *(LATER_LEVELS if levels else FIRST_LEVEL), seed=len(levels)
        )
        levels.append(build_bloom_filter(included, bloom_config))
        false_positives = _apply_bloom_filter(excluded, levels[-1])
        if excluded is universe:
            false_positives = false_positives.distinct().join(
                members, ["high", "low"], "left_anti"
            )
        stored, (num_keys,) = store_with_metrics(false_positives, F.count("*"))
        included, excluded = stored.rows, included
    return BloomCascade(levels)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, *, rules_per_cascade: int = 16_000_000
) -> DataFrame:
    """Add the ``host`` and ``path`` of each row's ``url``, the matching ``rule`` and the ``verdict``.

    A rule (``verdict``, ``host``, ``path``) matches URLs on its host or any subdomain by path prefix. The longest
    rule wins, with ties broken by host length. Unmatched URLs are allowed and get a null ``rule``. Rule sets larger
    than ``rules_per_cascade`` (about 50 MB of filters by default) are applied in shards with the same result.

    A null URL, or one without ``://``, gets an empty host and path. Duplicate rows get the same verdict. The four
    output columns are replaced if present, and all others are preserved. Rules without a host or with a verdict other
    than ``allow`` or ``block`` are ignored. Rule paths get a leading slash if it is missing, and conflicting verdicts
    for the same rule resolve to ``block``.
    """
    host = url_host(F.concat(F.lit("://"), "host"))
    path = F.regexp_replace(F.coalesce("path", F.lit("")), "^/?", "/")
    valid_rules = rules.where(F.col("verdict").isin("allow", "block") & (host != ""))
    valid_rules = valid_rules.groupBy(host.alias("host"), path.alias("path")).agg(
        F.max("verdict").alias("verdict")
    )
    # A key can only match if its shape (host label count, path length) equals that of some rule.
    shape = F.struct(
        F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("chars")
    )
    valid_rules, (num_rules, shapes) = store_with_metrics(
        valid_rules, F.count("*"), F.collect_set(shape)
    )
    valid_rules = valid_rules.rows.select(
        F.inline(F.array(_hash_key(F.concat("host", "path")))), "verdict"
    )

    url = F.col("url").cast("string")
    annotated = pack_row(pages, host=url_host(url), path=url_path(url)).withColumn(
        "keys", _candidate_keys(sorted(shapes))
    )
    universe = annotated.select(F.inline(F.transform("keys", _hash_key)))
    num_shards = max(1, math.ceil(num_rules / rules_per_cascade))
    for shard in range(num_shards):
        shard_rules = valid_rules.where(F.pmod("high", F.lit(num_shards)) == shard)
        rule_keys = shard_rules.drop("verdict")
        block_keys = shard_rules.where(F.col("verdict") == "block").drop("verdict")
        best_match = _longest_match(
            build_cascade(rule_keys, universe), build_cascade(block_keys, rule_keys)
        )
        if shard:
            annotated = materialize(annotated)
            best_match = F.greatest("fit", best_match)
        annotated = annotated.withColumn("fit", best_match)
    verdict = F.when(F.col("fit.state") == BLOCKED, "block").otherwise("allow")
    annotated = annotated.withColumns({"rule": F.col("fit.key"), "verdict": verdict})
    return unpack_row(annotated, "host", "path", "rule", "verdict")


def _hash_key(key: Column) -> Column:
    return F.struct(
        F.xxhash64(key).alias("high"), F.xxhash64(F.lit("low"), key).alias("low")
    )


def _candidate_keys(shapes: Sequence[tuple[int, int]]) -> Column:
    """Build one lookup key from ``host`` and ``path`` for each (host label count, path length) in ``shapes``."""
    label_counts, path_lengths = (
        F.lit(column) for column in np.array(shapes, np.int32).reshape(-1, 2).T
    )

    def build_key(label_count: Column, path_length: Column) -> Column:
        domain = F.call_function(
            "substring_index", F.col("host"), F.lit("."), -label_count
        )
        return F.concat(domain, F.left("path", path_length))

    return F.zip_with(label_counts, path_lengths, build_key)


def _apply_bloom_filter(keys: DataFrame, bloom_filter: BloomFilter) -> DataFrame:
    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                bloom_filter.may_hold(batch["high"].to_numpy(), batch["low"].to_numpy())
            )

    return keys.mapInArrow(filter_batches, keys.schema)


def _longest_match(rule_cascade: BloomCascade, block_cascade: BloomCascade) -> Column:
    """Return the longest match in ``keys`` as a (length, host_length, key, state) struct, or null if none match."""

    @F.arrow_udf("array<tinyint>")
    def lookup_states(keys: pa.Array) -> pa.Array:
        high, low = (field.to_numpy() for field in keys.flatten().flatten())
        states = np.full(len(high), UNLISTED, np.int8)
        matches = rule_cascade.members(high, low)
        states[matches] = ALLOWED
        states[matches[block_cascade.members(high[matches], low[matches])]] = BLOCKED
        return pa.ListArray.from_arrays(
            lengths_to_offsets(keys.value_lengths().to_numpy()), states
        )

    def build_match(key: Column, state: Column) -> Column:
        lengths = F.length(key).alias("length"), F.instr(key, "/").alias("host_length")
        return F.when(
            state != UNLISTED,
            F.struct(*lengths, key.alias("key"), state.alias("state")),
        )

    return F.array_max(
        F.zip_with("keys", lookup_states(F.transform("keys", _hash_key)), build_match)
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, *, rules_path: str | None = None
) -> DataFrame:
    """Return the verdict and matching rule for each page's URL. ``rules_path`` points to a Parquet table of rules."""
    rules = (
        spark.read.parquet(rules_path)
        if rules_path
        else spark.createDataFrame(DEFAULT_RULES, RULES_SCHEMA)
    )
    return apply_url_rules(
        read_corpus(spark, data_dir, "pages").select("page_id", "url"), rules
    ).drop("url")
