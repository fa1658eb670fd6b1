"""Document toxicity scoring with gradient-boosted trees over dense features, calibrated by isotonic regression.

The features use a lexicon that is also learned from the labels. To avoid target leakage, training features are
computed out of fold: each fold uses a lexicon built from the other folds. One fold is held out for calibration.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.batches import TokenizedTexts, split_batches, chunk_slices
from footfall.llm.bloom import BloomConfig, build_bloom_filter
from footfall.llm.corpus import (
    pack_row,
    read_corpus,
    unpack_row,
    configure_arrow_batch_size,
    clean_text,
)
from footfall.llm.toxicity_features import (
    FEATURES,
    Lexicon,
    extract_dense_features,
    build_term_counts,
)
from footfall.operators.joins import lookup_join
from footfall.storage.scratch import materialize, store_with_metrics

NUM_FOLDS = 5
CALIBRATION_FOLD = 0
ROWS_PER_TRAINING_TASK = 25_000
THRESHOLD = 0.5

# A term must occur in enough toxic documents. Its strength is a lower confidence bound at this z-score.
MIN_TOXIC_DOCUMENTS = 2
CONFIDENCE_Z = 2.5
MIN_TERM_STRENGTH = 0.1

# A document counts towards a stem once per distinct word with that stem, up to this cap.
MAX_VOTES = 3

# The Bloom filter that drops most terms before the shuffle is sized for at most this many keys (32 MiB). More keys
# only raise the false positive rate, so more terms reach the join.
FILTER_KEYS = 1 << 24
FILTER_BITS_PER_KEY = 16
FILTER_PROBES = 4

# Weight of the raw GBT score in the final score. Preserves the ranking where the isotonic fit is flat.
TIE_BREAK = 1e-3


@dataclass(frozen=True)
class TrainingConfig:
    """Training limits and hyperparameters. At most ``labelled_rows`` labels are sampled by id hash. The lexicon
    keeps every term that meets the minimum strength, or only the strongest ``terms`` if that limit is set.
    """

    labelled_rows: int = 200_000
    terms: int | None = None
    trees: int = 20
    depth: int = 3
    step: float = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier. Falls back to ``base_rate`` without ``trees``, and to raw scores without ``calibration``."""

    base_rate: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that each row's full ``text`` is toxic, without a shuffle.

        The score depends only on the text, so identical texts get the same score. Null text is treated as empty.
        An existing ``score`` column is replaced and all other columns are preserved.
        """
        return unpack_row(self._scored(docs), "score")

    def keep_clean(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below ``threshold``, preserving all columns and duplicates."""
        return unpack_row(self._scored(docs).where(F.col("score") < threshold))

    def _scored(self, docs: DataFrame) -> DataFrame:
        if self.trees is None:
            return pack_row(docs, score=F.lit(self.base_rate))
        features = _feature_vector(
            docs.sparkSession, [self.lexicon], clean_text(), F.lit(0)
        )
        scored = _with_raw_score(self.trees, pack_row(docs, features=features))
        if self.calibration is None:
            return scored.withColumn("score", F.col("raw"))
        score = (1 - TIE_BREAK) * F.col("calibrated") + TIE_BREAK * F.col("raw")
        return self.calibration.transform(scored).withColumn("score", score)


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    Null ids and other labels are dropped, and conflicting labels resolve to toxic. Exact duplicates and most
    near-duplicates share a fold and a total weight of one. If the training folds do not contain both classes, the
    model predicts the base rate, or 0 if there are no labelled documents.
    """
    configure_arrow_batch_size(docs.sparkSession)
    sample = _build_training_sample(docs, labels, config.labelled_rows)
    weight_totals = np.zeros((NUM_FOLDS, 2))
    num_rows = 0
    for fold, label, weight, count in (
        sample.groupBy("fold", "label").agg(F.sum("weight"), F.count("*")).collect()
    ):
        weight_totals[fold, label], num_rows = weight, num_rows + count
    base_rate = (
        float(weight_totals[:, 1].sum() / weight_totals.sum()) if num_rows else 0.0
    )
    if not np.delete(weight_totals, CALIBRATION_FOLD, axis=0).sum(axis=0).all():
        return ToxicityModel(base_rate)

    *fold_lexicons, full_lexicon = _build_lexicons(sample, base_rate, config.terms)
    features = _feature_vector(
        docs.sparkSession, fold_lexicons, F.col("text"), F.col("fold")
    )
    examples = sample.select(
        "family", "fold", "label", "weight", features.alias("features")
    )
    # GBT training is sensitive to partitioning and row order, so derive both from the data for reproducibility.
    num_partitions = math.ceil(num_rows / ROWS_PER_TRAINING_TASK)
    examples = materialize(examples).repartitionById(
        num_partitions, F.pmod(F.hash("family"), F.lit(num_partitions))
    )
    examples = examples.sortWithinPartitions("family", "label", "features").persist()
    try:
        classifier = GBTClassifier(
            maxIter=config.trees,
            maxDepth=config.depth,
            stepSize=config.step,
            weightCol="weight",
            seed=0,
        )
        gbt_model = classifier.setMaxBins(128).fit(
            examples.where(F.col("fold") != CALIBRATION_FOLD)
        )
        holdout = _with_raw_score(
            gbt_model, examples.where(F.col("fold") == CALIBRATION_FOLD)
        )
        isotonic = IsotonicRegression(
            featuresCol="raw", weightCol="weight", predictionCol="calibrated"
        )
        calibration = (
            isotonic.fit(holdout) if weight_totals[CALIBRATION_FOLD].all() else None
        )
    finally:
        examples.unpersist()
    return ToxicityModel(base_rate, full_lexicon, gbt_model, calibration)


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% of ids held out for evaluation."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False)
    )


def _build_training_sample(
    docs: DataFrame, labels: DataFrame, max_labels: int
) -> DataFrame:
    """Return training rows with ``text``, ``label``, ``fold``, ``weight`` and ``family`` (near-duplicate group)."""

    def add_minhash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = TokenizedTexts.of(batch["text"])
            starts, shingles = words.ngrams(words.hashes(), 3)
            min_hashes = batch["family"].to_numpy().copy()
            np.minimum.at(min_hashes, words.owners()[starts], shingles.view(np.int64))
            yield batch.drop_columns("family").append_column(
                "family", pa.array(min_hashes)
            )

    valid_labels = labels.select("doc_id", F.col("toxic").cast("int")).where(
        F.col("toxic").isin(0, 1)
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("label"))
    sampled = valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labels)
    texts = lookup_join(docs.select("doc_id", "text"), sampled, ["doc_id"]).select(
        clean_text().alias("text"), "label"
    )
    # The family column is a MinHash: the minimum over the hashes of the full text and its shingles.
    texts = texts.withColumn("family", F.xxhash64("text"))
    texts = materialize(
        texts.mapInArrow(add_minhash, "text string, label int, family bigint")
    )
    weights = texts.groupBy("family", "label").agg((1 / F.count("*")).alias("weight"))
    return lookup_join(texts, weights, ["family", "label"]).withColumn(
        "fold", F.pmod("family", F.lit(NUM_FOLDS)).cast("int")
    )


def _hash_terms(terms: pa.Array) -> np.ndarray:
    term_bytes = terms.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, term_bytes), np.uint64, len(term_bytes)
    ).view(np.int64)


def _candidate_terms(sample: DataFrame) -> DataFrame:
    """Return each ``term`` that meets the minimum weighted count of toxic documents, with its ``digest``."""

    def sum_term_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            terms, text_ids, term_ids, _ = build_term_counts(batch["text"])
            weights = np.bincount(
                term_ids, batch["weight"].to_numpy()[text_ids], len(terms)
            ).astype(np.float64)
            yield pa.record_batch({"term": terms.cast(pa.string()), "weight": weights})

    def add_digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("digest", pa.array(_hash_terms(batch["term"])))

    toxic_terms = (
        sample.where(F.col("label") == 1)
        .select("text", "weight")
        .mapInArrow(sum_term_weights, "term string, weight double")
    )
    candidates = toxic_terms.groupBy("term").agg(
        F.round(F.sum("weight"), 6).alias("weight")
    )
    candidates = candidates.where(F.col("weight") >= MIN_TOXIC_DOCUMENTS)
    return candidates.select("term").mapInArrow(
        add_digest, "term string, digest bigint"
    )


def _count_terms(sample: DataFrame) -> DataFrame:
    """Return each candidate ``term`` with its weighted counts in the clean and toxic documents of each fold."""
    count_cols = [
        f"{label}_{fold}" for fold in range(NUM_FOLDS) for label in ("clean", "toxic")
    ]
    candidates, (num_keys,) = store_with_metrics(_candidate_terms(sample), F.count("*"))
    bloom_config = BloomConfig.for_keys(
        min(num_keys, FILTER_KEYS), FILTER_BITS_PER_KEY, FILTER_PROBES
    )
    bloom_filter = build_bloom_filter(candidates.rows.select("digest"), bloom_config)

    def count_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            terms, text_ids, term_ids, word_counts = build_term_counts(batch["text"])
            fold, label, weight = (
                batch[name].to_numpy()[text_ids] for name in ("fold", "label", "weight")
            )
            bins = np.ravel_multi_index(
                (term_ids, fold, label), (len(terms), NUM_FOLDS, 2)
            )
            flat_counts = np.bincount(
                bins,
                weight * np.minimum(word_counts, MAX_VOTES),
                len(terms) * len(count_cols),
            )
            digests = _hash_terms(terms)
            matches = bloom_filter.may_hold(digests)
            term_counts = flat_counts.reshape(-1, len(count_cols))[matches].astype(
                np.float64
            )
            yield pa.record_batch(
                [digests[matches], *term_counts.T], ["digest", *count_cols]
            )

    counts = sample.mapInArrow(
        count_candidates,
        ", ".join(["digest bigint", *(f"{name} double" for name in count_cols)]),
    )
    counts = counts.groupBy("digest").agg(
        *[F.round(F.sum(name), 6).alias(name) for name in count_cols]
    )
    return lookup_join(counts, candidates, ["digest"], sized_like=candidates.rows)


def _build_lexicons(
    sample: DataFrame, base_rate: float, max_terms: int | None
) -> list[Lexicon]:
    """Build one out-of-fold lexicon per fold, followed by a lexicon over all folds.

    A term's strength measures how far the Wilson lower bound of its toxic rate exceeds the base rate.
    """

    def term_strength(excluded_fold: int) -> Column:
        folds = [fold for fold in range(NUM_FOLDS) if fold != excluded_fold]
        z = CONFIDENCE_Z
        clean, toxic = (
            sum(F.col(f"{label}_{fold}") for fold in folds)
            for label in ("clean", "toxic")
        )
        total = F.greatest(clean + toxic, F.lit(1e-9))
        lower_bound = (
            toxic + z * z / 2 - z * F.sqrt(toxic * clean / total + z * z / 4)
        ) / (total + z * z)
        return F.round((lower_bound - base_rate) / (1 - base_rate), 6).alias(
            f"without_{excluded_fold}"
        )

    scored = _count_terms(sample).select(
        "term", *map(term_strength, range(NUM_FOLDS + 1))
    )
    max_strength = F.greatest(*scored.columns[1:])
    strong_terms = scored.where(max_strength >= MIN_TERM_STRENGTH)
    if max_terms is not None:
        strong_terms = strong_terms.orderBy(max_strength.desc(), "term").limit(
            max_terms
        )
    terms, *columns = strong_terms.toArrow().columns
    terms, strengths = terms.combine_chunks().cast(pa.large_string()), [
        column.to_numpy() for column in columns
    ]
    return [
        Lexicon(
            terms.filter(values >= MIN_TERM_STRENGTH),
            values[values >= MIN_TERM_STRENGTH],
        )
        for values in strengths
    ]


def _feature_vector(
    spark: SparkSession,
    lexicons: Sequence[Lexicon],
    text: Column,
    lexicon_index: Column,
) -> Column:
    """Compute the feature vector of ``text`` using the lexicon at ``lexicon_index``."""
    broadcast_lexicons = spark.sparkContext.broadcast(
        [(lexicon.terms, lexicon.strengths) for lexicon in lexicons]
    )

    @F.arrow_udf("array<double>")
    def extract_features(texts: pa.Array, lexicon_indices: pa.Array) -> pa.Array:
        matrix = np.zeros((len(texts), len(FEATURES)))
        for index, lexicon in enumerate(broadcast_lexicons.value):
            row_indices = np.flatnonzero(lexicon_indices.to_numpy() == index)
            selected = (
                texts if len(row_indices) == len(texts) else texts.take(row_indices)
            )
            for chunk in chunk_slices(selected):
                matrix[row_indices[chunk]] = extract_dense_features(
                    selected[chunk], Lexicon(*lexicon)
                )
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * len(FEATURES), matrix.ravel()
        )

    return array_to_vector(extract_features(text, lexicon_index))


def _with_raw_score(gbt_model: GBTClassificationModel, df: DataFrame) -> DataFrame:
    return gbt_model.transform(df).select(
        *df.columns, vector_to_array(F.col("probability"))[1].alias("raw")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, using a model trained without the labels of the 20% holdout set."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    model = train_toxicity(
        docs, read_corpus(spark, data_dir, "labels").where(~is_held_out())
    )
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )
