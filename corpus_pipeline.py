"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), processes the full output of the previous stage, and reads any labels or
benchmark data from ``sf_dir``. All stages but the last preserve the input columns. See each stage's underlying
operator for how it handles nulls, empty texts, duplicate rows and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.llm.corpus import read_corpus
from footfall.llm.decontamination import drop_contaminated
from footfall.llm.packing import pack_documents
from footfall.llm.sanitising import redact_personal_data
from footfall.llm.simhash import drop_near_duplicates
from footfall.llm.toxicity import is_held_out, train_toxicity
from footfall.storage.files import Location
from footfall.storage.scratch import create_scratch_folder, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the non-holdout labels and drop documents with a toxicity probability above 0.5."""
    train_labels = read_corpus(spark, sf_dir, "labels").where(~is_held_out())
    return train_toxicity(docs, train_labels).keep_clean(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash (3-word shingles, Hamming distance <= 2), keeping the lowest id per component."""
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or edited copy of a benchmark item."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact personal identifiers and terms that reveal them, without dropping any documents."""
    return redact_personal_data(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents' token ids as segments of cost-balanced 1,024-token sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("pii", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents.

    Intermediate results are written as Parquet to shared storage and deleted once the next stage has consumed them.
    """
    *intermediate_stages, (_, final_stage) = STAGES
    docs = read_corpus(spark, sf_dir, "documents")
    previous_output = None
    for name, stage in intermediate_stages:
        output_dir = create_scratch_folder(spark, name)
        with scratch_scope():
            stage(spark, docs, sf_dir).write.mode("append").parquet(output_dir)
        if previous_output:
            previous_output.remove()
        docs = spark.read.parquet(output_dir)
        previous_output = Location(spark, output_dir)
    return final_stage(spark, docs, sf_dir)
