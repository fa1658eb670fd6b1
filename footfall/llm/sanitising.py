"""Redaction of PII and the terms that disclose it (Sánchez and Batet, "C-sanitized", JASIST 2016).

Each distinct identifier c in the corpus is a protected entity with information content IC(c) = -log p(c). A term t
discloses PMI(c; t) = log p(c | t) - log p(c) of it. If that is nearly all of IC(c), anyone with the corpus can infer c
from t, so every occurrence of t is generalised or redacted. All steps use built-in DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.corpus import pack_row, read_corpus, unpack_row, clean_text
from footfall.llm.identifiers import PII_DETECTORS, PiiDetector
from footfall.llm.spans import (
    chunk_text,
    chunked_substring,
    format_spans,
    matches,
    evaluate_once,
    replace_spans,
    span,
)
from footfall.operators.joins import lookup_join
from footfall.storage.scratch import materialize, store, store_with_metrics

WORD_CHAR_PATTERN = r"[\p{L}\p{M}\p{N}]"
TERM_PATTERN = f"{WORD_CHAR_PATTERN}++"
TERM_KIND = "term"
REDACTION_PLACEHOLDER = "[REDACTED]"


@dataclass(frozen=True)
class RedactionPolicy:
    """The PII detectors and disclosure thresholds used for redaction.

    A term co-occurs with an entity if it appears anywhere in the same document. It is sensitive if it discloses more
    than the fraction ``disclosure`` of the entity's information content. A sensitive term is generalised to its first
    ``stem_chars`` characters if that prefix is too common to exceed the threshold, and is redacted otherwise.

    Duplicate passages count once as evidence. An entity's context is the terms within ``context_chars`` of it, and a
    term must appear in at least ``least_contexts`` distinct contexts, or in as many documents with distinct contexts.
    """

    identifiers: Sequence[PiiDetector] = PII_DETECTORS
    disclosure: float = 0.95
    context_chars: int = 120
    least_contexts: int = 3
    stem_chars: int = 3


def find_sensitive_terms(
    docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Return each lower-cased ``term`` above the threshold, with its maximum ``disclosure`` and its ``replacement``.

    Probabilities are computed over all rows of ``docs``. Entities in every row have zero information and are skipped.
    """
    texts = docs.select(clean_text().alias("text")).withColumn(
        "digest", F.xxhash64("text")
    )
    total_docs = F.lit(docs.count())
    mentions = materialize(_extract_mentions(texts, policy))
    vocabulary = texts.select(
        F.explode(_extract_terms(F.col("text"))).alias("term")
    ).groupBy("term")
    vocabulary = materialize(vocabulary.agg(F.count("*").alias("with_term")))
    information_content = F.log(total_docs / F.col("with_entity"))

    def disclosure_ratio(joint_count_col: str) -> Column:
        return (
            1 + F.log(F.col(joint_count_col) / F.col("with_term")) / information_content
        )

    entities = mentions.groupBy("entity").agg(
        F.count_distinct("document").alias("with_entity"),
        F.count_distinct("context").alias("contexts"),
    )
    recurring_entities = entities.where(
        (F.col("contexts") >= policy.least_contexts)
        & (F.col("with_entity") < total_docs)
    )
    mentions = lookup_join(mentions, recurring_entities.drop("contexts"), ["entity"])
    # Disclosure peaks when a term is in all of the entity's documents. Prune terms that are too common even then.
    pairs = _count_cooccurrences(
        texts,
        mentions,
        vocabulary,
        disclosure_ratio("with_entity") > policy.disclosure,
        policy,
    )
    pairs = materialize(pairs.where(disclosure_ratio("with_both") > policy.disclosure))
    context_counts = mentions.select(
        "entity", "context", F.explode("terms").alias("term")
    ).groupBy("entity", "term")
    context_counts = context_counts.agg(
        F.count_distinct("context").alias("beside")
    ).where(F.col("beside") >= policy.least_contexts)
    sensitive = lookup_join(pairs, context_counts, ["entity", "term"], "left")
    sensitive = sensitive.where(
        F.greatest("contexts", "beside") >= policy.least_contexts
    ).groupBy("term")
    sensitive = sensitive.agg(
        F.max(disclosure_ratio("with_both")).alias("disclosure"),
        F.min(information_content).alias("information"),
    )

    # A stem discloses at most its own information content, and is at least as frequent as its most frequent word.
    stem = F.left("term", F.lit(policy.stem_chars)).alias("stem")
    stems = vocabulary.groupBy(stem).agg(F.max("with_term").alias("with_stem"))
    is_safe_stem = F.log(total_docs / F.col("with_stem")) <= policy.disclosure * F.col(
        "information"
    )
    replacement = F.when(
        is_safe_stem & (F.col("stem") != F.col("term")), F.concat("stem", F.lit("…"))
    ).otherwise(REDACTION_PLACEHOLDER)
    sensitive = lookup_join(sensitive.select("*", stem), stems, ["stem"])
    return sensitive.select("term", "disclosure", replacement.alias("replacement"))


def find_personal_data(
    docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Add ``spans``: identifiers ordered by kind and start, then terms from ``find_sensitive_terms`` ordered by start.

    Spans of different kinds may overlap. A null or empty ``text`` has no spans. Duplicate rows get the same spans and
    count as separate documents, but not as distinct contexts. Other columns are preserved; ``spans`` is overwritten.
    """
    return unpack_row(_with_spans(docs, policy), "spans")


def redact_personal_data(
    docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Replace each span from ``find_personal_data`` in ``text``, preserving all rows and columns.

    An identifier is replaced by its kind, such as ``[EMAIL]``. Texts without spans, including nulls, are unchanged.
    If an ``n_chars`` column exists, it is recomputed for the redacted rows.
    """
    annotated = _with_spans(docs, policy)
    row = F.col("row")
    redacted = annotated.select(
        "row",
        F.when(
            F.size("spans") > 0, replace_spans(annotated.text, annotated.spans)
        ).alias("text"),
    )
    updated_row = row.withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    return unpack_row(
        redacted.select(
            F.when(F.col("text").isNull(), row).otherwise(updated_row).alias("row")
        )
    )


def _extract_terms(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(TERM_PATTERN), 0))


def _find_identifier_spans(text: Column, policy: RedactionPolicy) -> Column:
    return F.concat(*(detector.spans(text) for detector in policy.identifiers))


def _extract_mentions(texts: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return one row per identifier occurrence, with ``entity`` and ``context`` hashes and the nearby ``terms``."""
    # Take one extra character on each side to detect words that cross the context boundary.
    text = F.col("text")
    window_chars = policy.context_chars + 1

    def build_mention(pii_span: Column, chunks: Column) -> Column:
        before = chunked_substring(
            chunks,
            F.greatest(pii_span["start"] - window_chars, F.lit(0)),
            pii_span["start"],
        )
        after = chunked_substring(
            chunks, pii_span["end"], pii_span["end"] + window_chars
        )
        context = F.concat_ws(
            " ", F.lpad(before, window_chars, " "), F.rpad(after, window_chars, " ")
        )
        return F.struct(
            F.xxhash64(pii_span["kind"], F.lower(pii_span["value"])).alias("entity"),
            context.alias("around"),
        )

    def spans_to_mentions(spans: Column) -> Column:
        mention_structs = evaluate_once(
            chunk_text(text),
            lambda chunks: F.transform(spans, lambda s: build_mention(s, chunks)),
        )
        return F.when(F.size(spans) > 0, mention_structs)

    # Extract the contexts before exploding, to avoid copying the full text into every mention row.
    mentions = texts.withColumn("document", F.monotonically_increasing_id())
    mentions = mentions.select(
        "document",
        "digest",
        F.inline(
            evaluate_once(_find_identifier_spans(text, policy), spans_to_mentions)
        ),
    )
    terms = _extract_terms(
        F.regexp_replace(
            "around", rf"^{TERM_PATTERN}|(?<!{WORD_CHAR_PATTERN}){TERM_PATTERN}\z", ""
        )
    )
    return mentions.select(
        "document", "digest", "entity", terms.alias("terms")
    ).withColumn("context", F.xxhash64("terms"))


def _flag_standalone_terms(text: Column, policy: RedactionPolicy) -> Column:
    """Return each distinct ``term`` in a text, with ``is_free`` set if it also occurs outside the identifiers."""

    def with_flag(terms: Column, is_standalone: bool) -> Column:
        return F.transform(
            terms,
            lambda term: F.struct(
                term.alias("term"), F.lit(is_standalone).alias("is_free")
            ),
        )

    def classify_terms(term_arrays: Column) -> Column:
        all_terms = term_arrays[0]
        standalone = term_arrays[1]
        return F.concat(
            with_flag(F.array_intersect(all_terms, standalone), True),
            with_flag(F.array_except(all_terms, standalone), False),
        )

    blank_spans = F.transform(
        _find_identifier_spans(text, policy),
        lambda s: s.withField("replacement", F.lit(" ")),
    )
    return evaluate_once(
        F.array(
            _extract_terms(text),
            _extract_terms(
                evaluate_once(blank_spans, lambda spans: replace_spans(text, spans))
            ),
        ),
        classify_terms,
    )


def _count_cooccurrences(
    texts: DataFrame,
    mentions: DataFrame,
    vocabulary: DataFrame,
    is_rare: Column,
    policy: RedactionPolicy,
) -> DataFrame:
    """Count the shared documents (``with_both``) and their distinct ``contexts`` for each ``entity`` and ``term``.

    Only terms that satisfy ``is_rare`` are paired. The predicate compares ``with_term`` to ``with_entity``; a term that
    fails it for a text's most frequent entity fails it for all. Identical texts are paired once. A text with the term
    only inside identifiers contributes no context, since otherwise every address would be disclosed by its own words.
    """
    contexts_hash = F.xxhash64(F.sort_array(F.collect_set("context"))).alias("contexts")
    doc_entities = mentions.groupBy("document", "digest", "entity", "with_entity").agg(
        contexts_hash
    )
    doc_entities = store(
        doc_entities.groupBy("digest", "entity", "with_entity", "contexts").agg(
            F.count("*").alias("copies")
        )
    )
    entity_texts = lookup_join(
        texts,
        doc_entities.rows.groupBy("digest").agg(
            F.max("with_entity").alias("with_entity")
        ),
        ["digest"],
    )
    terms = entity_texts.select(
        "digest", "with_entity", F.inline(_flag_standalone_terms(F.col("text"), policy))
    )
    terms = materialize(terms.distinct())
    terms_with_counts = lookup_join(
        terms,
        lookup_join(vocabulary, terms.select("term").distinct(), ["term"]),
        ["term"],
    )
    rare_terms = materialize(terms_with_counts.where(is_rare).drop("with_entity"))
    pairs = (
        lookup_join(rare_terms, doc_entities, ["digest"])
        .where(is_rare)
        .groupBy("entity", "with_entity", "term", "with_term")
    )
    context_count = F.count_distinct(F.when(F.col("is_free"), F.col("contexts")))
    return pairs.agg(
        F.sum("copies").alias("with_both"), context_count.alias("contexts")
    )


def _with_spans(docs: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return the packed rows with their ``text`` and ``spans``. Only texts containing a sensitive term are joined."""
    text = F.col("text")
    rows = pack_row(docs, text=clean_text()).withColumn("digest", F.xxhash64(text))
    terms, (term_count,) = store_with_metrics(
        find_sensitive_terms(docs, policy).drop("disclosure"), F.count("*")
    )
    if not term_count:
        return rows.select(
            "row", text, _find_identifier_spans(text, policy).alias("spans")
        )
    matched_terms = lookup_join(
        rows.select("digest", F.explode(_extract_terms(text)).alias("term")),
        terms,
        ["term"],
    ).distinct()
    matched_terms = store(
        matched_terms.groupBy("digest").agg(
            F.collect_list(F.struct("term", "replacement")).alias("hidden")
        )
    )

    def find_term_spans(replacements: Column) -> Column:
        def to_span(word: Column) -> Column:
            return span(
                word, TERM_KIND, F.try_element_at(replacements, F.lower(word["value"]))
            )

        return F.filter(
            F.transform(matches(text, TERM_PATTERN), to_span),
            lambda s: s["replacement"].isNotNull(),
        )

    term_spans = F.when(
        F.col("hidden").isNotNull(),
        evaluate_once(F.map_from_entries("hidden"), find_term_spans),
    ).otherwise(F.array())
    spans = F.concat(_find_identifier_spans(text, policy), term_spans)
    return lookup_join(rows, matched_terms, ["digest"], "left").select(
        "row", text, spans.alias("spans")
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's span counts by kind, a hash of its identifier spans, and the offsets of all its spans."""
    annotated = find_personal_data(
        read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda s: s["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return annotated.select(
        "doc_id",
        *(count_spans(detector.kind) for detector in PII_DETECTORS),
        F.sha2(
            format_spans(F.filter("spans", lambda s: s["kind"] != TERM_KIND)), 256
        ).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        count_spans(TERM_KIND),
    )
