"""Tests that PII detection matches the reference regexes and that terms disclosing PII are redacted.

All addresses, numbers and names are synthetic.
"""

from __future__ import annotations

import hashlib
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from footfall.llm.corpus import read_corpus
from footfall.llm.identifiers import PiiDetector
from footfall.llm.sanitising import (
    RedactionPolicy,
    find_personal_data,
    personal_data_report,
    find_sensitive_terms,
    redact_personal_data,
)
from footfall.llm.spans import CHUNK_CHARS, chunk_text, chunked_substring
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    create_stored_df,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, get_data_dir

CARD_NUMBER = "4111 1111-1111 1111"
REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
        return 13 <= len(digits) <= 19 and (sum(digits[::-2]) + doubled_sum) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def reference_spans(text: str | None) -> list[tuple]:
    matches = [
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    ]
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def test_pii_spans_match_reference_patterns(spark):
    rng = random.Random(7)
    fragments = [
        *"a1 .-_+@(😀é\n",
        "a@b.c",
        "255.",
        "256.",
        "0001.",
        "1.2.3.4",
        CARD_NUMBER,
        "+1 (555) 010-9999",
        "12345",
        "٣",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(1500)]
    texts += [
        None,
        "",
        "a@b.c_d@e.f",
        "1.2.3.999.1.2.3.4",
        f"{CARD_NUMBER}1",
        f"+{CARD_NUMBER}",
        "x@y.z " * 2000,
    ]
    rows = find_personal_data(
        documents(spark, enumerate(texts)), RedactionPolicy(least_contexts=10**6)
    ).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert [
            (span.kind, span.start, span.end) for span in row.spans
        ] == reference_spans(row.text)


def test_long_character_runs_avoid_stack_overflow_and_quadratic_time(spark):
    texts = [
        "a" * 300_000 + " @",
        "1" * 300_000,
        "1 " * 150_000,
        "a@" + "b." * 150_000 + "c",
        "+1" + "(" * 300_000,
    ]
    redacted_df = redact_personal_data(documents(spark, enumerate(texts)))
    assert_same_rows(
        redacted_df.collect(), enumerate([*texts[:3], "[EMAIL]", texts[4]])
    )


def test_chunked_substring_matches_slicing_at_and_across_chunk_boundaries(spark):
    text = "".join(random.Random(3).choices("ab é中😀\n\r\u2028", k=3 * CHUNK_CHARS))
    offsets = [
        0,
        1,
        *(chunk * CHUNK_CHARS + delta for chunk in (1, 3, 4) for delta in (-1, 0, 1)),
    ]
    ranges = [(start, end) for start in offsets for end in offsets if start <= end]
    substring_col = chunked_substring(
        chunk_text(F.lit(text)), F.col("start"), F.col("end")
    )
    substrings_df = create_stored_df(spark, ranges, "start int, end int").select(
        "*", substring_col
    )
    assert_same_rows(
        substrings_df.collect(),
        [(start, end, text[start:end]) for start, end in ranges],
    )


def test_log_with_ip_on_every_line_avoids_quadratic_time(spark):
    line_template = "é😀 request from {} was served\n"
    log = "".join(
        line_template.format(f"10.0.{i >> 8}.{i & 255}") for i in range(40_000)
    )
    assert (
        redact_personal_data(documents(spark, [(1, log)])).first().text
        == line_template.format("[IP]") * 40_000
    )


@pytest.fixture
def corpus(spark):
    """Build a corpus with known co-occurrence between terms and one email address.

    ``Quillon`` and ``xq`` appear only next to that address, ``harbour`` co-occurs with it in half of the
    documents containing ``harbour``, and ``the`` appears in every document.
    """
    rows = [
        (i, f"the {generate_text(i, 4)} Quillon xq harbour kim@post.example")
        for i in range(4)
    ]
    rows += [(i, f"the harbour {generate_text(i, 30)}") for i in range(4, 8)]
    rows += [(i, "the same copied lorem lee@post.example") for i in range(8, 12)]
    rows += [(i, f"the quiet {generate_text(i, 300)}") for i in range(12, 100)]
    return documents(spark, rows)


def test_selects_sensitive_terms_by_disclosure_threshold(corpus):
    assert_same_rows(
        find_sensitive_terms(corpus).collect(),
        [("quillon", 1.0, "qui…"), ("xq", 1.0, "[REDACTED]")],
    )
    strict_terms = {
        row.term: row
        for row in find_sensitive_terms(
            corpus, RedactionPolicy(disclosure=0.7)
        ).collect()
    }
    assert strict_terms.keys() == {"quillon", "xq", "harbour"}
    assert strict_terms["harbour"].disclosure == pytest.approx(
        math.log(0.5 / 0.04) / -math.log(0.04)
    )


def test_counts_term_cooccurrence_anywhere_in_document(spark, both_plans):
    def make_text(index: int) -> str:
        heading, closing = (
            ("Quillon Xavrel", "") if index < 10 else ("Quillon", "Xavrel")
        )
        return f"{heading} harbour {'and so on ' * 30} note{index} {closing} kim@post.example"

    texts = [make_text(i) for i in [*range(40), 0, 0]] + ["harbour and so on"] * 200
    terms_df = find_sensitive_terms(documents(spark, enumerate(texts)))
    assert_same_rows(
        terms_df.select("term", "disclosure").collect(),
        [("quillon", 1.0), ("xavrel", 1.0)],
    )


def test_near_duplicate_texts_count_once_for_distant_terms(spark):
    filler = "and so on " * 30
    shared_body = " ".join(
        f"{filler} note{i} Xavrel lee@post.example" for i in range(3)
    )
    texts = [f"Heading print{i} {shared_body}" for i in range(4)] + [filler] * 100
    assert [
        row.term
        for row in find_sensitive_terms(documents(spark, enumerate(texts))).collect()
    ] == ["xavrel"]


def test_redaction_changes_only_detected_spans(spark, corpus, both_plans):
    expected_by_input = {
        None: None,
        "": "",
        f"é😀 {CARD_NUMBER}, +49 30 1234567 or 10.0.0.1.": "é😀 [CARD], [PHONE] or [IP].",
        "to 10.0.0.2@host.example now": "to [EMAIL] now",
        "999.1.1.1 and 4111 1111 1111 1112": "999.1.1.1 and 4111 1111 1111 1112",
    }
    edge_cases_df = documents(spark, [(None, text) for text in expected_by_input] * 2)
    redacted_df = redact_personal_data(
        add_conflicting_columns(corpus.union(edge_cases_df)).withColumn(
            "n_chars", F.length("text").cast("bigint")
        )
    )
    replacements = {
        "Quillon": "qui…",
        "xq": "[REDACTED]",
        "kim@post.example": "[EMAIL]",
        "lee@post.example": "[EMAIL]",
    }
    expected = [
        (
            row.doc_id,
            " ".join(replacements.get(word, word) for word in row.text.split()),
        )
        for row in corpus.collect()
    ]
    rows = redacted_df.collect()
    assert_same_rows(
        [row[:2] for row in rows],
        expected + [(None, text) for text in expected_by_input.values()] * 2,
    )
    assert all(row.n_chars == len(row.text) for row in rows if row.text)
    assert_conflicting_columns_preserved(redacted_df)
    assert not re.search(
        "Python|Pandas|Arrow",
        redacted_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_supports_custom_pii_detectors(spark):
    policy = RedactionPolicy(identifiers=[PiiDetector("illness", r"(?i)\bmeasles\b")])
    assert (
        redact_personal_data(documents(spark, [(1, "Measles again")]), policy)
        .first()
        .text
        == "[ILLNESS] again"
    )


def test_empty_input_returns_no_rows(spark):
    assert redact_personal_data(documents(spark, [])).collect() == []


def test_report_matches_reference_spans_on_sample_corpus(spark):
    data_dir = get_data_dir("sf0.01")
    texts = dict(
        read_corpus(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    rows = personal_data_report(spark, data_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        spans = reference_spans(texts[row.doc_id])
        serialised_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert row.base_sha256 == hashlib.sha256(
            serialised_spans.encode()
        ).hexdigest() and row.spans.startswith(serialised_spans)
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in REFERENCE_PATTERNS
        )
