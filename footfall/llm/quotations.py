"""Reconstruct conversation threads from quoted text, for messages that have no reply metadata.

A passage is a paragraph or sentence normalized to its lowercase words, so it still matches after being re-wrapped
under ``>`` markers. A quoted passage is attributed to the latest earlier message that contains it as unquoted text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.corpus import (
    pack_row,
    unpack_row,
    configure_arrow_batch_size,
    clean_text,
)
from footfall.operators.joins import lookup_join
from footfall.operators.ordered import order_within_keys
from footfall.storage.scratch import StoredTable, materialize, store, store_with_metrics

QUOTE_MARKS = re.compile(r"(?:[ \t]{0,3}>)*")
WORD = re.compile(r"\w+")
SENTENCE_END = re.compile(r"[.!?](?:\s|$)|[。！？]")

# The attribution line that email clients insert before a quote, in English, German, French and Spanish.
ATTRIBUTION = re.compile(r"\b(?:wrote|writes|schrieb\b.{0,200}|a écrit|escribió)\s?:$")

PARSED_MESSAGE_SCHEMA = "struct<body: string, passages: array<struct<passage: bigint, level: int, words: int>>>"


def parse_quote_levels(text: str) -> list[tuple[int, str]]:
    """Return (quote level, content) for each line. Attribution lines that introduce a quote are blanked."""
    lines = []
    for line in text.splitlines():
        quote_prefix = QUOTE_MARKS.match(line)[0]
        lines.append((quote_prefix.count(">"), line[len(quote_prefix) :].rstrip()))
    next_level = 0
    for index, (level, content) in reversed(list(enumerate(lines))):
        if content:
            if next_level > level and ATTRIBUTION.search(content):
                lines[index] = (level, "")
            next_level = level
    return lines


def parse_message(text: str, min_words: int) -> tuple[str, list[tuple[int, int, int]]]:
    """Return the text with quotes stripped, and (hash, lowest quote level, word count) for each distinct passage.

    A passage shorter than ``min_words`` words must be a whole paragraph. If it appears both quoted and unquoted, as
    when "Ready?" is answered by "Ready.", both occurrences are listed.
    """
    body_paragraphs, passages = [], {}
    for (level, has_content), lines in groupby(
        parse_quote_levels(text), lambda line: (line[0], bool(line[1]))
    ):
        if has_content:
            paragraph = "\n".join(content for _, content in lines)
            if level == 0:
                body_paragraphs.append(paragraph)
            for words in _split_passages(paragraph, min_words):
                digest = xxhash.xxh3_64_intdigest(" ".join(words).encode()) >> 1
                key = (digest, level == 0 and len(words) < min_words)
                if key not in passages or level < passages[key][1]:
                    passages[key] = (digest, level, len(words))
    return "\n\n".join(body_paragraphs), list(passages.values())


def link_conversations(messages: DataFrame, *, min_words: int = 4) -> DataFrame:
    """Group messages into conversations. Each needs a ``text`` and an integer ``message_id`` that increases over time.

    Quotes are stripped from ``text``, and these columns are added or replaced:

    - ``parent_id``: the message quoted at the lowest level. Ties go to the message with the most quoted words, then
      the latest. Paragraphs shorter than ``min_words`` words count only if no longer passage matches at their level.
      Null if no quoted passage matches an earlier message.
    - ``conversation_id`` and ``reply_depth``: the thread's root message and the number of hops to it.
    - ``position``: zero-based index in the conversation, ordered by depth and then id, so a reply follows its parent.

    A null text is treated as empty. Rows that share an id count as one message, and all are returned. Rows with a null
    id are not linked and get nulls. Other columns are preserved. Frequent passages and conversations of any size are
    distributed across tasks, and messages are never compared pairwise.
    """

    @F.arrow_udf(PARSED_MESSAGE_SCHEMA)
    def parse_messages(texts: pa.Array) -> pa.Array:
        passage_type = pa.struct(
            [("passage", pa.int64()), ("level", pa.int32()), ("words", pa.int32())]
        )
        message_type = pa.struct(
            [("body", pa.string()), ("passages", pa.list_(passage_type))]
        )
        return pa.array(
            (parse_message(text.as_py(), min_words) for text in texts),
            message_type,
            size=len(texts),
        )

    configure_arrow_batch_size(messages.sparkSession)
    rows = pack_row(
        messages,
        message=F.col("message_id").cast("bigint"),
        parsed=parse_messages(clean_text()),
    )
    stripped_row = F.col("row").withField("text", F.col("parsed.body")).alias("row")
    rows = materialize(rows.select(stripped_row, "message", "parsed.passages"))
    rows_with_id = rows.where(F.col("message").isNotNull())

    thread_roots = _resolve_thread_roots(
        _find_parents(rows_with_id.select("message", F.inline("passages")), min_words)
    )
    threads = lookup_join(
        rows_with_id.select("message").distinct(), thread_roots, ["message"], "left"
    ).select(
        "message",
        "parent_id",
        F.coalesce("ancestor", "message").alias("conversation_id"),
        F.coalesce("steps", F.lit(0)).alias("reply_depth"),
    )
    ordered = order_within_keys(
        materialize(threads), ["conversation_id"], ["reply_depth", "message"]
    )
    ranked = ordered.with_running_sum("position", F.lit(1)).rows.withColumn(
        "position", F.col("position") - 1
    )
    return unpack_row(
        lookup_join(rows, ranked, ["message"], "left"),
        "parent_id",
        "conversation_id",
        "reply_depth",
        "position",
    )


def _split_passages(paragraph: str, min_words: int) -> Iterator[list[str]]:
    sentences = [
        WORD.findall(sentence) for sentence in SENTENCE_END.split(paragraph.casefold())
    ]
    yield from (sentence for sentence in sentences if len(sentence) >= min_words)
    if any(sentences):
        yield [word for sentence in sentences for word in sentence]


def _find_parents(passages: DataFrame, min_words: int) -> DataFrame:
    """As-of join quoted passages to their source messages, and pick each message's top-ranked source as its parent."""
    is_unquoted = F.col("level") == 0
    ordered = order_within_keys(
        passages.withColumn("is_own", is_unquoted), ["passage"], ["message", "is_own"]
    )
    with_source = ordered.with_running_max(
        "source", F.when(is_unquoted, F.col("message"))
    ).rows
    candidates = with_source.where(~is_unquoted & F.col("source").isNotNull()).groupBy(
        "message", "source"
    )
    is_short = F.col("words") < min_words
    candidates = candidates.agg(
        F.min(F.struct("level", is_short.alias("is_short"))).alias("nearest"),
        F.sum(F.when(is_short, 0).otherwise(F.col("words"))).alias("long_words"),
        F.sum("words").alias("words"),
    )
    word_count = F.when(F.col("nearest.is_short"), F.col("words")).otherwise(
        F.col("long_words")
    )
    parent = F.max_by(
        "source",
        F.struct(
            -F.col("nearest.level"), ~F.col("nearest.is_short"), word_count, "source"
        ),
    )
    return candidates.groupBy("message").agg(parent.alias("parent_id"))


def _resolve_thread_roots(parents: DataFrame) -> StoredTable:
    """Add each reply's root ``ancestor`` and the ``steps`` to it by pointer jumping, doubling the distance each pass."""
    ancestors = store(
        parents.withColumns(
            {"ancestor": F.col("parent_id"), "steps": F.lit(1).cast("bigint")}
        )
    )
    max_steps = 1
    while True:
        next_hops = ancestors.renamed(
            {
                "ancestor": "further",
                "steps": "more",
                "parent_id": "via",
                "message": "ancestor",
            }
        )
        next_ancestors = lookup_join(
            ancestors.rows, next_hops, ["ancestor"], "left"
        ).select(
            "message",
            "parent_id",
            F.coalesce("further", "ancestor").alias("ancestor"),
            (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"),
        )
        max_steps *= 2
        ancestors, (unresolved_count,) = store_with_metrics(
            next_ancestors, F.count_if(F.col("steps") == max_steps)
        )
        if not unresolved_count:
            return ancestors
