"""Column expressions for text spans: arrays of (``start``, ``end``, ``kind``, ``value``, ``replacement``).

Offsets are 0-based and count code points, and ends are exclusive. All expressions use built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK_CHARS = 512


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would otherwise re-evaluate it per array element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array. The stride doubles at each step to avoid quadratic cost."""

    def scan_step(acc: Column, step: Column) -> Column:
        def combine_with_earlier(value: Column, index: Column) -> Column:
            earlier = F.get(acc, index - F.call_function("shiftleft", F.lit(1), step))
            return F.coalesce(combine(earlier, value), value)

        return F.transform(acc, combine_with_earlier)

    def scan(array: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.length(F.bin(F.size(array))) - 1), array, scan_step
        )

    return evaluate_once(values, scan)


def chunk_text(text: Column) -> Column:
    """Split the text into chunks of up to ``CHUNK_CHARS`` characters, for use with ``chunked_substring``."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{CHUNK_CHARS}}}+"), 0)


def chunked_substring(chunks: Column, start: Column, end: Column) -> Column:
    """Extract a substring from ``chunk_text`` output in time linear in its length. ``substr`` scans from offset 0."""
    chunk_indices = F.sequence(
        *((position / CHUNK_CHARS).cast("int") for position in (start, end))
    )
    joined_chunks = F.array_join(
        F.transform(chunk_indices, lambda index: F.get(chunks, index)), ""
    )
    return F.substr(joined_chunks, start % CHUNK_CHARS + 1, end - start)


def matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of a Java regex as (``start``, ``end``, ``value``) structs."""

    def build_match(value: Column, end: Column) -> Column:
        return F.struct(
            (end - F.length(value)).alias("start"),
            end.alias("end"),
            value.alias("value"),
        )

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        segment_lengths = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        ends = prefix_scan(segment_lengths, lambda acc, length: acc + length)
        return F.when(
            F.size(values) > 0, F.zip_with(values, ends, build_match)
        ).otherwise(F.array())

    return evaluate_once(F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets)


def span(match: Column, kind: str, replacement: Column) -> Column:
    """Build a span struct from an element of ``matches``."""
    start, end, value = (
        match[field].alias(field) for field in ("start", "end", "value")
    )
    return F.struct(
        start, end, F.lit(kind).alias("kind"), value, replacement.alias("replacement")
    )


def format_spans(spans: Column) -> Column:
    """Format the spans as comma-separated ``kind:start:end`` entries."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])),
        ",",
    )


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace every span in the text. Overlapping spans merge, using the replacement of the earliest, then longest."""

    def apply_replacements(
        sorted_spans: Column, max_ends: Column, chunks: Column
    ) -> Column:
        def build_segment(current_span: Column, index: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, index - 1), F.lit(0))
            return F.when(
                current_span["start"] >= prev_end,
                F.concat(
                    chunked_substring(chunks, prev_end, current_span["start"]),
                    current_span["replacement"],
                ),
            )

        suffix = F.substr(text, F.element_at(max_ends, -1) + 1)
        return F.concat(
            F.array_join(F.transform(sorted_spans, build_segment), ""), suffix
        )

    def replace_sorted_spans(sorted_spans: Column) -> Column:
        running_max = prefix_scan(sorted_spans["end"], F.greatest)
        return evaluate_once(
            running_max,
            lambda max_ends: evaluate_once(
                chunk_text(text),
                lambda chunks: apply_replacements(sorted_spans, max_ends, chunks),
            ),
        )

    keyed_spans = F.transform(
        spans,
        lambda s: F.struct(s["start"], (-s["end"]).alias("longest"), s.alias("span")),
    )
    return F.when(
        F.size(spans) > 0,
        evaluate_once(F.sort_array(keyed_spans)["span"], replace_sorted_spans),
    ).otherwise(text)
