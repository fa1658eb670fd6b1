"""Regex-based detectors for personally identifiable information (PII).

The patterns use possessive quantifiers and only match from the start of a run of their characters. They match the same
text as their backtracking equivalents, but in linear time and without recursion, regardless of run length.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.llm.spans import matches, span


@dataclass(frozen=True)
class PiiDetector:
    """Detects one PII type using a Java regex ``pattern`` and an optional ``valid`` predicate.

    ``clue`` is a substring that every match contains, used to prefilter texts.
    """

    kind: str
    pattern: str
    valid: Callable[[Column], Column] | None = None
    clue: str = ""

    def spans(self, text: Column) -> Column:
        """Return the PII spans in ``text``, ordered by start. Invalid matches are dropped and not rescanned."""
        regex_matches = matches(text, self.pattern)
        if self.valid:
            regex_matches = F.filter(
                regex_matches, lambda match: self.valid(match["value"])
            )
        spans = F.transform(
            regex_matches,
            lambda match: span(match, self.kind, F.lit(f"[{self.kind.upper()}]")),
        )
        return F.when(text.contains(self.clue), spans).otherwise(F.array())


def _is_ipv4_address(value: Column) -> Column:
    return value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$))++$")


def _is_card_number(value: Column) -> Column:
    def apply_luhn_weight(character: Column, index: Column) -> Column:
        digit = character.cast("int")
        return (
            F.when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    digits = F.regexp_replace(value, "[^0-9]", "")
    luhn_sum = F.aggregate(
        F.transform(F.split(F.reverse(digits), ""), apply_luhn_weight),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return F.when(F.length(digits).between(13, 19), luhn_sum % 10 == 0).otherwise(False)


def _is_phone_number(value: Column) -> Column:
    return F.regexp_count(value, F.lit("[0-9]")).between(9, 15)


PII_DETECTORS = (
    PiiDetector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        clue="@",
    ),
    PiiDetector("ip", r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}", _is_ipv4_address),
    PiiDetector("card", r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    PiiDetector("phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone_number, clue="+"),
)
