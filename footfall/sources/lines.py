"""Parse and validate raw lines against a declared format, using the same expressions for batch and streaming."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from footfall.functions.text import log_time, strip_padding, whole_number

# From 1970-01-01 00:00:00 to 9999-12-31 23:59:59 UTC.
EPOCH_SECONDS = (0, 253_402_300_799)

# Observation name for the ``lines`` and ``skipped`` metrics in streaming query progress.
LINE_COUNTS = "line_counts"


@dataclass(frozen=True)
class Field:
    """A positional field in a delimited line: a string, or a number with optional ``bounds``.

    Numeric fields are parsed as integers unless ``convert`` supplies a custom parser.
    """

    name: str
    position: int
    data_type: str = "string"
    bounds: tuple[int, int] | None = None
    convert: Callable[[Column], Column] | None = None

    def value(self, tokens: Column, padded: bool) -> Column:
        """Extract this field from ``tokens``, returning null if it is missing or cannot be parsed."""
        token = F.get(tokens, self.position)
        if self.data_type == "string":
            return strip_padding(token) if padded else token
        return (
            self.convert(token)
            if self.convert
            else whole_number(token, self.data_type, padded=padded)
        )

    def is_invalid(self) -> Column:
        """Return a predicate that is true when the field is null or out of bounds."""
        column = F.col(self.name)
        return (
            column.isNull() | ~column.between(*self.bounds)
            if self.bounds
            else column.isNull()
        )


@dataclass(frozen=True)
class LineFormat:
    """A delimited text format with no header or quoting. Positions not mapped to a field are ignored."""

    name: str
    separator: str
    fields: tuple[Field, ...]
    padded: bool
    bad_value_reason: str

    @property
    def schema(self) -> str:
        """The DDL schema of a parsed line."""
        return ", ".join(f"{field.name} {field.data_type}" for field in self.fields)

    def check(self, lines: DataFrame, *, strict: bool = False) -> DataFrame:
        """Validate each ``line``, adding its parsed fields and a rejection ``reason`` (null if valid).

        With ``strict``, the first invalid line fails the job.
        """
        min_tokens = max(field.position for field in self.fields) + 1
        text = F.rtrim("line") if self.padded else F.col("line")
        field_exprs = {
            field.name: field.value(F.col("_tokens"), self.padded)
            for field in self.fields
        }
        numeric_fields = [field for field in self.fields if field.data_type != "string"]
        reason = F.when(F.size("_tokens") < min_tokens, "too_few_fields")
        for field in numeric_fields:
            reason = reason.when(field.is_invalid(), self.bad_value_reason)
        if strict:
            message = F.format_string(
                f"invalid {self.name} line (%s): %s", reason, "line"
            )
            reason = F.when(reason.isNotNull(), F.raise_error(message)).otherwise(
                reason
            )

        tokenized_df = _evaluate_once(
            lines, _tokens=F.split(text, self.separator, min_tokens + 1)
        )
        typed_df = _evaluate_once(
            tokenized_df,
            **{field.name: field_exprs.pop(field.name) for field in numeric_fields},
        )
        validated_df = _evaluate_once(typed_df, reason=reason).withColumns(field_exprs)
        return validated_df.select(
            *lines.columns, *[field.name for field in self.fields], "reason"
        )

    def parse(
        self,
        lines: DataFrame,
        *,
        strict: bool = False,
        counts: Observation | None = None,
    ) -> DataFrame:
        """Return the valid rows, replacing ``line`` with its parsed fields.

        The ``lines`` and ``skipped`` metrics are reported to ``counts``, or to query progress when streaming.
        """
        validated_df = self.check(lines, strict=strict)
        observation = LINE_COUNTS if lines.isStreaming else counts
        if observation:
            validated_df = validated_df.observe(observation, *line_counts())
        return validated_df.where(F.col("reason").isNull()).drop("line", "reason")

    def rejected(self, lines: DataFrame) -> DataFrame:
        """Return the invalid lines unchanged, each with its rejection ``reason``."""
        return (
            self.check(lines)
            .where(F.col("reason").isNotNull())
            .select(*lines.columns, "reason")
        )


def line_counts() -> list[Column]:
    """Return aggregate expressions counting total (``lines``) and invalid (``skipped``) lines after validation."""
    return [F.count("*").alias("lines"), F.count("reason").alias("skipped")]


def _evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns through a generator, because filter pushdown would re-evaluate a plain projection's expressions."""
    return rows.select(
        "*",
        F.inline(
            F.array(F.struct(*[expr.alias(name) for name, expr in columns.items()]))
        ),
    )


BEHAVIOR_FORMAT = LineFormat(
    name="behaviour",
    separator=",",
    fields=(
        Field("user_id", 0, "bigint"),
        Field("item_id", 1, "bigint"),
        Field("category_id", 2, "int"),
        Field("behavior", 3),
        Field("ts_s", 4, "bigint", EPOCH_SECONDS),
    ),
    padded=True,
    bad_value_reason="bad_number",
)

ACCESS_FORMAT = LineFormat(
    name="access log",
    separator=" ",
    fields=(
        Field("ip", 0),
        Field("user_id", 1),
        Field("ts_s", 3, "bigint", EPOCH_SECONDS, log_time),
        Field("method", 5),
        Field("url", 6),
    ),
    padded=True,
    bad_value_reason="bad_time",
)

MEMBER_FORMAT = LineFormat(
    name="member",
    separator=",",
    fields=(Field("id", 0, "bigint"), Field("name", 1), Field("age", 2, "int")),
    padded=False,
    bad_value_reason="bad_number",
)
