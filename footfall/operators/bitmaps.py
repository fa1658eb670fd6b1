"""Bitmaps as tables: one row per group and non-empty 64-bit word, in the columns ``word`` and ``bits``.

No task has to hold a whole bitmap, sparse bitmaps stay small, and merging is a standard aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.bits import word_index, word_mask


def build_bitmaps(
    df: DataFrame, group_cols: Sequence[str], position: Column
) -> DataFrame:
    """Build a bitmap per group, with one bit set for each distinct ``position``."""
    positions = df.select(*group_cols, position.alias("_position"))
    words = positions.select(
        *group_cols,
        word_index("_position").alias("word"),
        word_mask("_position").alias("bits"),
    )
    return merge_bitmaps(words, group_cols)


def merge_bitmaps(words: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge the bitmaps in each group with a bitwise OR."""
    return words.groupBy(*group_cols, "word").agg(F.bit_or("bits").alias("bits"))


def count_bits(bits: Column | str = "bits") -> Column:
    """Return an aggregate expression that counts the set bits of a merged bitmap."""
    return F.sum(F.bit_count(bits))
