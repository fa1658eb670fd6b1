"""Bit addressing for bitmaps stored as rows of 64-bit words."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions import as_column

WORD_BITS_LOG2 = 6
WORD_BITS = 1 << WORD_BITS_LOG2

# The visitor bitmap has 2^29 bits, indexed by a base-61 polynomial hash of the id's characters.
BITMAP_BITS = 1 << 29
BITMAP_MULTIPLIER = 61

# Maximum number of digits in a 64-bit id, and the largest bitmap size whose hash cannot overflow 64 bits.
ID_DIGITS = 19
MAX_BITS = 1 << 52


@dataclass(frozen=True)
class VisitorHash:
    """Hashes each user to one bit of a fixed-size bitmap. Users whose hashes collide count as one visitor."""

    bits: int = BITMAP_BITS
    multiplier: int = BITMAP_MULTIPLIER

    def __post_init__(self) -> None:
        if not 0 < self.bits <= MAX_BITS or self.bits & (self.bits - 1):
            raise ValueError(
                f"the bitmap size must be a power of two up to 2^52, not {self.bits}"
            )

    def offset(self, user_id: Column | str) -> Column:
        """Return the user's bit offset: a polynomial hash of the id's character codes in base ``multiplier``.

        A fold over the characters would run in interpreted mode and be several times slower. Instead, take the hash
        of an all-zero id of the same length and add the weighted difference from "0" of each digit and the sign.
        """
        user_id = as_column(user_id)
        powers = [
            pow(self.multiplier, exponent, self.bits)
            for exponent in range(ID_DIGITS + 1)
        ]
        length = F.length(user_id.cast("string"))
        zeros_hash = F.element_at(
            F.lit([ord("0") * total for total in accumulate(powers)]), length
        )
        digit_term = sum(
            F.call_function("div", user_id, F.lit(10**n)) % 10 * powers[n]
            for n in range(ID_DIGITS)
        )
        sign_term = F.element_at(
            F.lit([(ord("-") - ord("0")) * power for power in powers]), length
        )
        return (
            F.abs(digit_term) + zeros_hash + F.when(user_id < 0, sign_term).otherwise(0)
        ) % self.bits


def word_index(position: Column | str) -> Column:
    """Return the word index for a bit position. Any 64-bit value is valid, so ids can be used as positions."""
    return F.shiftright(position, WORD_BITS_LOG2)


def word_mask(position: Column | str) -> Column:
    """Return a 64-bit mask with only the bit for ``position`` set."""
    bit_index = as_column(position).bitwiseAND(WORD_BITS - 1).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)


def bloom_word(value: Column | str, num_words: int) -> Column:
    """Return the index of the single word that the value hashes to in a blocked Bloom filter."""
    return F.pmod(F.xxhash64(value), F.lit(num_words))


def bloom_mask(value: Column | str, num_hashes: int) -> Column:
    """Return the value's mask within its word, built from 6-bit slices of a second hash. At most ten slices fit."""
    digest = F.xxhash64(F.lit("mask"), value)
    masks = [
        word_mask(F.shiftright(digest, WORD_BITS_LOG2 * index))
        for index in range(num_hashes)
    ]
    return reduce(lambda left, right: left.bitwiseOR(right), masks)
