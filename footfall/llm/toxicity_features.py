"""Dense document-level features for the toxicity model, computed with vectorised operations on the executors."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from footfall.llm.batches import (
    TokenizedTexts,
    to_byte_buffer,
    from_byte_buffer,
    bytes_isin,
)

# Common English insults and swear words. Terms in other languages are learned from labelled documents.
INSULTS = (
    "asshole bastard bitch bullshit crap cretin damn dickhead dumb dumbass fool fuck fucking hate idiot idiots "
    "imbecile jerk loser moron retard scum shit slut stupid suck sucks ugly whore"
).split()

# Second-person pronouns and possessives in English, German, French and Spanish.
SECOND_PERSON_WORDS = (
    "you your yours yourself yourselves u ur du dich dir dein deine euch tu toi ton vous votre "
    "tú usted ustedes vosotros"
).split()

# Leetspeak characters and the letters they replace.
DISGUISES, LETTERS = b"013457$@!", b"oieastsai"
OBFUSCATION_CHARS = "$@!*"

STEM_LENGTHS = range(3, 8)
STRENGTH_TIERS = (0.2, 0.4, 0.6, 0.8)

FEATURES = (
    "strongest_term",
    "second_term",
    "third_term",
    *(
        f"{measure}_from_{tier}"
        for tier in STRENGTH_TIERS
        for measure in ("terms", "term_density")
    ),
    "insults",
    "insult_density",
    "second_person_density",
    "second_person_proximity",
    "capital_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
    "stretch_rate",
    "log_words",
)


@dataclass(frozen=True)
class Lexicon:
    """Words and stems, each with a strength from 0 to 1 for how reliably it indicates toxicity."""

    terms: pa.Array
    strengths: np.ndarray

    def strength_of(self, words: pa.Array) -> np.ndarray:
        """Return the maximum strength over each word and its stems."""
        term_ids = (
            pc.index_in(expand_with_stems(words), self.terms)
            .fill_null(len(self.terms))
            .to_numpy()
        )
        return (
            np.append(self.strengths, 0)[term_ids]
            .reshape(1 + len(STEM_LENGTHS), -1)
            .max(axis=0)
        )


def deobfuscate_words(texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray]:
    """Return the tokenized texts with leetspeak decoded, and a mask of the obfuscated vocabulary entries."""
    words = TokenizedTexts.of(texts, OBFUSCATION_CHARS.encode())
    trimmed = pc.ascii_ltrim(pc.ascii_rtrim(words.vocabulary, OBFUSCATION_CHARS), "@!*")
    is_obfuscated = pc.and_not(pc.utf8_is_lower(trimmed), pc.utf8_is_alpha(trimmed))
    buffer, offsets = to_byte_buffer(trimmed)
    decoded = from_byte_buffer(
        np.frombuffer(bytes.maketrans(DISGUISES, LETTERS), np.uint8)[buffer], offsets
    )
    deobfuscated = TokenizedTexts(
        pc.if_else(is_obfuscated, decoded, trimmed), words.codes, words.borders
    )
    return deobfuscated, is_obfuscated.to_numpy(zero_copy_only=False)


def expand_with_stems(words: pa.Array) -> pa.Array:
    """Append the prefix stems of each length to the words. Stems end in a hyphen and are null for shorter words."""
    lengths, hyphen, separator = pc.utf8_length(words), *pa.array(
        ["-", ""], pa.large_string()
    )
    stems = [
        pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, length),
            pc.if_else(pc.greater_equal(lengths, length), hyphen, None),
            separator,
        )
        for length in STEM_LENGTHS
    ]
    return pa.concat_arrays([words, *stems])


def build_term_counts(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Build a sparse document-term matrix of words and stems, as (terms, text indices, term indices, counts).
    Each count is the number of distinct words in the text that match the term.
    """
    words, _ = deobfuscate_words(texts)
    terms = expand_with_stems(words.vocabulary).dictionary_encode()
    text_ids, word_ids, _ = _count_pairs(words.owners(), words.codes)
    term_ids = (
        terms.indices.fill_null(-1)
        .to_numpy()
        .reshape(1 + len(STEM_LENGTHS), -1)[:, word_ids]
    )
    return terms.dictionary, *_count_pairs(
        np.broadcast_to(text_ids, term_ids.shape)[term_ids >= 0],
        term_ids[term_ids >= 0],
    )


def extract_dense_features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Return a matrix with one row of ``FEATURES`` per text. Empty texts produce all zeros."""
    words, is_obfuscated = deobfuscate_words(texts)
    text_ids = words.owners()
    per_word = 1 / np.maximum(words.counts, 1)

    def find_positions(vocabulary_mask: np.ndarray) -> np.ndarray:
        return np.flatnonzero(vocabulary_mask[words.codes])

    def find_words(word_list: list[str]) -> np.ndarray:
        return find_positions(
            pc.is_in(words.vocabulary, pa.array(word_list)).to_numpy(
                zero_copy_only=False
            )
        )

    def count_per_text(positions: np.ndarray) -> np.ndarray:
        return np.bincount(text_ids[positions], minlength=len(texts))

    strengths = lexicon.strength_of(words.vocabulary)
    term_pos = find_positions(strengths > 0)
    insult_pos = find_words(INSULTS)
    pronoun_pos = find_words(SECOND_PERSON_WORDS)
    strengths = strengths[words.codes[term_pos]]
    tier_counts = [
        count_per_text(term_pos[strengths >= tier]) for tier in STRENGTH_TIERS
    ]
    abuse_pos = np.union1d(insult_pos, term_pos[strengths >= np.median(STRENGTH_TIERS)])
    return np.column_stack(
        [
            _top_values_per_text(strengths, text_ids[term_pos], len(texts), 3),
            *(
                measure
                for counts in tier_counts
                for measure in (counts, counts * per_word)
            ),
            count_per_text(insult_pos),
            count_per_text(insult_pos) * per_word,
            count_per_text(pronoun_pos) * per_word,
            _second_person_proximity(abuse_pos, pronoun_pos, text_ids, len(texts)),
            *(
                _byte_rate(texts, chars.encode())
                for chars in (string.ascii_uppercase, string.punctuation, "!?")
            ),
            count_per_text(find_positions(is_obfuscated)) * per_word,
            _count_elongations(texts) * per_word,
            np.log1p(words.counts),
        ]
    )


def _count_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    packed, counts = np.unique(left.astype(np.int64) << 32 | right, return_counts=True)
    return packed >> 32, packed & 0xFFFF_FFFF, counts


def _top_values_per_text(
    values: np.ndarray, text_ids: np.ndarray, num_texts: int, k: int
) -> np.ndarray:
    """Return the top ``k`` values per text, padded with zeros. ``text_ids`` must be sorted."""
    ranks = np.arange(len(text_ids)) - np.searchsorted(text_ids, text_ids)
    top_values = np.zeros((num_texts, k))
    in_top_k = ranks < k
    top_values[text_ids[in_top_k], ranks[in_top_k]] = values[
        np.lexsort((-values, text_ids))
    ][in_top_k]
    return top_values


def _second_person_proximity(
    abuse_pos: np.ndarray, pronoun_pos: np.ndarray, text_ids: np.ndarray, num_texts: int
) -> np.ndarray:
    """Return the inverse minimum word distance between abusive and second-person words, or 0 if a text lacks either."""
    max_proximity = np.zeros(num_texts)
    if len(pronoun_pos):
        next_indices = np.searchsorted(pronoun_pos, abuse_pos)
        for neighbours in (
            pronoun_pos.take(next_indices - 1, mode="clip"),
            pronoun_pos.take(next_indices, mode="clip"),
        ):
            proximity = (text_ids[neighbours] == text_ids[abuse_pos]) / np.maximum(
                np.abs(neighbours - abuse_pos), 1
            )
            np.maximum.at(max_proximity, text_ids[abuse_pos], proximity)
    return max_proximity


def _byte_rate(texts: pa.Array, target_bytes: bytes) -> np.ndarray:
    buffer, offsets = to_byte_buffer(texts)
    positions = np.flatnonzero(bytes_isin(buffer, target_bytes))
    return np.diff(np.searchsorted(positions, offsets)) / np.maximum(
        np.diff(offsets), 1
    )


def _count_elongations(texts: pa.Array) -> np.ndarray:
    """Count occurrences of three identical consecutive letters in each text."""
    buffer, offsets = to_byte_buffer(texts)
    starts = np.flatnonzero((buffer[:-2] == buffer[1:-1]) & (buffer[:-2] == buffer[2:]))
    starts = starts[bytes_isin(buffer[starts], string.ascii_letters.encode())]
    return np.maximum(
        np.searchsorted(starts, offsets[1:] - 2)
        - np.searchsorted(starts, offsets[:-1]),
        0,
    )
