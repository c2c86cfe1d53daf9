"""Vectorised word segmentation and hashing over a batch of texts stored as one character array."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from functools import cache, cached_property

import numpy as np

from starloom.llm.arrays import HASH_BASE, lengths_to_offsets, mix64

# Character classes. Classes >= MARK are word characters, and classes >= LETTER are letters.
OTHER, DIGIT, MARK, LETTER, CAPITAL, IDEOGRAPH = range(6)

# Spaces of padding before the first text and after each one, so words and short contexts never span two texts.
GAP = 8
# The Unicode planes above this code point contain no letters or digits.
_LAST_CODE_POINT = 0x3FFFF
# Kana and Han, which are written without spaces between words.
_CJK_RANGES = ((0x3040, 0x30FF), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF))


class CharacterBatch:
    """Concatenated texts. ``codes`` holds their lower-cased code points, and text ``i`` starts at ``bounds[i]``."""

    def __init__(self, texts: Sequence[str]) -> None:
        code_points = np.frombuffer(
            (" " * GAP).join(["", *texts, ""]).encode("utf-32-le"), "<u4"
        )
        classes, case_shifts = _build_character_tables()
        self.classes = classes.take(code_points, mode="clip")
        self.codes = code_points + case_shifts.take(code_points, mode="clip")
        self.bounds = GAP + lengths_to_offsets(
            np.array([len(text) + GAP for text in texts], np.int64)
        )

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Return start and end offsets of every run of letters, single ideograph, or number such as ``1,250.75``."""
        classes = np.where(
            (self.classes >= MARK) & (self.classes < IDEOGRAPH), LETTER, self.classes
        )
        between_digits = 1 + np.flatnonzero(
            (classes[:-2] == DIGIT) & (classes[2:] == DIGIT)
        )
        classes[
            between_digits[np.isin(self.codes[between_digits], [ord("."), ord(",")])]
        ] = DIGIT
        boundaries = 1 + np.flatnonzero(
            (classes[1:] != classes[:-1]) | (classes[1:] == IDEOGRAPH)
        )
        start_indices = np.flatnonzero(classes[boundaries] != OTHER)
        return boundaries[start_indices], boundaries[start_indices + 1]

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a hash of each span that depends only on its lower-cased characters."""
        prefix_sums, inverse_powers = self._prefix_sums
        return mix64(
            (prefix_sums[ends - 1] - prefix_sums[starts - 1]) * inverse_powers[starts]
        )

    @cached_property
    def _prefix_sums(self) -> tuple[np.ndarray, np.ndarray]:
        terms = _powers(HASH_BASE, len(self.codes))
        terms *= self.codes
        return np.cumsum(terms, out=terms), _powers(
            pow(int(HASH_BASE), -1, 2**64), len(self.codes)
        )


def hash_words(words: Sequence[str]) -> np.ndarray:
    """Hash words to the same values they would have at any position in a ``CharacterBatch``."""
    batch = CharacterBatch(words)
    return batch.hashes(*batch.words())


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    return np.cumprod(powers, out=powers)


@cache
def _build_character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables of each code point's class and the offset (modulo 2**32) to its lower-case form."""
    class_by_category = {
        "Nd": DIGIT,
        "Mn": MARK,
        "Mc": MARK,
        "Lu": CAPITAL,
        "Lt": CAPITAL,
    }
    class_by_category |= dict.fromkeys(["Ll", "Lm", "Lo"], LETTER)
    code_points = range(_LAST_CODE_POINT + 1)
    classes = np.fromiter(
        (
            class_by_category.get(unicodedata.category(chr(cp)), OTHER)
            for cp in code_points
        ),
        np.uint8,
    )
    for first, last in _CJK_RANGES:
        block = classes[first : last + 1]
        block[block == LETTER] = IDEOGRAPH
    case_shifts = np.zeros(len(classes), np.uint32)
    for cp in np.flatnonzero(classes == CAPITAL).tolist():
        case_shifts[cp] = (ord(chr(cp).lower()[0]) - cp) % 2**32
    return classes, case_shifts
