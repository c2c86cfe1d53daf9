"""Canonical templates: tokenised text with numbers, units and names masked by typed placeholders.

Case, punctuation and whitespace are ignored. Because a copy may have been lowercased, every window is hashed in
three views: unmasked, with numbers and units masked, and with names and pronouns masked as well.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

from starloom.llm.arrays import (
    SortedLookupTable,
    gapped_hashes,
    offsets_to_segment_ids,
    mix64,
)
from starloom.llm.characters import CAPITAL, DIGIT, LETTER, CharacterBatch, hash_words

# Token kinds. Each view masks the kinds from NUMBER up to and including its own value.
WORD, NUMBER, UNIT, NAME, PRONOUN = range(5)
VIEWS = (WORD, UNIT, PRONOUN)

# English number words, measurement and currency units, and gendered pronouns (which change along with a name).
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()
UNIT_WORDS = """
    millimeter millimeters millimetre millimetres centimeter centimeters centimetre centimetres meter meters metre
    metres kilometer kilometers kilometre kilometres inch inches foot feet yard yards mile miles gram grams kilogram
    kilograms ounce ounces pound pounds ton tons milliliter milliliters millilitre millilitres liter liters litre
    litres cup cups pint pints gallon gallons second seconds minute minutes hour hours day days week weeks month
    months year years cent cents dollar dollars euro euros yen rupee rupees degree degrees percent
""".split()
PRONOUNS = "he she him her his hers himself herself".split()
# Abbreviations that are treated as units only when they follow a number.
UNIT_SYMBOLS = "mm cm m km ft yd mi mg g kg oz lb lbs ml l s sec min h hr hrs mph kph usd eur gbp".split()

WINDOW_SCHEMA = "hash long, position long, gap int, values array<long>, kinds array<tinyint>, start long, end long, tokens long"

_SYMBOL = PRONOUN + 1
_PLACEHOLDERS = mix64(np.arange(1, _SYMBOL + 1, dtype=np.uint64))
# Plain words are never masked, so their placeholder can be reused as the wildcard.
_ANY_TOKEN = _PLACEHOLDERS[WORD]


@dataclass(frozen=True)
class Tokens:
    """A tokenised batch of texts, storing each token's hash, kind, source text index and span within that text."""

    values: np.ndarray
    kinds: np.ndarray
    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> Tokens:
        """Tokenise texts. Unclassified words that start with an uppercase then a lowercase letter are names."""
        batch = CharacterBatch(texts)
        starts, ends = batch.words()
        hashes = batch.hashes(starts, ends)
        kinds = _build_kind_lookup().get(hashes, WORD)
        first_char_classes = batch.classes[starts]
        kinds[first_char_classes == DIGIT] = NUMBER
        symbols = np.flatnonzero(kinds == _SYMBOL)
        follows_number = (kinds[symbols - 1] == NUMBER) & np.isin(
            starts[symbols] - ends[symbols - 1], (0, 1)
        )
        kinds[symbols] = np.where(follows_number, UNIT, WORD)
        kinds[
            (kinds == WORD)
            & (first_char_classes == CAPITAL)
            & (batch.classes[starts + 1] == LETTER)
        ] = NAME
        offsets = np.searchsorted(starts, batch.bounds)
        text_ids = offsets_to_segment_ids(offsets)
        return cls(
            hashes,
            kinds,
            text_ids,
            starts - batch.bounds[text_ids],
            ends - batch.bounds[text_ids],
            offsets,
        )

    def windows(
        self,
        keys: pa.Array,
        width: int,
        gaps: Sequence[int],
        selector: Callable[[int, int, np.ndarray], np.ndarray],
    ) -> Iterator[pa.RecordBatch]:
        """Yield batches of sliding windows of ``width`` tokens, with ``key`` and the ``WINDOW_SCHEMA`` columns.

        A window is skipped in any view where its hash is unchanged from the previous view.

        Args:
            keys: one key per text.
            gaps: offsets of a wildcard token, or ``NO_GAP``. Windows are hashed once per entry.
            selector: takes a view, a gap and the corresponding window hashes, and returns the positions to keep.
        """
        previous_hashes = {}
        for view in VIEWS:
            is_masked = (self.kinds != WORD) & (self.kinds <= view)
            template = np.where(is_masked, _PLACEHOLDERS.take(self.kinds), self.values)
            for gap, hashes in zip(
                gaps, gapped_hashes(template, width, gaps, _ANY_TOKEN), strict=True
            ):
                positions = selector(view, gap, hashes)
                positions = positions[
                    self.owners[positions] == self.owners[positions + width - 1]
                ]
                if gap in previous_hashes:
                    positions = positions[
                        hashes[positions] != previous_hashes[gap][positions]
                    ]
                previous_hashes[gap] = hashes
                if len(positions):
                    yield self._rows(keys, hashes[positions], positions, width, gap)

    def _rows(
        self,
        keys: pa.Array,
        hashes: np.ndarray,
        positions: np.ndarray,
        width: int,
        gap: int,
    ) -> pa.RecordBatch:
        text_ids = self.owners[positions]
        token_indices = (positions[:, None] + np.arange(width)).ravel()
        offsets = np.arange(len(positions) + 1) * width
        return pa.record_batch(
            {
                "key": keys.take(text_ids),
                "hash": hashes.view(np.int64),
                "position": positions - self.bounds[text_ids],
                "gap": np.full(len(positions), gap, np.int32),
                "values": pa.ListArray.from_arrays(
                    offsets, self.values[token_indices].view(np.int64)
                ),
                "kinds": pa.ListArray.from_arrays(offsets, self.kinds[token_indices]),
                "start": self.starts[positions],
                "end": self.ends[positions + width - 1],
                "tokens": np.diff(self.bounds)[text_ids],
            }
        )


@cache
def _build_kind_lookup() -> SortedLookupTable:
    words_by_kind = {
        NUMBER: NUMBER_WORDS,
        UNIT: UNIT_WORDS,
        PRONOUN: PRONOUNS,
        _SYMBOL: UNIT_SYMBOLS,
    }
    kind_by_word = {
        word: kind for kind, words in words_by_kind.items() for word in words
    }
    return SortedLookupTable.of(
        hash_words(list(kind_by_word)), np.array(list(kind_by_word.values()), np.int8)
    )
