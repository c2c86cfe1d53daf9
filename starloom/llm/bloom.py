"""A Bloom filter, built in Spark and probed in NumPy, for pruning rows that cannot match before a join."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    lit,
    shiftright,
    shiftrightunsigned,
)

# The filter has 2**14 to 2**21 words (at most 16 MB). More hashes than words only raises the false positive rate.
LEAST_WORD_BITS, MOST_WORD_BITS = 14, 21

# A hash's top bits select a word, and the six-bit field at each of these offsets sets one bit in it.
_BIT_FIELD_OFFSETS = (0, 6, 12, 18)


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic set of well-mixed 64-bit hashes. False positives are possible; false negatives are not."""

    words: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, hash_col: str) -> BloomFilter:
        """Build a filter from the hash column of a materialised DataFrame."""
        word_bits = min(
            max((4 * df.count()).bit_length(), LEAST_WORD_BITS), MOST_WORD_BITS
        )
        one = lit(1).cast("long")
        bit_masks = (
            call_function(
                "shiftleft",
                one,
                shiftright(hash_col, offset).bitwiseAND(63).cast("int"),
            )
            for offset in _BIT_FIELD_OFFSETS
        )
        by_word = df.groupBy(shiftrightunsigned(hash_col, 64 - word_bits).alias("word"))
        nonzero_words = by_word.agg(
            bit_or(reduce(_bitwise_or, bit_masks)).alias("bits")
        ).toArrow()
        words = np.zeros(1 << word_bits, np.int64)
        words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return cls(words.view(np.uint64))

    def positions(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the unsigned ``hashes`` that may be in the set."""
        words = self.words.take(
            (hashes >> 65 - len(self.words).bit_length()).view(np.int64)
        )
        candidates = np.flatnonzero(words)
        for offset in _BIT_FIELD_OFFSETS:
            candidates = candidates[
                words[candidates] >> (hashes[candidates] >> offset & 63) & 1 == 1
            ]
        return candidates


def _bitwise_or(left: Column, right: Column) -> Column:
    return left.bitwiseOR(right)
