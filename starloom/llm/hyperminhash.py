"""HyperMinHash sketches of word shingles (Yu and Weber, "HyperMinHash: MinHash in LogLog space", 2020).

Each shingle is hashed into one of ``BUCKETS`` buckets. Each bucket stores its minimum hash as a 16-bit register: 6
bits for the count of leading zeros and 10 for the mantissa that follows them. An empty bucket holds 0.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from xxhash import xxh3_64_intdigest

from starloom.llm.arrays import lengths_to_offsets, sum_segments, mix64, window_hashes

BUCKET_BITS, MANTISSA_BITS = 8, 10
BUCKETS = 1 << BUCKET_BITS
REGISTER = np.dtype("<u2")

# Maximum probability that a pair exactly at the threshold shares no LSH band. Bands are as wide as this allows.
BAND_MISS_RATE = 1e-5
# A pair is verified unless its estimate is this many standard errors below the threshold.
ESTIMATE_ERRORS = 5

# Number of low hash bits used for ranking within a bucket, limited to what a double represents exactly.
_RANKED_BITS = 52
# Donor bucket to probe for each densification step (row) and empty bucket (column). Every column is a permutation.
_DENSIFICATION_ORDER = np.argsort(
    mix64(np.arange(1, BUCKETS**2 + 1, dtype=np.uint64)).reshape(BUCKETS, BUCKETS),
    axis=0,
)


@dataclass(frozen=True)
class SimilarityRule:
    """Two texts match if the Jaccard similarity of their shingle sets is at least ``min_percent`` percent."""

    shingle_words: int = 5
    min_percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 5 <= self.min_percent <= 100:
            raise ValueError(
                "a shingle has at least one word, and the threshold is from 5 to 100 percent"
            )

    @property
    def band_width(self) -> int:
        """The number of registers in an LSH band."""
        threshold = self.min_percent / 100
        widths = range(1, BUCKETS + 1)
        return max(
            width
            for width in widths
            if (1 - threshold**width) ** (BUCKETS // width) <= BAND_MISS_RATE
        )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct 64-bit hashes of a text's shingles.

        The text is ASCII-lowercased and split on ASCII whitespace. If it has words, but fewer than
        ``shingle_words``, they form a single shingle.
        """
        words = text.lower().split()
        if not words:
            return np.empty(0, np.uint64)
        word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        sorted_hashes = np.sort(
            window_hashes(word_hashes, min(self.shingle_words, len(words)))
        )
        return sorted_hashes[
            np.concatenate([[True], sorted_hashes[1:] != sorted_hashes[:-1]])
        ]

    def band_keys(self, sketches: np.ndarray) -> np.ndarray:
        """Return a signed hash for each band of each non-empty sketch. Different bands share no key."""
        width = self.band_width
        num_used = BUCKETS // width * width
        hashes = mix64(
            _densify(sketches)[:, :num_used] << BUCKET_BITS
            | np.arange(num_used, dtype=np.uint64)
        )
        return (
            hashes.reshape(len(sketches), num_used // width, width)
            .sum(axis=2)
            .view(np.int64)
        )

    def may_link(
        self, query: np.ndarray, size: int, candidates: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the candidate sketches that are similar enough to ``query`` to need exact verification."""
        threshold = self.min_percent / 100
        std_errors = np.sqrt(
            threshold * (1 - threshold) / np.count_nonzero(query | candidates, axis=1)
        )
        return (
            estimate_jaccard(query, size, candidates, sizes)
            >= threshold - ESTIMATE_ERRORS * std_errors - 1 / BUCKETS
        )

    def links(self, query: np.ndarray, candidates: list[np.ndarray]) -> np.ndarray:
        """Return a mask of the candidate shingle sets that match ``query``, which must be non-empty."""
        sizes = np.fromiter(map(len, candidates), np.int64)
        hashes = np.concatenate(candidates)
        overlap = sum_segments(
            query.take(np.searchsorted(query, hashes), mode="clip") == hashes,
            lengths_to_offsets(sizes),
        )
        return 100 * overlap >= self.min_percent * (len(query) + sizes - overlap)


def build_sketch(shingles: np.ndarray) -> np.ndarray:
    """Build the registers for a set of hashes. The mantissa is inverted so a smaller hash gives a larger register."""
    fraction, exponent = np.frexp(
        (shingles & (1 << _RANKED_BITS) - 1 | 1).astype(np.float64)
    )
    mantissa = (fraction * (2 << MANTISSA_BITS)).astype(np.int32)
    values = (_RANKED_BITS + 1 - exponent) << MANTISSA_BITS | ~mantissa & (
        1 << MANTISSA_BITS
    ) - 1
    registers = np.zeros(BUCKETS, REGISTER)
    np.maximum.at(
        registers,
        (shingles >> 64 - BUCKET_BITS).astype(np.intp),
        values.astype(REGISTER),
    )
    return registers


def estimate_jaccard(
    query: np.ndarray, size: int, candidates: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Estimate Jaccard similarity as the fraction of non-empty buckets whose registers match.

    The estimate is corrected for the collisions expected between unrelated sets of the given sizes.
    """
    num_matches = np.count_nonzero((candidates == query) & (query != 0), axis=1)
    expected_collisions = (
        _leading_zero_probabilities(sizes)
        @ _leading_zero_probabilities(np.array([size]))[0]
        * BUCKETS
        / 2**MANTISSA_BITS
    )
    return np.maximum(num_matches - expected_collisions, 0) / np.count_nonzero(
        query | candidates, axis=1
    )


def _leading_zero_probabilities(sizes: np.ndarray) -> np.ndarray:
    """Return, for each set size, the probability that a bucket's minimum hash has 0, 1, 2... leading zeros."""
    survival_probs = np.exp(
        np.outer(sizes, np.log1p(-(0.5 ** np.arange(BUCKET_BITS, BUCKET_BITS + 32))))
    )
    return np.diff(survival_probs, axis=1)


def _densify(sketches: np.ndarray) -> np.ndarray:
    """Pack each register with its bucket index, filling empty buckets with both values from a non-empty donor.

    Without densification, short texts would collide on their empty bands. All sketches probe donors in the same
    order, so a copied register has the same collision probability as any other (Shrivastava, ICML 2017).
    """
    donors = np.tile(np.arange(BUCKETS), (len(sketches), 1))
    rows, buckets = np.nonzero(sketches == 0)
    for step in _DENSIFICATION_ORDER:
        if not len(rows):
            break
        donors[rows, buckets] = probed = step[buckets]
        still_empty = sketches[rows, probed] == 0
        rows = rows[still_empty]
        buckets = buckets[still_empty]
    return (
        np.take_along_axis(sketches, donors, axis=1).astype(np.int64) << BUCKET_BITS
        | donors
    ).view(np.uint64)
