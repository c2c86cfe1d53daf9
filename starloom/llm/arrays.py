"""NumPy helpers for 64-bit hashing and for flat arrays made up of many short segments."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Odd base shared by all polynomial hashes: 2**64 divided by the golden ratio.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
# Sentinel gap offset for a window without a gap.
NO_GAP = -1


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values with the SplitMix64 finaliser, a bijection that distributes them uniformly."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` consecutive unsigned values."""
    return mix64(_polynomial_hashes(values, width))


def gapped_hashes(
    values: np.ndarray, width: int, gaps: Iterable[int], filler: np.uint64
) -> Iterator[np.ndarray]:
    """For each offset in ``gaps``, yield the ``window_hashes`` with ``filler`` at that offset of every window."""
    base_hashes = _polynomial_hashes(values, width)
    for gap in gaps:
        if gap == NO_GAP:
            yield mix64(base_hashes)
        else:
            weight = np.uint64(pow(int(HASH_BASE), width - 1 - gap, 1 << 64))
            yield mix64(
                base_hashes + (filler - values[gap : gap + len(base_hashes)]) * weight
            )


def _polynomial_hashes(values: np.ndarray, width: int) -> np.ndarray:
    num_windows = max(len(values) - width + 1, 0)
    hashes = values[:num_windows].astype(np.uint64)
    for offset in range(1, width):
        hashes *= HASH_BASE
        hashes += values[offset : offset + num_windows]
    return hashes


def factorise(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode the values. Return each value's code and the index of one occurrence of each code."""
    encoded = pa.array(values).dictionary_encode()
    codes = encoded.indices.to_numpy()
    representative_indices = np.empty(len(encoded.dictionary), np.int64)
    representative_indices[codes] = np.arange(len(codes))
    return codes, representative_indices


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment id of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    sums = np.zeros(len(offsets) - 1)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=np.float64)
    return sums


def split_segments(
    offsets: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split each segment evenly into one or more chunks of at most ``max_length`` elements.

    Returns the chunk offsets into the elements, and the segment offsets into the chunks.
    """
    lengths = np.diff(offsets)
    counts = np.maximum(-(-lengths // max_length), 1)
    seg_offsets = lengths_to_offsets(counts)
    seg_ids = offsets_to_segment_ids(seg_offsets)
    starts = (
        offsets[seg_ids]
        + (np.arange(len(seg_ids)) - seg_offsets[seg_ids])
        * lengths[seg_ids]
        // counts[seg_ids]
    )
    return np.append(starts, offsets[-1]), seg_offsets


@dataclass(frozen=True)
class SortedLookupTable:
    """A compact map from sorted integer keys to values, queried by binary search."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> SortedLookupTable:
        """Build a table from distinct keys, in any order, and their values."""
        order = np.argsort(keys)
        return cls(keys[order], values[order])

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        """Return the value of each key, or ``default`` for missing keys."""
        if not len(self.keys):
            return np.full(keys.shape, default, self.values.dtype)
        indices = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[indices] == keys, self.values[indices], default)
