"""Anchor selection by winnowing (Schleimer et al., "Winnowing: Local Algorithms for Document Fingerprinting", 2003).

Texts are sequences of units (words or bytes). A window's anchor is its n-gram with the smallest hash, taking the
leftmost on ties. The anchor depends only on the window's content, so identical windows have the same anchor at the
same offset. Consecutive windows that share an anchor form a segment, and each window belongs to exactly one segment.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tallyfold.llm.arrays import mix64, find_run_offsets

# Process windows in chunks of this size so that temporary arrays fit in the CPU cache.
_STRIDE = 2**15
_BASE = 0x9E3779B97F4A7C15
_BYTE_HASHES = mix64(np.arange(1, 257, dtype=np.uint64))


class Segments(NamedTuple):
    """Parallel arrays of each segment's start position, length in units, relative anchor offset and anchor hash."""

    starts: np.ndarray
    lengths: np.ndarray
    anchor_offsets: np.ndarray
    anchors: np.ndarray

    def select(self, indexer: np.ndarray) -> "Segments":
        """Return the segments selected by a boolean mask or an index array."""
        return Segments(*(column[indexer] for column in self))


class Winnower:
    """Splits flat sequences of bytes or 64-bit word hashes into segments."""

    def __init__(self, window_size: int, ngram_size: int):
        self.window, self.gram = window_size, ngram_size
        max_chunk_size = _STRIDE + 2 * window_size
        self._powers = np.cumprod(np.full(max_chunk_size, _BASE, np.uint64))
        self._inverse_powers = np.cumprod(
            np.full(max_chunk_size, pow(_BASE, -1, 2**64), np.uint64)
        )
        self._positions = np.arange(max_chunk_size, dtype=np.uint64)
        self._position_bits = np.uint64(2 ** max_chunk_size.bit_length() - 1)

    def segments(
        self, units: np.ndarray, offsets: np.ndarray, text_mask: np.ndarray
    ) -> Segments:
        """Return the segments of the texts selected by `text_mask`, in ascending order of position."""
        lengths = np.diff(offsets)
        window_counts = np.maximum(lengths - self.window + 1, 0) * text_mask
        has_window = np.tile([True, False], len(lengths)).repeat(
            np.column_stack([window_counts, lengths - window_counts]).ravel()
        )
        chunk_results = [(*np.empty((3, 0), np.int64), np.empty(0, np.uint64))]
        for chunk_start in range(0, len(units) - self.window + 1, _STRIDE):
            sums = self._prefix_sums(
                units[chunk_start : chunk_start + _STRIDE + self.window - 1]
            )
            ngram_hashes = (
                sums[self.gram :] - sums[: -self.gram]
            ) * self._inverse_powers[: len(sums) - self.gram]
            keys = (
                ngram_hashes & ~self._position_bits
                | self._positions[: len(ngram_hashes)]
            )
            min_keys = _sliding_minimum(keys, self.window - self.gram + 1)
            is_valid = has_window[chunk_start : chunk_start + len(min_keys)]
            run_offsets = find_run_offsets(min_keys, is_valid)
            valid_runs = np.flatnonzero(is_valid[run_offsets[:-1]])
            starts = run_offsets[valid_runs]
            ends = run_offsets[valid_runs + 1] + self.window - 1
            anchor_positions = (min_keys[starts] & self._position_bits).astype(np.int64)
            chunk_results.append(
                (
                    chunk_start + starts,
                    ends - starts,
                    anchor_positions - starts,
                    mix64(ngram_hashes[anchor_positions]),
                )
            )
        return Segments(*map(np.concatenate, zip(*chunk_results)))

    def fingerprints(
        self, units: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return a 64-bit content hash per range. Ranges must be sorted by start and no longer than a segment."""
        hashes = np.empty(len(starts), np.uint64)
        for low, high in pairwise(find_run_offsets(starts // _STRIDE)):
            offsets = starts[low:high] - starts[low]
            ends = offsets + lengths[low:high]
            sums = self._prefix_sums(units[starts[low] : starts[low] + ends.max()])
            hashes[low:high] = (sums[ends] - sums[offsets]) * self._inverse_powers[
                offsets
            ]
        return mix64(hashes)

    def _prefix_sums(self, units: np.ndarray) -> np.ndarray:
        hashes = _BYTE_HASHES.take(units) if units.dtype == np.uint8 else units
        sums = np.zeros(len(units) + 1, np.uint64)
        np.cumsum(hashes * self._powers[: len(units)], out=sums[1:])
        return sums


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
