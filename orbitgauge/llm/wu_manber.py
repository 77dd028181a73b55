"""Multi-pattern search for equal-length patterns in a sequence of word IDs.

Based on Wu and Manber, *A Fast Algorithm for Multi-Pattern Searching* (1994), using words in place of characters.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from orbitgauge.llm.arrays import extend_hash, ranges

_BLOCK_SIZE = 2
# The text is split into lanes with one cursor each, so that a single NumPy operation advances many cursors.
_LANE = 256


def _hash_windows(symbols: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    hashes = np.ones(len(starts), np.uint64)
    for offset in range(length):
        hashes = extend_hash(hashes, symbols[starts + offset].astype(np.uint64))
    return hashes


class WuManber:
    """Shift table and hash buckets for matching distinct ``patterns``, given one per row."""

    def __init__(self, patterns: np.ndarray):
        num_patterns, self.length = patterns.shape
        self.patterns = patterns
        self.block = min(_BLOCK_SIZE, self.length)
        self.bits = max(16, (16 * num_patterns).bit_length())

        # Each shift aligns the window's suffix block with its rightmost occurrence in any pattern.
        symbols = patterns.ravel()
        pattern_starts = np.arange(num_patterns) * self.length
        max_shift = self.length - self.block + 1
        self.shifts = np.full(1 << self.bits, max_shift, np.min_scalar_type(max_shift))
        for offset in range(max_shift):
            self.shifts[self._slots(symbols, pattern_starts + offset)] = (
                max_shift - 1 - offset
            )

        keys = self._bucket_keys(symbols, pattern_starts)
        self.bucket_order = np.argsort(keys)
        self.bucket_keys = keys[self.bucket_order]

    def search(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern index of every match, including overlapping matches."""
        starts = self._unskipped_starts(symbols)
        if not len(starts):
            return starts, starts
        keys = self._bucket_keys(symbols, starts)
        bucket_starts = np.searchsorted(self.bucket_keys, keys)
        candidate_counts = (
            np.searchsorted(self.bucket_keys, keys, "right") - bucket_starts
        )
        starts = np.repeat(starts, candidate_counts)
        pattern_indices = self.bucket_order[ranges(bucket_starts, candidate_counts)]
        is_match = (
            sliding_window_view(symbols, self.length)[starts]
            == self.patterns[pattern_indices]
        ).all(axis=1)
        return starts[is_match], pattern_indices[is_match]

    def _unskipped_starts(self, symbols: np.ndarray) -> np.ndarray:
        """Scan with the shift table and return candidate starts whose suffix block hash matches a pattern's."""
        num_windows = len(symbols) - self.length + 1
        cursors = np.arange(0, num_windows, _LANE)
        lane_ends = np.minimum(cursors + _LANE, num_windows)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[
                self._slots(symbols, cursors + self.length - self.block)
            ]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < lane_ends
            cursors = cursors[is_active]
            lane_ends = lane_ends[is_active]
        return np.concatenate(candidates)

    def _slots(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return _hash_windows(symbols, starts, self.block) >> (64 - self.bits)

    def _bucket_keys(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Build keys that bucket by suffix hash and sort by prefix hash, so shared suffixes add no comparisons."""
        prefix_length = self.length - self.block
        return (
            self._slots(symbols, starts + prefix_length) << (64 - self.bits)
            | _hash_windows(symbols, starts, prefix_length) >> self.bits
        )
