"""Wu-Manber (1994) multi-pattern search over sequences of word IDs."""

from __future__ import annotations

import numpy as np

from musterbook.llm.ragged import bounded_slices, concat_ranges

# The scan is vectorized across cursors, each covering a chunk of this many positions.
_SCAN_CHUNK_SIZE = 256
# Approximate limit on the number of candidates compared per batch.
_MAX_COMPARISONS_PER_BATCH = 2**17
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WuManber:
    """Finds all occurrences of distinct, equal-length patterns, given as the rows of a matrix.

    The shift table maps the last block of symbols in the search window to the distance to the next possible match.
    When the shift is 0, the suffix hash selects a bucket of patterns, the prefix hash filters that bucket, and the
    remaining candidates are verified symbol by symbol.
    """

    def __init__(self, patterns: np.ndarray):
        self._patterns = patterns
        num_patterns, self.length = patterns.shape
        self._block = min(3, (self.length + 1) // 2)
        max_shift = self.length - self._block + 1
        self._bits = min(max((8 * num_patterns * max_shift).bit_length(), 10), 24)

        symbols = patterns.ravel()
        starts = np.arange(num_patterns) * self.length
        self._shifts = np.full(2**self._bits, min(max_shift, 255), np.uint8)
        for shift in reversed(range(min(max_shift, 255))):
            self._shifts[self._hash(symbols, starts + max_shift - 1 - shift)] = shift
        keys = self._bucket_keys(symbols, starts)
        self._by_key = np.argsort(keys).astype(np.int32)
        self._keys = keys[self._by_key]

    def find(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern row index of every match, including overlapping matches."""
        starts = self.candidates(text)
        keys = self._bucket_keys(text, starts)
        offsets = np.searchsorted(self._keys, keys)
        sizes = np.searchsorted(self._keys, keys, "right") - offsets
        matches = [np.empty((2, 0), np.int64)]
        for batch in bounded_slices(sizes, _MAX_COMPARISONS_PER_BATCH):
            positions = np.repeat(starts[batch], sizes[batch])
            rows = self._by_key[concat_ranges(offsets[batch], sizes[batch])]
            is_match = (
                text[positions[:, None] + np.arange(self.length)]
                == self._patterns[rows]
            ).all(axis=1)
            matches.append(np.stack([positions[is_match], rows[is_match]]))
        return tuple(np.concatenate(matches, axis=1))

    def candidates(self, text: np.ndarray) -> np.ndarray:
        """Return the start positions that the shift table cannot rule out."""
        cursors = np.arange(0, len(text) - self.length + 1, _SCAN_CHUNK_SIZE)
        limits = np.minimum(cursors + _SCAN_CHUNK_SIZE, len(text) - self.length + 1)
        candidate_starts = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[
                self._hash(text, cursors + (self.length - self._block))
            ]
            candidate_starts.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < limits
            cursors = cursors[is_active]
            limits = limits[is_active]
        return np.concatenate(candidate_starts)

    def _hash(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(self._block):
            hashes = (
                hashes + symbols[starts + offset].astype(np.uint64)
            ) * _HASH_MULTIPLIER
        return (hashes >> np.uint64(64 - self._bits)).view(np.int64)

    def _bucket_keys(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Pack the suffix hash (high bits) and prefix hash (low bits) of each window into one key."""
        return self._hash(
            symbols, starts + (self.length - self._block)
        ) << self._bits | self._hash(symbols, starts)
