"""Multi-pattern search by Wu and Manber, "A Fast Algorithm for Multi-Pattern Searching" (1994)."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallyhouse.llm.words import concat_ranges

BLOCK_SIZE = 3
# Number of symbols scanned per cursor. All cursors advance together in one vectorised step.
LANE_SIZE = 256

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WuManber:
    """Searches an integer sequence for equal-length patterns, one per row of ``patterns``."""

    def __init__(self, patterns: np.ndarray):
        self.patterns = patterns
        self.length = patterns.shape[1]
        self._block = min(BLOCK_SIZE, self.length)
        self._bits = min(24, patterns.size.bit_length() + 2)

        # Shift table: how far a window can advance before its suffix block aligns with a pattern.
        max_shift = self.length - self._block + 1
        self._shifts = np.full(
            1 << self._bits, max_shift, np.min_scalar_type(max_shift)
        )
        for end in range(self._block, self.length + 1):
            self._shifts[self._slots(patterns[:, end - self._block : end])] = (
                self.length - end
            )

        keys = self._bucket_keys(patterns)
        self._by_bucket = np.argsort(keys).astype(np.int32)
        self._keys = keys[self._by_bucket]

    def find(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and pattern index of each match. Matches may overlap."""
        if len(symbols) < self.length:
            return np.empty(0, np.int64), np.empty(0, np.int32)
        windows = sliding_window_view(symbols, self.length)
        starts = self.unskipped(windows)

        keys = self._bucket_keys(windows[starts])
        key_offsets = np.searchsorted(self._keys, keys)
        counts = np.searchsorted(self._keys, keys, side="right") - key_offsets
        starts = np.repeat(starts, counts)
        pattern_ids = self._by_bucket[concat_ranges(key_offsets, counts)]

        is_match = (windows[starts] == self.patterns[pattern_ids]).all(axis=1)
        return starts[is_match], pattern_ids[is_match]

    def unskipped(self, windows: np.ndarray) -> np.ndarray:
        """Return the indices of candidate windows that the shift table cannot rule out."""
        cursors = np.arange(0, len(windows), LANE_SIZE)
        lane_ends = np.minimum(cursors + LANE_SIZE, len(windows))
        candidates = []
        while len(cursors):
            shifts = self._shifts[self._slots(windows[cursors, -self._block :])]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < lane_ends
            cursors = cursors[is_active]
            lane_ends = lane_ends[is_active]
        return np.concatenate(candidates)

    def _slots(self, blocks: np.ndarray) -> np.ndarray:
        return _hash_rows(blocks) >> np.uint64(64 - self._bits)

    def _bucket_keys(self, windows: np.ndarray) -> np.ndarray:
        """Combine the suffix bucket with a prefix hash to keep lookups fast in large buckets."""
        bucket = self._slots(windows[:, -self._block :]) << np.uint64(64 - self._bits)
        return bucket | _hash_rows(windows[:, : -self._block]) >> np.uint64(self._bits)


def _hash_rows(symbols: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(symbols), np.uint64)
    for column in symbols.T:
        hashes = (
            hashes ^ hashes >> np.uint64(29) ^ column.astype(np.uint64)
        ) * _HASH_MULTIPLIER
    return hashes
