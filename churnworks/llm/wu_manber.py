"""Wu-Manber (1994) multi-pattern search over token IDs instead of characters."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from churnworks.llm.arrays import concat_ranges

# The text is split into lanes of this many positions, whose cursors advance in one vectorised step.
_LANE_LENGTH = 256
_COMPARISONS_PER_CHUNK = 1 << 18
# 2^64 divided by the golden ratio, the standard constant for multiplicative hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WuManber:
    """Searches a token sequence for `patterns`, a matrix of token IDs with distinct rows."""

    def __init__(self, patterns: np.ndarray):
        self._patterns = patterns
        self.length = patterns.shape[1]
        self._block = min(3, (self.length + 1) // 2)
        self._table_bits = min(max(16, (64 * len(patterns)).bit_length()), 26)

        # Shift table: how far the search can advance, given the last block of the current window.
        max_shift = min(self.length - self._block + 1, 255)
        self._shifts = np.full(1 << self._table_bits, max_shift, np.uint8)
        for shift in reversed(range(max_shift)):
            end = self.length - shift
            self._shifts[self._hash(patterns[:, end - self._block : end])] = shift

        keys = self._bucket_keys(patterns)
        self._by_bucket = np.argsort(keys).astype(np.int32)
        self._keys = keys[self._by_bucket]

    def search(self, token_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern row of every match, including overlapping ones."""
        matches = [np.empty((2, 0), np.int64)]
        if len(token_ids) >= self.length:
            windows = sliding_window_view(token_ids, self.length)
            starts = self._places_without_shift(windows)
            keys = self._bucket_keys(windows[starts])
            bucket_offsets = np.searchsorted(self._keys, keys)
            bucket_sizes = np.searchsorted(self._keys, keys, "right") - bucket_offsets
            bounds = (
                np.flatnonzero(
                    np.diff(np.cumsum(bucket_sizes) // _COMPARISONS_PER_CHUNK)
                )
                + 1
            )
            for chunk in np.split(np.arange(len(starts)), bounds):
                positions = np.repeat(starts[chunk], bucket_sizes[chunk])
                rows = self._by_bucket[
                    concat_ranges(bucket_offsets[chunk], bucket_sizes[chunk])
                ]
                is_match = (windows[positions] == self._patterns[rows]).all(axis=1)
                matches.append(np.stack([positions[is_match], rows[is_match]]))
        return tuple(np.concatenate(matches, axis=1))

    def _places_without_shift(self, windows: np.ndarray) -> np.ndarray:
        last_blocks = windows[:, -self._block :]
        cursors = np.arange(0, len(windows), _LANE_LENGTH)
        lane_ends = np.minimum(cursors + _LANE_LENGTH, len(windows))
        candidates = []
        while len(cursors):
            shifts = self._shifts[self._hash(last_blocks[cursors])]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, lane_ends = (
                cursors[cursors < lane_ends],
                lane_ends[cursors < lane_ends],
            )
        return np.concatenate(candidates)

    def _bucket_keys(self, windows: np.ndarray) -> np.ndarray:
        """Combine the suffix hash, which selects a bucket, with a prefix hash that filters it."""
        suffix_hash = self._hash(windows[:, -self._block :])
        return (suffix_hash << self._table_bits) | self._hash(windows[:, : self._block])

    def _hash(self, blocks: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(blocks), np.uint64)
        for column in blocks.T:
            hashes = (hashes + column.astype(np.uint64)) * _HASH_MULTIPLIER
        return (hashes >> np.uint64(64 - self._table_bits)).astype(np.int64)
