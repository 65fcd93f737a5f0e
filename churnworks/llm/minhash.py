"""MinHash sketches of word shingles, and the two pair tests applied after LSH banding.

The first is the sequential Bayesian test of Satuluri and Parthasarathy (2012). It compares
signatures batch by batch and prunes a pair as soon as its posterior probability of reaching the
threshold is too low. The second checks exact Jaccard similarity on the full shingle sets.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from churnworks.llm.arrays import counts_to_offsets, concat_ranges, split_words
from churnworks.llm.linking import PairTest

SKETCH_TYPE = "n_shingles long, bands array<long>, signature binary"

_HASHES_PER_BATCH = 32
_SHINGLES_PER_CHUNK = 1024
# Signatures store one byte per MinHash value, so unrelated values collide with this probability.
_COLLISION_PROBABILITY = 1 / 256


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and recall settings for near-duplicate detection.

    Two texts are near duplicates if the Jaccard similarity of their shingle sets is at least
    `threshold_percent`. Half of `miss_probability` determines the band count for a pair exactly at
    the threshold, and the other half is divided among the batches of the Bayesian test.
    """

    shingle_words: int = 5
    threshold_percent: int = 75
    miss_probability: float = 2e-5
    hashes_per_band: int = 4
    signature_batches: int = 6
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.threshold_percent < 100 or not 0 < self.miss_probability < 1:
            raise ValueError(
                "the threshold and the miss probability must be proper shares"
            )

    @cached_property
    def band_count(self) -> int:
        band_match_prob = (self.threshold_percent / 100) ** self.hashes_per_band
        return math.ceil(
            math.log(self.miss_probability / 2) / math.log1p(-band_match_prob)
        )

    @cached_property
    def least_matches(self) -> list[int]:
        """Minimum number of matching hashes a pair needs after each batch to remain a candidate.

        With a uniform prior and m matches out of n, the match rate has a Beta(m + 1, n - m + 1)
        posterior. Its mass above p equals the Binomial(n + 1, p) CDF at m.
        """
        p = 1 - (1 - self.threshold_percent / 100) * (1 - _COLLISION_PROBABILITY)
        error_budget = self.miss_probability / 2 / self.signature_batches

        def compute_min_matches(trials: int) -> int:
            pmf = (
                math.comb(trials, m) * p**m * (1 - p) ** (trials - m)
                for m in range(trials)
            )
            return sum(cdf < error_budget for cdf in accumulate(pmf))

        return [
            compute_min_matches((b + 1) * _HASHES_PER_BATCH + 1)
            for b in range(self.signature_batches)
        ]

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Compute the distinct shingle count, band keys and signature of each text."""
        shingle_counts, min_hashes = self._minima(_Shingles(texts, self.shingle_words))
        num_band_hashes = self.band_count * self.hashes_per_band
        weighted = min_hashes[:, :num_band_hashes] * _generate_odd_multipliers(
            num_band_hashes, self.seed + 1
        )
        bands = weighted.reshape(len(texts), self.band_count, self.hashes_per_band).sum(
            axis=2
        )
        fields = {
            "n_shingles": pa.array(shingle_counts),
            "bands": pa.array(list(bands.view(np.int64)), pa.list_(pa.int64())),
            "signature": _rows_as_bytes(self._signatures(min_hashes)).cast(pa.binary()),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def signature_test(self, signatures: pa.Array) -> PairTest:
        """Build a pair test that accepts signature pairs the Bayesian test cannot rule out."""
        matrix = np.frombuffer(b"".join(signatures.to_pylist()), np.uint8)
        return self._bayesian_test(matrix.reshape(len(signatures), -1))

    def text_test(self, texts: pa.Array) -> PairTest:
        """Build a pair test that applies the Bayesian test, then checks exact Jaccard similarity."""
        shingles = _Shingles(texts, self.shingle_words)
        bayesian_test = self._bayesian_test(self._signatures(self._minima(shingles)[1]))
        shingle_sets, num_distinct = shingles.numbered()
        in_left = np.zeros(num_distinct, bool)

        def is_similar(left_set: np.ndarray, right_set: np.ndarray) -> bool:
            in_left[left_set] = True
            overlap = np.count_nonzero(in_left[right_set])
            in_left[left_set] = False
            return 100 * overlap >= self.threshold_percent * (
                len(left_set) + len(right_set) - overlap
            )

        def verify_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            passed = bayesian_test(left, right)
            pairs = zip(left[passed].tolist(), right[passed].tolist())
            passed[passed] = [
                is_similar(shingle_sets[i], shingle_sets[j]) for i, j in pairs
            ]
            return passed

        return verify_pairs

    def _bayesian_test(self, signatures: np.ndarray) -> PairTest:
        batches = [
            part.copy() for part in np.hsplit(signatures, self.signature_batches)
        ]

        def is_candidate(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            candidates, matches = np.arange(len(left)), 0
            for batch, min_matches in zip(batches, self.least_matches):
                equal = batch.take(left[candidates], axis=0) == batch.take(
                    right[candidates], axis=0
                )
                matches = matches + sum(
                    np.bitwise_count(equal.view(np.uint64)).T.astype(np.int32)
                )
                candidates = candidates[matches >= min_matches]
                matches = matches[matches >= min_matches]
                if not len(candidates):
                    break
            return np.bincount(candidates, minlength=len(left)) > 0

        return is_candidate

    def _minima(self, shingles: "_Shingles") -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle count and its minimum hash under each permutation."""
        shingle_counts = np.zeros(shingles.text_count, np.int64)
        min_hashes = np.full(
            (shingles.text_count, len(self._permutations)), 2**32 - 1, np.uint32
        )
        for row, hashes in enumerate(shingles.hashed(self.seed)):
            shingle_counts[row] = len(hashes)
            hashes32 = (hashes >> 32).astype(np.uint32) | 1
            for start in range(0, len(hashes32), _SHINGLES_PER_CHUNK):
                permuted = (
                    self._permutations * hashes32[start : start + _SHINGLES_PER_CHUNK]
                )
                np.minimum(min_hashes[row], permuted.min(axis=1), out=min_hashes[row])
        return shingle_counts, min_hashes

    def _signatures(self, min_hashes: np.ndarray) -> np.ndarray:
        length = self.signature_batches * _HASHES_PER_BATCH
        return (
            (min_hashes[:, -length:] * _generate_odd_multipliers(length, self.seed + 2))
            >> 56
        ).astype(np.uint8)

    @cached_property
    def _permutations(self) -> np.ndarray:
        """Odd multipliers, each of which defines a permutation of the 32-bit integers."""
        count = max(
            self.band_count * self.hashes_per_band,
            self.signature_batches * _HASHES_PER_BATCH,
        )
        return _generate_odd_multipliers(count, self.seed + 3).astype(np.uint32)[
            :, None
        ]


class _Shingles:
    """Shingles of a batch of texts, stored as rows of word ids. Short texts are padded."""

    def __init__(self, texts: pa.Array, width: int):
        words, offsets = split_words(pc.ascii_lower(texts))
        encoded = words.dictionary_encode()
        self._vocabulary = encoded.dictionary
        self.text_count = len(texts)
        ends = np.repeat(np.r_[offsets[1:], len(words)], width)
        self._padded = np.insert(
            encoded.indices.to_numpy(), ends, len(self._vocabulary)
        )
        word_counts = np.diff(offsets)
        shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
        self._starts = concat_ranges(
            offsets[:-1] + width * np.arange(len(texts)), shingle_counts
        )
        self._offsets = counts_to_offsets(shingle_counts)
        self._width = width

    def hashed(self, seed: int) -> Iterator[np.ndarray]:
        """Return each text's shingle set as 64-bit hashes that are stable across batches."""
        words = [*self._vocabulary.cast(pa.binary()).to_pylist(), b""]
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        windows = sliding_window_view(word_hashes[self._padded], self._width)
        shingle_hashes = sum(
            map(np.multiply, windows.T, _generate_odd_multipliers(self._width, seed))
        )
        return self._by_text(shingle_hashes[self._starts])

    def numbered(self) -> tuple[list[np.ndarray], int]:
        """Return each text's shingle set as collision-free ids, and the number of distinct ids."""
        windows = sliding_window_view(self._padded, self._width)[self._starts]
        encoded = _rows_as_bytes(windows).dictionary_encode()
        return list(self._by_text(encoded.indices.to_numpy().astype(np.intp))), len(
            encoded.dictionary
        )

    def _by_text(self, values: np.ndarray) -> Iterator[np.ndarray]:
        for start, end in pairwise(self._offsets.tolist()):
            ordered = np.sort(values[start:end])
            yield np.concatenate(
                [ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]]
            )


def _generate_odd_multipliers(count: int, seed: int) -> np.ndarray:
    return np.random.PCG64(seed).random_raw(count) | 1


def _rows_as_bytes(matrix: np.ndarray) -> pa.Array:
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    return pa.Array.from_buffers(
        row_type, len(matrix), [None, pa.py_buffer(matrix.tobytes())]
    )
