"""Binary quantization of randomly rotated vectors, based on RaBitQ (Gao and Long, 2024).

A code stores the sign bits of the rotated unit vector. Its correction factor is the cosine
similarity between that vector and its quantized form, a hypercube vertex. The inner product of the
quantized vector with another rotated vector, divided by the factor, is an unbiased estimate of
their cosine similarity with a known error bound.
"""

import math
from functools import lru_cache

import numpy as np

# Allows for rounding error, since estimates are computed in single precision.
_ROUNDING_TOLERANCE = 1e-4


class BinaryQuantizer:
    """Quantizes vectors of length `dimensions` to one bit per dimension, padded to a multiple of 64.

    The rotation is a dense matrix, which is practical for up to a few thousand dimensions.
    """

    def __init__(self, dimensions: int, seed: int):
        self.bits = 64 * math.ceil(dimensions / 64)
        gaussian = np.random.default_rng(seed).standard_normal((self.bits, dimensions))
        q, r = np.linalg.qr(gaussian)
        self._rotation = (q * np.sign(np.diag(r))).T

    def rotate(self, vectors: np.ndarray) -> np.ndarray:
        """Normalize the vectors to unit length and apply the random rotation."""
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        return (unit_vectors @ self._rotation).astype(np.float32)

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bit-packed code and the correction factor of each vector."""
        rotated = self.rotate(vectors)
        return np.packbits(rotated > 0, axis=1), np.abs(rotated).sum(
            axis=1
        ) / math.sqrt(self.bits)

    def estimate(
        self, codes: np.ndarray, factors: np.ndarray, rotated: np.ndarray
    ) -> np.ndarray:
        """Estimate cosine similarity between encoded vectors (rows) and rotated vectors (columns)."""
        signs = np.unpackbits(codes, axis=1).astype(np.float32) * 2 - 1
        return (signs / (factors[:, None] * math.sqrt(self.bits))) @ rotated.T

    def lowest_estimates(
        self, factors: np.ndarray, threshold: float, risk: float
    ) -> np.ndarray:
        """Return each code's lower confidence bound on the estimated cosine similarity.

        A pair with similarity of at least `threshold` is estimated below the bound with probability
        at most `risk`. The error is the product of both vectors' sines, the inverse factor, and one
        coordinate of a random unit vector, which has a sub-Gaussian tail.
        """
        coordinate_bound = math.sqrt(-2 * math.log(risk) / (self.bits - 1))
        tangents = np.sqrt(np.maximum(1 - factors**2, 0)) / factors
        return (
            threshold
            - math.sqrt(1 - threshold**2) * tangents * coordinate_bound
            - _ROUNDING_TOLERANCE
        )


@lru_cache(maxsize=8)
def coder_for(dimensions: int, seed: int) -> BinaryQuantizer:
    """Return a quantizer that is identical across processes and cached within each."""
    return BinaryQuantizer(dimensions, seed)
