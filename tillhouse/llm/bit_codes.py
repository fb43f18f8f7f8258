"""One-bit vector quantization with a random rotation (RaBitQ; Gao and Long, 2024).

Each vector is centred, normalized, zero-padded and randomly rotated, and only its sign bits are
kept. These identify a hypercube vertex. The inner product of another unit vector with that vertex,
divided by the encoded unit vector's own, is an unbiased estimate of the inner product of the two.
The rotation makes the error approximately normal with a known variance, regardless of the data.

Applying the inverse rotation to each vertex once is equivalent to rotating every query, and avoids
the cost of padding per pair. All query-to-code distance bounds then take one matrix multiplication.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import numpy as np

# Upper bounds on the rounding error of a float32 cosine and a float64 square.
_COSINE_ROUNDING, _SQUARE_ROUNDING = 1e-4, 1e-9


class QuantizedVectors(NamedTuple):
    """Each vector's packed sign bits, distance from the centre, and cosine with its vertex."""

    signs: np.ndarray
    radius: np.ndarray
    alignment: np.ndarray


@dataclass(frozen=True)
class Quantizer:
    """Encodes vectors with the dimension of ``centre`` as codes of at least ``min_bits`` bits."""

    centre: np.ndarray
    min_bits: int
    seed: int

    @property
    def bits(self) -> int:
        """The code length in bits: at least the vector dimension, rounded up to whole bytes."""
        return math.ceil(max(self.min_bits, len(self.centre)) / 8) * 8

    @property
    def rotation(self) -> np.ndarray:
        """The random rotation matrix, with shape ``(dimension, bits)``."""
        return _rotation(len(self.centre), self.bits, self.seed)

    def rotate(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's rotated unit direction and distance from the centre."""
        offsets, radius = self._from_centre(vectors)
        directions = offsets / np.where(radius > 0, radius, 1)[:, None]
        return directions.astype(np.float32) @ self.rotation, radius

    def encode(self, vectors: np.ndarray) -> QuantizedVectors:
        """Quantize vectors. A vector at the centre has zero radius, so needs no direction."""
        rotated, radius = self.rotate(vectors)
        alignment = np.where(
            radius > 0, np.abs(rotated).sum(axis=1) / math.sqrt(self.bits), 1
        )
        return QuantizedVectors(
            np.packbits(rotated > 0, axis=1), radius, alignment.astype(np.float32)
        )

    def query_terms(self, queries: np.ndarray) -> np.ndarray:
        """Return one row per query; its product with a term column bounds the squared distance."""
        offsets, radius = self._from_centre(queries)
        return np.column_stack(
            [
                offsets,
                radius,
                _squared_radius_lower_bound(radius),
                np.ones(len(queries)),
            ]
        )

    def exact_terms(self, vectors: np.ndarray) -> np.ndarray:
        """Return term columns for unquantized vectors, whose bounds are exact up to rounding."""
        return _terms(*self._from_centre(vectors), error=0)

    def _from_centre(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        offsets = vectors - self.centre
        return offsets, np.hypot.reduce(offsets, axis=1, initial=0)


class DistanceEstimator:
    """Estimates query distances from quantized codes, without reading the original vectors."""

    def __init__(self, codes: QuantizedVectors, quantizer: Quantizer) -> None:
        vertices = np.unpackbits(codes.signs, axis=1).astype(np.float32) * 2 - 1
        bits = vertices.shape[1]
        self._corrected = (
            vertices @ quantizer.rotation.T / (codes.alignment * bits**0.5)[:, None]
        )
        self._radius = codes.radius
        self.spread = np.sqrt((codes.alignment**-2 - 1).clip(0) / (bits - 1))

    def cosines(self, directions: np.ndarray) -> np.ndarray:
        """Estimate cosines, one row per unit vector, with standard errors of at most ``spread``."""
        return directions @ self._corrected.T

    def terms(self, margin: float) -> np.ndarray:
        """Return term columns whose bounds allow underestimates of ``margin`` standard errors."""
        if math.isinf(margin):
            return np.zeros_like(self.terms(0))
        offsets = self._corrected * self._radius[:, None]
        return _terms(offsets, self._radius, margin * self.spread + _COSINE_ROUNDING)


def _terms(
    offsets: np.ndarray, radius: np.ndarray, error: np.ndarray | float
) -> np.ndarray:
    """Build law-of-cosines dot product terms, allowing a cosine underestimate of ``error``."""
    ones = np.ones(len(radius))
    return np.vstack(
        [-2 * offsets.T, -2 * radius * error, ones, _squared_radius_lower_bound(radius)]
    )


def _squared_radius_lower_bound(radius: np.ndarray) -> np.ndarray:
    return radius**2 * (1 - _SQUARE_ROUNDING)


@lru_cache(maxsize=4)
def _rotation(dimension: int, bits: int, seed: int) -> np.ndarray:
    """Return the rows of a uniformly random rotation matrix for the unpadded components."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((bits, dimension)))
    return (q * np.sign(np.diag(r))).T.astype(np.float32)
