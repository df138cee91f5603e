"""LSH codes and recall probes for dense regions of an embedding space.

When many distinct vectors point in a similar direction, as within one topic, most random hyperplanes fail to
separate them. A damping transform shrinks their shared directions so that their differences determine the codes.
The transform is linear, so it adds no boundaries that could split a pair in every pass. Each digit of a code
identifies the nearest of several random directions (cross-polytope LSH), which splits close pairs less often than
the equivalent number of sign bits (Andoni et al., "Practical and optimal LSH for angular distance", 2015).

The number of passes needed depends on the region's shape, so it is measured with probes: synthetic neighbours at
exactly the similarity threshold from a real vector, which go through the same sort passes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

_DIGITS = 10
_DIGIT_BITS = 6


@dataclass(frozen=True)
class DampingTransform:
    """Reduces a vector's component along each of the ``axes`` by the corresponding ``damping`` fraction."""

    axes: np.ndarray
    damping: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray) -> DampingTransform:
        """Fit a transform that scales dominant directions to the isotropic level. An empty sample gives no damping."""
        _, singular_values, axes = np.linalg.svd(
            _l2_normalize(sample), full_matrices=False
        )
        relative_scale = singular_values * math.sqrt(
            sample.shape[1] / max(len(sample), 1)
        )
        return cls(axes[relative_scale > 1], 1 - 1 / relative_scale[relative_scale > 1])

    def codes(self, matrix: np.ndarray, passes: range) -> np.ndarray:
        """Return one LSH code per vector and pass."""
        damped = (matrix - (matrix @ self.axes.T * self.damping) @ self.axes).astype(
            np.float32
        )
        codes = np.empty((len(matrix), len(passes)), np.int64)
        for column, seed in enumerate(passes):
            shape = (matrix.shape[1], _DIGITS << (_DIGIT_BITS - 1))
            directions = np.random.default_rng([seed, *shape]).standard_normal(
                shape, np.float32
            )
            projections = (
                damped @ (directions / np.linalg.norm(directions, axis=0))
            ).reshape(len(matrix), _DIGITS, -1)
            nearest = np.abs(projections).argmax(axis=2, keepdims=True)
            digits = 2 * nearest + (
                np.take_along_axis(projections, nearest, axis=2) > 0
            )
            codes[:, column] = digits[:, :, 0] @ (1 << _DIGIT_BITS * np.arange(_DIGITS))
        return codes


def generate_probes(sample: np.ndarray, threshold: float) -> np.ndarray:
    """Generate a probe at cosine similarity ``threshold`` to each vector.

    Each probe is rotated towards the vector's nearest neighbour below the threshold. This moves it into the dense
    region, where it is harder to retrieve than in a random direction. Vectors without such a neighbour get a random one.
    """
    unit_vectors = _l2_normalize(sample)
    similarities = unit_vectors @ unit_vectors.T
    similarities[similarities >= threshold] = -2
    targets = unit_vectors[similarities.argmax(axis=1)] + 1e-6 * np.random.default_rng(
        0
    ).standard_normal(unit_vectors.shape)
    orthogonal = _l2_normalize(
        targets - unit_vectors * np.sum(targets * unit_vectors, axis=1, keepdims=True)
    )
    return threshold * unit_vectors + math.sqrt(1 - threshold**2) * orthogonal


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(
        np.linalg.norm(matrix, axis=1, keepdims=True), np.finfo(float).tiny
    )
