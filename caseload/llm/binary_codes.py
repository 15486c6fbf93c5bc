"""Binary codes for vectors using iterative quantisation (ITQ; Gong and Lazebnik, 2011)."""

from dataclasses import dataclass
from math import asin, ceil, log, pi, sqrt

import numpy as np

_ROTATION_BITS = 64
_ITERATIONS = 20
# Centring widens the angle between neighbours. With this cap, the angle at most doubles.
_MAX_CENTRE_NORM = 0.5


@dataclass(frozen=True)
class Quantiser:
    """Encodes unit vectors as binary codes that are split into one key per hash table."""

    centre: np.ndarray
    projection: np.ndarray
    key_bits: int

    @classmethod
    def fit(
        cls, sample: np.ndarray, key_bits: int, cosine: float, recall: float
    ) -> "Quantiser":
        """Fit enough bits for vectors at this cosine to share a key with probability ``recall``."""
        centre = sample.mean(axis=0)
        centre /= max(1, np.linalg.norm(centre) / _MAX_CENTRE_NORM)
        half_chord = sqrt((1 - cosine) / 2) / (1 - np.linalg.norm(centre))
        bit_flip_prob = np.clip(2 * asin(min(half_chord, 1)) / pi, 1e-9, 0.5)
        code_bits = key_bits * ceil(
            log(1 - recall) / log(1 - (1 - bit_flip_prob) ** key_bits)
        )

        rotations = learn_rotations(sample - centre, ceil(code_bits / _ROTATION_BITS))
        return cls(centre, rotations[:, :code_bits], key_bits)

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return each unit vector's key in every hash table."""
        bits = (vectors - self.centre) @ self.projection > 0
        return bits.reshape(len(vectors), -1, self.key_bits) @ (
            1 << np.arange(self.key_bits)
        )


def learn_rotations(
    centred: np.ndarray, count: int, iterations: int = _ITERATIONS
) -> np.ndarray:
    """Learn ``count`` orthogonal ITQ projections and return them stacked horizontally.

    Each moves the vectors towards hypercube vertices, away from the sign boundaries. From its own
    random initialisation, it alternates between assigning binary codes and refitting the rotation.
    """
    centred = centred.astype(np.float32)
    random_init = np.random.default_rng(0).normal(
        size=(centred.shape[1], count * _ROTATION_BITS)
    )
    rotations = _nearest_orthogonal(random_init)
    for _ in range(iterations):
        # Adding the previous rotation constrains the directions that the sample does not span.
        rotations = _nearest_orthogonal(
            centred.T @ np.sign(centred @ rotations) + rotations
        )
    return rotations


def _nearest_orthogonal(stacked: np.ndarray) -> np.ndarray:
    matrices = stacked.reshape(len(stacked), -1, _ROTATION_BITS).swapaxes(0, 1)
    u, _, vt = np.linalg.svd(matrices, full_matrices=False)
    return np.hstack(u @ vt).astype(np.float32)
