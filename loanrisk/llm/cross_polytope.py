"""Multiprobe cross-polytope LSH for angular distance (Andoni et al., 2015)."""

import math
from dataclasses import dataclass, replace
from typing import Self

import numpy as np

from loanrisk.llm.arrays import mix64

_MIN_WIDTH = 64
_ROUNDS = 3
_PROBED_VERTICES = 4
_BUCKETS_PER_VECTOR = 32
_CALIBRATION_PAIRS = 1000
_VALUES_PER_BATCH = 1 << 17


@dataclass(frozen=True)
class CrossPolytopeHash:
    """LSH family that buckets a vector by its nearest signed axis under each random rotation.

    Attributes:
        tables: Number of independent hash tables.
        rotations: Number of rotations per table. Higher values give more, smaller buckets.
        last_axes: Number of axes used in the last rotation, to fine-tune the bucket count.
        probes: Number of buckets probed per table: the vector's home bucket, followed by those
            most likely to contain its neighbours.
    """

    tables: int
    rotations: int
    last_axes: int
    probes: int = 6
    seed: int = 0

    @classmethod
    def tuned(cls, count: int, dimension: int, cosine: float, recall: float) -> Self:
        """Create a family sized for ``count`` vectors that targets ``recall`` at ``cosine``."""
        padded_dim = _get_padded_dimension(dimension)
        num_buckets = max(count, 1) * _BUCKETS_PER_VECTOR
        rotations = math.ceil(math.log(num_buckets, 2 * padded_dim))
        last_axes = math.ceil(num_buckets / (2 * padded_dim) ** (rotations - 1) / 2)
        family = cls(1, rotations, max(last_axes, _PROBED_VERTICES))
        rng = np.random.default_rng(0)
        bases, _ = np.linalg.qr(rng.normal(size=(_CALIBRATION_PAIRS, padded_dim, 2)))
        rotated = bases @ [cosine, math.sqrt(1 - cosine**2)]
        collisions = (
            family.buckets(bases[:, :, 0], 0) == family.buckets(rotated, 0)[:, :1]
        )
        collision_prob = (collisions.any(axis=1).sum() + 1) / (_CALIBRATION_PAIRS + 2)
        return replace(
            family, tables=math.ceil(math.log(1 - recall, 1 - collision_prob))
        )

    def buckets(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """Return the buckets each vector probes in ``table``, starting with its home bucket."""
        count, dimension = vectors.shape
        padded_dim = _get_padded_dimension(dimension)
        rng = np.random.default_rng([self.seed, table])
        signs = rng.choice(
            np.float32([-1, 1]), (_ROUNDS, padded_dim, self.rotations, 1)
        )
        batch_size = max(_VALUES_PER_BATCH // (padded_dim * self.rotations), 1)
        batch_keys = [
            self._probe(vectors[start : start + batch_size], signs)
            for start in range(0, count, batch_size)
        ]
        return mix64(np.vstack(batch_keys), table << 32 | dimension).view(np.int64)

    def _probe(self, vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
        count, dimension = vectors.shape
        rotated = np.zeros((signs.shape[1], self.rotations, count), np.float32)
        rotated[:dimension] = vectors.T[:, None]
        for round_signs in signs:
            rotated = hadamard_transform(rotated * round_signs)
        rotated[self.last_axes :, -1] = 0
        keys = np.zeros((count, 1), np.uint64)
        costs = np.zeros((count, 1), np.float32)
        for vertices, gaps in zip(*_find_nearest_vertices(np.moveaxis(rotated, 0, -1))):
            keys = mix64(keys[:, :, None] + vertices[:, None], 1).reshape(count, -1)
            costs = (costs[:, :, None] + np.square(gaps)[:, None]).reshape(count, -1)
            top_k = np.argsort(costs, axis=1, kind="stable")[:, : self.probes]
            keys = np.take_along_axis(keys, top_k, 1)
            costs = np.take_along_axis(costs, top_k, 1)
        return keys


def hadamard_transform(values: np.ndarray) -> np.ndarray:
    """Apply the fast Walsh-Hadamard transform along axis 0, whose size must be a power of two."""
    shape, num_blocks = values.shape, len(values) // 2
    while num_blocks:
        pairs = values.reshape(num_blocks, 2, -1)
        values = np.empty_like(pairs)
        np.add(pairs[:, 0], pairs[:, 1], out=values[:, 0])
        np.subtract(pairs[:, 0], pairs[:, 1], out=values[:, 1])
        num_blocks //= 2
    return values.reshape(shape)


def _find_nearest_vertices(rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the nearest vertices (signed axes) and each one's magnitude gap to the closest."""
    # Positive floats keep their order as integer bits, so pack magnitude and vertex in one sort key.
    vertices = 2 * np.arange(rotated.shape[-1], dtype=np.uint64) + (rotated < 0)
    sort_keys = (
        np.abs(rotated).view(np.uint32).astype(np.uint64, order="C") << 32 | vertices
    )
    nearest = np.sort(sort_keys)[..., : -_PROBED_VERTICES - 1 : -1]
    magnitudes = (nearest >> 32).astype(np.uint32).view(np.float32)
    return nearest & 0xFFFFFFFF, magnitudes[..., :1] - magnitudes


def _get_padded_dimension(dimension: int) -> int:
    return max(1 << (dimension - 1).bit_length(), _MIN_WIDTH)
