"""Cross-polytope LSH (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, 2015).

A vector is randomly rotated and hashed to the nearest signed axis. Several such hashes form a
bucket key. Similar vectors in different buckets mostly differ by a second-nearest axis, so each
vector also probes the few next-closest buckets (multi-probe LSH).
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

SKETCH_BITS = 64

_ROUNDS = 3
_BUCKETS_PER_VECTOR = 16
_CALIBRATION_PAIRS = 2000
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column in O(d log d) time."""
    width = len(columns)
    result = columns * columns.dtype.type(width**-0.5)
    for stage in range(width.bit_length() - 1):
        halves = result.reshape(1 << stage, 2, -1)
        result = np.stack(
            [halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]], axis=1
        )
    return result.reshape(columns.shape)


def padded_width(dim: int) -> int:
    """Return the power of two that vectors of this dimension are padded to."""
    return max(1 << (dim - 1).bit_length(), SKETCH_BITS)


def max_hamming_distance(threshold: float, miss_rate: float) -> int:
    """Return the sketch Hamming distance exceeded by at most ``miss_rate`` of threshold pairs."""
    flip_prob = math.acos(threshold) / math.pi
    cdf = 0.0
    for bits in range(SKETCH_BITS):
        cdf += (
            math.comb(SKETCH_BITS, bits)
            * flip_prob**bits
            * (1 - flip_prob) ** (SKETCH_BITS - bits)
        )
        if cdf >= 1 - miss_rate:
            return bits
    return SKETCH_BITS


@dataclass(frozen=True)
class CrossPolytopeHash:
    """LSH with ``tables`` independent tables, each using ``hashes`` axes and ``probes`` probes."""

    width: int
    hashes: int
    tables: int
    probes: int
    seed: int

    @classmethod
    def tuned(
        cls,
        width: int,
        n_vectors: int,
        threshold: float,
        recall: float,
        probes: int,
        seed: int,
    ) -> CrossPolytopeHash:
        """Choose enough hashes to limit false positives and tables for ``recall`` at the threshold.

        Rotations are random, so the collision probability depends only on the angle. It is
        estimated from random pairs, so no input data is needed.
        """
        hashes = math.ceil(math.log(n_vectors * _BUCKETS_PER_VECTOR, 2 * width))
        single_table = cls(width, hashes, 1, probes, seed)
        anchors, orthogonal = np.random.default_rng(seed).standard_normal(
            (2, _CALIBRATION_PAIRS, width)
        )
        anchors /= np.linalg.norm(anchors, axis=1, keepdims=True)
        orthogonal -= anchors * np.sum(anchors * orthogonal, axis=1, keepdims=True)
        orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
        neighbors = threshold * anchors + math.sqrt(1 - threshold**2) * orthogonal
        keys_a = single_table.buckets(anchors)[:, 0]
        keys_b = single_table.buckets(neighbors)[:, 0]
        n_collisions = np.count_nonzero(
            ((keys_a == keys_b[:, :1]) | (keys_b == keys_a[:, :1])).any(axis=1)
        )
        collision_prob = (n_collisions + 1) / (_CALIBRATION_PAIRS + 2)
        return replace(
            single_table, tables=math.ceil(math.log(1 - recall, 1 - collision_prob))
        )

    def rotate(self, vectors: np.ndarray, *rotation_id: int) -> np.ndarray:
        """Rotate each row using rounds of random sign flips and Hadamard transforms."""
        columns = np.zeros((self.width, len(vectors)), np.float32)
        columns[: vectors.shape[1]] = vectors.T
        rng = np.random.default_rng([self.seed, *rotation_id])
        for signs in rng.choice(np.float32([-1, 1]), (_ROUNDS, self.width, 1)):
            columns = hadamard_transform(columns * signs)
        return np.ascontiguousarray(columns.T)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return bucket keys indexed by vector, table and probe. Probe 0 is the primary bucket."""
        return np.stack(
            [self._probe(vectors, table) for table in range(self.tables)], axis=1
        )

    def _probe(self, vectors: np.ndarray, table: int) -> np.ndarray:
        n_vectors, dim = vectors.shape
        keys = np.full((n_vectors, 1), dim * self.tables + table, np.uint64)
        costs = np.zeros((n_vectors, 1), np.float32)
        for hash_index in range(self.hashes):
            rotated = self.rotate(vectors, 1 + table, hash_index)
            axes = np.argsort(-np.abs(rotated), axis=1)[:, : self.probes]
            values = np.take_along_axis(rotated, axes, axis=1)
            vertices = (2 * axes + (values < 0)).astype(np.uint64)
            gaps = (np.abs(values[:, :1]) - np.abs(values)) ** 2
            keys = (keys[:, :, None] * _HASH_MULTIPLIER + vertices[:, None]).reshape(
                n_vectors, -1
            )
            costs = (costs[:, :, None] + gaps[:, None]).reshape(n_vectors, -1)
            best_probes = np.argsort(costs, axis=1, kind="stable")[:, : self.probes]
            keys, costs = (
                np.take_along_axis(arr, best_probes, axis=1) for arr in (keys, costs)
            )
        return keys.view(np.int64)

    def sketches(self, vectors: np.ndarray) -> np.ndarray:
        """Return a 64-bit sign sketch per rotated vector. Hamming distance estimates the angle."""
        signs = self.rotate(vectors, 0)[:, :SKETCH_BITS] < 0
        return np.packbits(signs, axis=1).view(np.int64)[:, 0]
