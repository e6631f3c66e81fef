"""Multiprobe cross-polytope LSH for angular distance (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, 2015)."""

import math
from dataclasses import dataclass

import numpy as np

from emberline.llm.words import GOLDEN_RATIO_64

_ROTATION_ROUNDS = 3


def hadamard(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal fast Walsh-Hadamard transform to each column. Column length must be a power of two."""
    size, stride = len(columns), 1
    current = columns / columns.dtype.type(math.sqrt(size))
    scratch = np.empty(columns.shape, columns.dtype)
    current = np.ascontiguousarray(current)
    while stride < size:
        halves = current.reshape(size // (2 * stride), 2, -1)
        result = scratch.reshape(size // (2 * stride), 2, -1)
        np.add(halves[:, 0], halves[:, 1], out=result[:, 0])
        np.subtract(halves[:, 0], halves[:, 1], out=result[:, 1])
        current, scratch, stride = scratch, current, 2 * stride
    return current


@dataclass(frozen=True)
class CrossPolytopeHash:
    """Hash each vector to ``probes`` buckets in each of ``tables`` tables: its primary bucket and the next likeliest.

    A bucket key combines the signed axes nearest to the vector under enough random rotations to provide ``key_bits``
    bits. More bits reduce false positives; more tables and probes improve recall.
    """

    tables: int = 8
    probes: int = 3
    key_bits: int = 28
    seed: int = 42

    def buckets(self, vectors: np.ndarray, scopes: np.ndarray) -> np.ndarray:
        """Return bucket keys indexed by (vector, table, probe), primary first. Different ``scopes`` share no bucket."""
        num_vectors, dim = vectors.shape
        padded_dim = max(1 << (dim - 1).bit_length(), 16)
        padded = np.zeros((padded_dim, num_vectors), np.float32)
        padded[:dim] = vectors.T
        num_rotations = math.ceil(self.key_bits / math.log2(2 * padded_dim))
        shape = (self.tables, num_rotations, _ROTATION_ROUNDS, padded_dim, 1)
        signs = np.random.default_rng(self.seed).choice(
            np.array([-1, 1], np.float32), shape
        )
        keys = (
            scopes.view(np.uint64)[:, None] + np.arange(self.tables, dtype=np.uint64)
        ) * GOLDEN_RATIO_64
        return np.stack(
            [
                self._probe(padded, keys[:, [table]], signs[table])
                for table in range(self.tables)
            ],
            axis=1,
        )

    def _probe(
        self, columns: np.ndarray, keys: np.ndarray, rotations: np.ndarray
    ) -> np.ndarray:
        """Extend bucket keys by beam search over rotations, minimising the summed squared gaps to the nearest axes."""
        costs = np.zeros(keys.shape, np.float32)
        for rounds in rotations:
            rotated = columns
            for signs in rounds:
                rotated = hadamard(rotated * signs)
            vertices, gaps = self._nearest_corners(np.ascontiguousarray(rotated.T))
            keys = ((keys[:, :, None] ^ vertices[:, None]) * GOLDEN_RATIO_64).reshape(
                len(keys), -1
            )
            costs = (costs[:, :, None] + gaps[:, None] ** 2).reshape(len(keys), -1)
            best = np.argsort(costs, axis=1, kind="stable")[:, : self.probes]
            keys = np.take_along_axis(keys, best, axis=1)
            costs = np.take_along_axis(costs, best, axis=1)
        return keys.view(np.int64)

    def _nearest_corners(self, rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        magnitudes = np.abs(rotated)
        rows = np.arange(len(rotated))
        axes = []
        for _ in range(min(self.probes, rotated.shape[1])):
            axes.append(magnitudes.argmax(axis=1))
            magnitudes[rows, axes[-1]] = -1
        axes = np.column_stack(axes)
        values = np.take_along_axis(rotated, axes, axis=1)
        return (2 * axes + (values < 0)).astype(np.uint64), np.abs(
            values[:, :1]
        ) - np.abs(values)
