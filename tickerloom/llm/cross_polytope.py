"""Cross-polytope hashing (Andoni et al., "Practical and Optimal LSH for Angular Distance", 2015).

A vector is rotated by three passes of random sign flips and a fast Hadamard transform, then hashed
to the nearest cross-polytope vertex: the index and sign of its largest-magnitude coordinate. A
bucket id concatenates several such hashes. With multi-probe, the next closest buckets are also used.
"""

import math
from dataclasses import dataclass, replace
from typing import Self

import numpy as np

_PASSES = 3
_CALIBRATION_PAIRS = 4096


def hadamard(vectors: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column of power-of-two length."""
    n_rows, n_cols = vectors.shape
    for level in range(n_rows.bit_length() - 1):
        halves = vectors.reshape(n_rows >> (level + 1), 2, n_cols << level)
        vectors = np.empty_like(halves)
        np.add(halves[:, 0], halves[:, 1], out=vectors[:, 0])
        np.subtract(halves[:, 0], halves[:, 1], out=vectors[:, 1])
    return vectors.reshape(n_rows, n_cols) / math.sqrt(n_rows)


@dataclass(frozen=True)
class CrossPolytopeLSH:
    """Multi-probe LSH with `tables` hash tables of 2 ** `bits` buckets and `probes` per table."""

    dimension: int
    bits: int
    tables: int
    probes: int
    seed: int = 0

    @classmethod
    def tuned(
        cls, dimension: int, bits: int, probes: int, cosine: float, miss_rate: float
    ) -> Self:
        """Create an LSH with enough tables to miss pairs at this `cosine` at most at `miss_rate`.

        Under a random rotation the collision probability depends only on the angle, so it is
        estimated on synthetic pairs and applies to any data.
        """
        single_table = cls(max(dimension, 2), bits, 1, probes)
        shape = (2, _CALIBRATION_PAIRS, single_table.dimension)
        queries, orthogonal = np.random.default_rng(0).standard_normal(shape)
        queries /= np.linalg.norm(queries, axis=1, keepdims=True)
        orthogonal -= (orthogonal * queries).sum(axis=1, keepdims=True) * queries
        orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
        neighbours = cosine * queries + math.sqrt(1 - cosine**2) * orthogonal
        n_collisions = (
            (
                single_table.buckets(queries)
                == single_table.buckets(neighbours)[:, :, :1]
            )
            .any(axis=2)
            .sum()
        )
        table_miss_rate = 1 - (n_collisions + 1) / (_CALIBRATION_PAIRS + 2)
        return replace(
            single_table,
            tables=math.ceil(math.log(miss_rate) / math.log(table_miss_rate)),
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return distinct bucket ids per row and table, primary first. Tables never share an id."""
        padded_dim = max(32, 1 << (self.dimension - 1).bit_length())
        padded = np.zeros((padded_dim, len(vectors)), np.float32)
        padded[: vectors.shape[1]] = vectors.T
        return np.stack(
            [self._probe(padded, table) for table in range(self.tables)], axis=1
        )

    def _probe(self, padded: np.ndarray, table: int) -> np.ndarray:
        """Build bucket ids one hash at a time, keeping the `probes` with the lowest total cost."""
        rng = np.random.default_rng([self.seed, table])
        padded_dim, n_vectors = padded.shape
        codes, costs = np.full((n_vectors, 1), table), np.zeros(
            (n_vectors, 1), np.float32
        )
        for bits_left in range(self.bits, 0, -padded_dim.bit_length()):
            rotated = padded
            for signs in rng.choice(np.float32([-1, 1]), (_PASSES, padded_dim, 1)):
                rotated = hadamard(rotated * signs)
            # The last hash uses fewer coordinates so that it produces only the remaining bits.
            bits = min(bits_left, padded_dim.bit_length())
            vertices, vertex_costs = _find_nearest_vertices(
                rotated[: 1 << (bits - 1)].T, self.probes
            )
            codes = (codes[:, :, None] << bits | vertices[:, None]).reshape(
                n_vectors, -1
            )
            costs = (costs[:, :, None] + vertex_costs[:, None]).reshape(n_vectors, -1)
            best = np.argsort(costs, axis=1, kind="stable")[:, : self.probes]
            codes, costs = (
                np.take_along_axis(values, best, axis=1) for values in (codes, costs)
            )
        return codes


def _find_nearest_vertices(
    rotated: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's `k` nearest vertices and their squared score gaps to the nearest one."""
    scores = np.ascontiguousarray(np.hstack([rotated, -rotated]))
    rows = np.arange(len(scores))
    vertices = []
    top_scores = []
    for _ in range(min(k, scores.shape[1])):
        vertices.append(scores.argmax(axis=1))
        top_scores.append(scores[rows, vertices[-1]])
        scores[rows, vertices[-1]] = -np.inf
    return (
        np.column_stack(vertices),
        (np.column_stack(top_scores) - top_scores[0][:, None]) ** 2,
    )
