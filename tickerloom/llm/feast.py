"""FEAST solver for the leading eigenpairs of a symmetric matrix, using contour integration
(Polizzi, "Density-matrix-based algorithm for solving eigenvalue problems", 2009).

The integral of (zI - A)^-1 around a circle projects onto the eigenvectors whose eigenvalues lie
inside it. Quadrature reduces the integral to a few complex shifted solves, and Rayleigh-Ritz
extracts the eigenpairs from the projected block. By Sylvester's law of inertia, the pivot signs of
A - sI give the number of eigenvalues above s. These counts are used to choose the intervals, size
each block, and verify that every eigenvalue in an interval has been found.
"""

import math
from collections.abc import Iterator

import numpy as np

_EPSILON = np.finfo(float).eps
_NODES = 8
_MAX_ITERATIONS = 30
# Each block is sized for all eigenvalues within this many radii of the contour's centre. The filter
# attenuates the rest by a factor of more than 10,000 per iteration.
_REACH = 2
# Intervals are bisected until the block is at most this size or they are too narrow to split.
_BLOCK_SIZE = 12
_NARROWEST = 1e-8


class Inertia:
    """Counts eigenvalues using the pivot signs of a similar tridiagonal matrix."""

    def __init__(self, matrix: np.ndarray) -> None:
        reduced = matrix.astype(float)
        self._couplings = np.zeros(len(matrix))
        for step in range(1, len(matrix)):
            # A Householder reflection zeroes the column below the subdiagonal.
            reflector = reduced[step:, step - 1].copy()
            submatrix = reduced[step:, step:]
            self._couplings[step] = reflector @ reflector
            if self._couplings[step] > np.finfo(float).tiny:
                reflector[0] += math.copysign(
                    math.sqrt(self._couplings[step]), reflector[0]
                )
                reflector /= np.linalg.norm(reflector)
                product = submatrix @ reflector
                update = 2 * np.outer(
                    reflector, product - (reflector @ product) * reflector
                )
                submatrix -= update + update.T
        self._diagonal = reduced.diagonal().copy()

    def above(self, shifts: np.ndarray) -> np.ndarray:
        """Return the number of eigenvalues greater than each of `shifts`."""
        pivots = np.ones(len(shifts))
        counts = np.zeros(len(shifts), int)
        for entry, coupling in zip(self._diagonal, self._couplings):
            pivots = entry - shifts - coupling / pivots
            pivots[np.abs(pivots) < _EPSILON**2] = -(_EPSILON**2)
            counts += pivots > 0
        return counts

    def within(self, centre: float, radius: float) -> int:
        """Return the number of eigenvalues within `radius` of `centre`."""
        n_above_low, n_above_high = self.above(
            np.array([centre - radius, centre + radius])
        )
        return int(n_above_low - n_above_high)


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the `count` largest eigenvalues, descending, and their unit eigenvectors as columns.

    If the matrix has fewer than `count` eigenpairs, all are returned. Repeated eigenvalues get an
    arbitrary orthonormal basis of their eigenspace. Each vector's largest-magnitude entry is
    positive, and the result is deterministic.
    """
    scale = np.abs(matrix).sum(axis=1).max(initial=0) or 1.0
    matrix = matrix / scale
    inertia = Inertia(matrix)
    blocks = [np.empty((len(matrix), 0))]
    for centre, radius in find_eigenvalue_intervals(inertia, count):
        blocks.append(find_eigenvectors_in_interval(matrix, inertia, centre, radius))
    # Reorthogonalize: orthogonality across adjacent intervals is limited by their spectral gap.
    values, vectors = _rayleigh_ritz(matrix, np.hstack(blocks))
    values, vectors = values[::-1][:count], vectors[:, ::-1][:, :count]
    signs = [math.copysign(1, vector[np.abs(vector).argmax()]) for vector in vectors.T]
    return values * scale, vectors * signs


def find_eigenvalue_intervals(
    inertia: Inertia, count: int
) -> Iterator[tuple[float, float]]:
    """Yield (centre, radius) intervals that cover the `count` largest eigenvalues in [-1, 1]."""
    stack = [(-1.5, 1.5)]
    while stack and count > 0:
        low, high = stack.pop()
        centre = (low + high) / 2
        radius = (high - low) / 2
        n_inside = inertia.within(centre, radius)
        if not n_inside:
            continue
        if (
            radius < _NARROWEST
            or inertia.within(centre, _REACH * radius) <= _BLOCK_SIZE
        ):
            yield centre, radius
            count -= n_inside
            continue
        # With more bins than eigenvalues, at least one is empty. Splitting there avoids them all.
        edges = np.linspace(centre - radius / 2, centre + radius / 2, n_inside + 2)
        split_points = ((edges[:-1] + edges[1:]) / 2)[
            np.diff(inertia.above(edges)) == 0
        ]
        split_point = split_points[np.abs(split_points - centre).argmin()]
        stack += [(low, split_point), (split_point, high)]


def find_eigenvectors_in_interval(
    matrix: np.ndarray, inertia: Inertia, centre: float, radius: float
) -> np.ndarray:
    """Return all eigenvectors with eigenvalues in the interval. The matrix norm must be <= 1."""
    n_expected = inertia.within(centre, radius)
    tolerance = 8 * math.sqrt(len(matrix)) * _EPSILON
    shape = len(matrix), inertia.within(centre, _REACH * radius)
    vectors = np.random.default_rng(0).standard_normal(shape)
    for _ in range(_MAX_ITERATIONS):
        values, vectors = _rayleigh_ritz(
            matrix, project(matrix, centre, radius, vectors)
        )
        residuals = np.linalg.norm(matrix @ vectors - vectors * values, axis=0)
        is_converged = (np.abs(values - centre) < radius) & (residuals <= tolerance)
        if is_converged.sum() == n_expected:
            return vectors[:, is_converged]
    raise ArithmeticError(
        f"found {is_converged.sum()} of the {n_expected} eigenvalues around {centre}"
    )


def project(
    matrix: np.ndarray, centre: float, radius: float, block: np.ndarray
) -> np.ndarray:
    """Project `block` onto the interval's invariant subspace using Gauss-Legendre quadrature.

    The lower half of the contour is the conjugate of the upper half, so it needs no extra solves.
    """
    identity = np.eye(len(matrix))
    projected = np.zeros(block.shape)
    for node, weight in zip(*np.polynomial.legendre.leggauss(_NODES)):
        offset = radius * np.exp(0.5j * np.pi * (node + 1))
        solution = np.linalg.solve((centre + offset) * identity - matrix, block)
        projected += weight / 2 * (offset * solution).real
    return projected


def _rayleigh_ritz(
    matrix: np.ndarray, block: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    basis, _ = np.linalg.qr(block)
    values, coefficients = np.linalg.eigh(basis.T @ matrix @ basis)
    return values, basis @ coefficients
