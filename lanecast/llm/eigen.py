"""Compute the leading eigenpairs of a symmetric matrix without a full eigendecomposition.

Householder reflections reduce the matrix to tridiagonal form. Sturm counts give the number of
eigenvalues below any shift, so bisection can isolate just the largest ones. Inverse iteration then
finds the corresponding eigenvectors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_EPSILON = np.finfo(float).eps
_BISECTION_STEPS = 100
_INVERSE_ITERATIONS = 4
# Inverse iteration alone keeps eigenvectors orthogonal only if their eigenvalues differ by this
# fraction of the matrix norm. Closer eigenvalues are treated as a cluster.
_CLUSTER_GAP = 1e-3


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return up to `count` eigenvalues, largest first, and orthonormal eigenvectors as columns.

    Signs are chosen so that each eigenvector's largest-magnitude entry is positive.
    """
    size = len(matrix)
    scale = np.abs(matrix).sum(axis=0).max(initial=0)
    count = min(count, size)
    if scale == 0 or count == 0:
        return np.zeros(count), np.eye(size, count)
    tridiagonal, reflectors = tridiagonalise(matrix / scale)
    values = tridiagonal.largest_eigenvalues(count)
    vectors = tridiagonal.eigenvectors(values)
    for reflector in reversed(reflectors):
        tail = vectors[size - len(reflector) :]
        tail -= 2 * np.outer(reflector, reflector @ tail)
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(count)])
    return values * scale, vectors * signs


def tridiagonalise(matrix: np.ndarray) -> tuple[Tridiagonal, list[np.ndarray]]:
    """Return a similar tridiagonal matrix and the unit Householder vectors of the reduction."""
    work, reflectors = matrix.astype(float), []
    for column in range(len(work) - 2):
        subcolumn = work[column + 1 :, column]
        submatrix = work[column + 1 :, column + 1 :]
        if np.linalg.norm(subcolumn[1:]) <= _EPSILON**2:
            continue
        alpha = -np.copysign(np.linalg.norm(subcolumn), subcolumn[0])
        reflector = np.concatenate([[subcolumn[0] - alpha], subcolumn[1:]])
        reflector /= np.linalg.norm(reflector)
        product = submatrix @ reflector
        update = np.outer(reflector, 2 * (product - (reflector @ product) * reflector))
        submatrix -= update + update.T
        subcolumn[0] = alpha
        reflectors.append(reflector)
    return Tridiagonal(work.diagonal().copy(), work.diagonal(-1).copy()), reflectors


@dataclass(frozen=True)
class Tridiagonal:
    """A symmetric tridiagonal matrix with eigenvalues in [-1, 1] and off-diagonal `beside`."""

    diagonal: np.ndarray
    beside: np.ndarray

    def count_below(self, shifts: np.ndarray) -> np.ndarray:
        """Count the eigenvalues below each shift by counting negative pivots (Sturm count)."""
        counts = np.zeros(len(shifts), int)
        pivots = np.ones(len(shifts))
        for diag, off_diag_sq in zip(self.diagonal, np.append(0.0, self.beside**2)):
            pivots = diag - shifts - off_diag_sq / pivots
            pivots[np.abs(pivots) < _EPSILON**4] = -(_EPSILON**4)
            counts += pivots < 0
        return counts

    def largest_eigenvalues(self, count: int) -> np.ndarray:
        target_indices = len(self.diagonal) - 1 - np.arange(count)
        low = np.full(count, -2.0)
        high = np.full(count, 2.0)
        for _ in range(_BISECTION_STEPS):
            middle = (low + high) / 2
            is_above = self.count_below(middle) > target_indices
            low = np.where(is_above, low, middle)
            high = np.where(is_above, middle, high)
        return (low + high) / 2

    def eigenvectors(self, eigenvalues: np.ndarray) -> np.ndarray:
        """Return one eigenvector column per eigenvalue, reorthogonalised within each cluster.

        `eigenvalues` must be in descending order.
        """
        vectors = np.random.default_rng(0).normal(
            size=(len(eigenvalues), len(self.diagonal))
        )
        cluster_start, shift = 0, np.inf
        for i, (value, vector) in enumerate(zip(eigenvalues, vectors)):
            if shift - value > _CLUSTER_GAP:
                cluster_start = i
            # Equal shifts would amplify the same vector of a repeated eigenvalue every time.
            shift = min(value, shift - 4 * _EPSILON)
            cluster = vectors[cluster_start:i]
            for _ in range(_INVERSE_ITERATIONS):
                vector[:] = self._solve(shift, vector)
                for _ in range(2):
                    vector -= (cluster @ vector) @ cluster
                    vector /= np.linalg.norm(vector)
        return vectors.T

    def _solve(self, shift: float, rhs: np.ndarray) -> np.ndarray:
        """Solve (T - shift * I) x = rhs by Gaussian elimination with partial pivoting.

        Near-zero pivots are clamped to machine epsilon in magnitude.
        """
        size = len(rhs)
        off_diag = np.append(self.beside, 0.0)
        # Each row holds three adjacent matrix entries followed by its right-hand side.
        rows = np.column_stack(
            [np.roll(off_diag, 1), self.diagonal - shift, off_diag, rhs]
        )
        pending = np.array([rows[0, 1], rows[0, 2], 0.0, rhs[0]])
        upper = []
        for row in [*rows[1:], np.zeros(4)]:
            pivot, other = (
                (pending, row) if abs(pending[0]) >= abs(row[0]) else (row, pending)
            )
            pivot[0] = np.copysign(max(abs(pivot[0]), _EPSILON), pivot[0])
            upper.append(pivot)
            _, first, second, row_rhs = other - other[0] / pivot[0] * pivot
            pending = np.array([first, second, 0.0, row_rhs])
        solution = np.zeros(size + 2)
        for i, (diag, first, second, row_rhs) in reversed(list(enumerate(upper))):
            solution[i] = (
                row_rhs - first * solution[i + 1] - second * solution[i + 2]
            ) / diag
        return solution[:size]
