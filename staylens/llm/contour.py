"""Eigenpairs of a symmetric matrix inside an interval, by contour integration.

A quadrature over a circle around the interval sums solves of the matrix shifted by complex points.  Applied to a block of
vectors, the sum keeps the eigenvectors inside and fades those outside; a Rayleigh-Ritz step extracts them, and repeating
both sharpens them to working precision.  The inertia of a shifted matrix tells how many eigenvalues lie below the shift:
it places the intervals and verifies that none is missed.
"""

from __future__ import annotations

import numpy as np

POINTS = 12  # quadrature points on the upper half of the circle
AT_ONCE = 8  # eigenvalues that one circle should hold
ROUNDS = 40
WIDTH = 1e-6  # relative precision of the intervals' bounds


class Inertia:
    """Counts the eigenvalues of a symmetric matrix on either side of shifts.

    The matrix is turned into a tridiagonal one of the same inertia once, so each shift takes one pass over its pivots.
    """

    def __init__(self, matrix: np.ndarray) -> None:
        left, side = np.array(matrix, dtype=float), []
        self._diagonal = []
        while len(left) > 1:
            self._diagonal.append(left[0, 0])
            mirror = left[1:, 0].copy()
            size = np.linalg.norm(mirror)
            side.append(size)
            left = left[1:, 1:]
            mirror[0] += np.copysign(size, mirror[0])
            if length := np.linalg.norm(mirror):
                mirror /= length
                turned = left @ mirror
                turned = 2 * (turned - (mirror @ turned) * mirror)
                left = left - np.outer(mirror, turned) - np.outer(turned, mirror)
        self._diagonal.append(left[0, 0])
        self._side = np.array([0.0, *side]) ** 2
        self._tiny = np.finfo(float).tiny / np.finfo(float).eps * max(1.0, self._side.max())

    def above(self, shifts: np.ndarray | float) -> np.ndarray:
        """How many eigenvalues are at least as large as each shift: the pivots that are not negative."""
        shifts = np.atleast_1d(shifts)
        pivot, found = np.ones(len(shifts)), np.zeros(len(shifts), dtype=int)
        for here, side in zip(self._diagonal, self._side):
            pivot = here - shifts - side / pivot
            pivot[np.abs(pivot) < self._tiny] = self._tiny
            found += pivot > 0
        return found

    def bracket(self, number: int, low: float, high: float) -> tuple[float, float]:
        """Tight bounds of the ``number``-th largest eigenvalue, which lies from ``low`` to ``high``."""
        while high - low > WIDTH * high:
            steps = np.linspace(low, high, 32)
            at = int(np.flatnonzero(self.above(steps[:-1]) >= number).max(initial=0))
            low, high = steps[at], steps[at + 1]
        return low, high


def _extracted(matrix: np.ndarray, block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The best eigenpairs in the span of ``block``, by Rayleigh-Ritz, falling."""
    basis, _ = np.linalg.qr(block)
    values, turns = np.linalg.eigh(basis.T @ matrix @ basis)
    return values[::-1], (basis @ turns)[:, ::-1]


def inside(matrix: np.ndarray, low: float, high: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenpairs with values from ``low`` to ``high``, falling."""
    n, middle, radius = len(matrix), (low + high) / 2, (high - low) / 2
    nodes, weights = np.polynomial.legendre.leggauss(POINTS)
    turns = np.exp(0.5j * np.pi * (1 + nodes))
    block = np.random.default_rng(0).normal(size=(n, min(n, count + count // 2 + 4)))
    size = np.abs(matrix).max()
    for _ in range(ROUNDS):
        kept = np.zeros_like(block)
        for turn, weight in zip(turns, weights):
            solved = np.linalg.solve((middle + radius * turn) * np.eye(n) - matrix, block.astype(complex))
            kept += weight / 2 * radius * (turn * solved).real
        values, vectors = _extracted(matrix, kept)
        found = np.flatnonzero((values >= low) & (values <= high))
        error = np.abs(matrix @ vectors[:, found] - vectors[:, found] * values[found]).max(initial=0)
        if len(found) == count and error <= 1e-14 * max(n, 100) * size:
            return values[found], vectors[:, found]
        block = vectors
    raise ArithmeticError(f"{len(found)} of {count} eigenvalues found between {low} and {high}")


def largest(matrix: np.ndarray, count: int, floor: float = 1e-12) -> tuple[np.ndarray, np.ndarray]:
    """The up to ``count`` largest eigenvalues above ``floor`` of the trace, falling, and their unit eigenvectors as columns.

    The matrix must be positive semidefinite.  The eigenvalues are taken in intervals of a few each; values too close to be
    told apart share one.
    """
    trace = float(np.trace(matrix))
    if not trace > 0:
        return np.empty(0), np.empty((len(matrix), 0))
    inertia, least = Inertia(matrix), floor * trace
    count = min(count, int(inertia.above(least)[0]))
    blocks, done = [], 0
    while done < count:
        _, high = inertia.bracket(done + 1, least, trace * (1 + WIDTH))
        low, _ = inertia.bracket(min(done + AT_ONCE, count), least, high)
        margin = WIDTH * high
        number = int(inertia.above(low - margin)[0] - inertia.above(high + margin)[0])
        blocks.append(inside(matrix, low - margin, high + margin, number)[1])
        done = int(inertia.above(low - margin)[0])
    values, vectors = _extracted(matrix, np.hstack(blocks))
    return values[:count], vectors[:, :count]
