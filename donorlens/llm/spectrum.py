"""Eigenvalues and eigenvectors of a scatter matrix that grows by one vector at a time.

The matrix is never formed.  Adding ``v v'`` to a matrix with known eigenvalues ``d``
leaves new ones that solve the secular equation ``1 + sum(z**2 / (d - t)) = 0``, where
``z`` is ``v`` in the old eigenvectors.  Entries of ``z`` that are zero, and all but one of
each run of equal eigenvalues, drop out first (deflation): their eigenpairs stay.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps


def secular_roots(d: np.ndarray, z: np.ndarray) -> np.ndarray:
    """``d[i] - root[j]`` for the roots of the secular equation, one column per root.

    ``d`` ascends without ties and no ``z`` is zero, so root ``j`` lies between
    ``d[j]`` and the next.  Each is found as its distance from the nearer of the two, as
    the difference of nearly equal numbers would lose digits.
    """
    k, w = len(d), z * z
    gap = np.append(np.diff(d), w.sum())
    middle = 1 + (w[:, None] / (d[:, None] - (d + gap / 2))).sum(axis=0)
    left = middle >= 0
    left[-1] = True
    origin = np.where(left, np.arange(k), np.minimum(np.arange(k) + 1, k - 1))
    poles = d[:, None] - d[origin]
    low, high = np.where(left, 0.0, -gap / 2), np.where(left, gap / 2, 0.0)
    high[-1] = gap[-1]
    step = (low + high) / 2
    below = np.arange(k)[:, None] <= np.arange(k)
    here, after = np.diagonal(poles), np.append(np.diagonal(poles, -1), np.inf)
    for _ in range(60):
        apart = poles - step
        terms = w[:, None] / apart
        slopes = terms / apart
        value = 1 + terms.sum(axis=0)
        low, high = np.where(value < 0, step, low), np.where(value < 0, high, step)
        # Fit a curve with the two neighbouring poles through value and slopes.
        down = np.where(below, slopes, 0.0).sum(axis=0)
        up = slopes.sum(axis=0) - down
        p, q = here - step, np.where(np.isinf(after), 1.0, after - step)
        up[-1] = 0.0
        c = value - p * down - q * up
        a, b = (p + q) * value - p * q * (down + up), p * q * value
        with np.errstate(all="ignore"):
            root = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
            move = np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root))
            move[-1] = p[-1] + p[-1] ** 2 * down[-1] / (value[-1] - p[-1] * down[-1])
        new = step + move
        # A value lost in the rounding of its terms can't be improved.
        found = np.abs(value) <= 4 * EPS * (1 + np.abs(terms).sum(axis=0))
        new = np.where((new > low) & (new < high), new, (low + high) / 2)
        step = np.where(found, step, new)
        if found.all():
            break
    return poles - step


class Spectrum:
    """Count, mean and eigenpairs of the scatter around the mean of the vectors added so far."""

    def __init__(self, size: int) -> None:
        self.count = 0
        self.mean = np.zeros(size)
        self.values = np.empty(0)
        self.basis = np.empty((size, 0))

    def add(self, rows: np.ndarray) -> None:
        """Add many vectors, one per row.

        Turning the centred rows so that they form a triangle keeps their scatter and leaves
        at most one row per dimension; each of these is a rank-one term.
        """
        if len(rows):
            mean = rows.mean(axis=0)
            self._join(len(rows), mean, np.linalg.qr(rows - mean, mode="r"))

    def merge(self, other: Spectrum) -> None:
        """Add all vectors of another spectrum: one term per eigenpair, one for the means."""
        self._join(other.count, other.mean, np.sqrt(other.values)[:, None] * other.basis.T)

    def _join(self, count: int, mean: np.ndarray, terms: np.ndarray) -> None:
        apart, total = mean - self.mean, self.count + count
        for term in terms:
            self._grow(term)
        self._grow(apart * np.sqrt(self.count * count / total))
        self.mean = self.mean + apart * (count / total)
        self.count = total

    def _grow(self, v: np.ndarray) -> None:
        length = np.sqrt(v @ v)
        if length == 0:
            return
        z = self.basis.T @ v
        rest = v - self.basis @ z
        again = self.basis.T @ rest
        z, rest = z + again, rest - self.basis @ again
        outside = np.sqrt(rest @ rest)
        values, basis = self.values, self.basis
        if outside > 1e-12 * length and basis.shape[1] < len(v):
            # A direction not met so far joins with eigenvalue zero.
            values, z = np.append(values, 0.0), np.append(z, outside)
            basis = np.column_stack([basis, rest / outside])
        order = np.argsort(values, kind="stable")
        values, z, basis = values[order], z[order], basis[:, order]

        small = 8 * EPS * (values[-1] + length * length)
        for i in np.flatnonzero(np.diff(values) <= small):
            # Turn two equal eigenvectors so that only the second meets the new vector.
            r = np.hypot(z[i], z[i + 1])
            if r > 0:
                c, s = z[i + 1] / r, z[i] / r
                basis[:, [i, i + 1]] = basis[:, [i, i + 1]] @ np.array([[c, s], [-s, c]])
                z[i], z[i + 1] = 0.0, r
        moved = np.flatnonzero(np.abs(z) * length > small)
        if len(moved):
            d = values[moved]
            apart = secular_roots(d, z[moved])
            # The z for which these roots are exact keeps the new eigenvectors orthogonal.
            ratio = d - d[:, None]
            np.fill_diagonal(ratio, 1.0)
            exact = np.sqrt(np.abs(np.prod(apart / ratio, axis=1))) * np.sign(z[moved])
            turn = exact[:, None] / apart
            turn /= np.sqrt((turn * turn).sum(axis=0))
            basis[:, moved] = basis[:, moved] @ turn
            values[moved] = d - np.diagonal(apart)
        self.values, self.basis = np.maximum(values, 0.0), basis
