"""Leading eigenvalues and eigenvectors of a symmetric matrix by spectrum slicing.

The inertia of a shifted matrix, read off the signs of its LDLᵀ pivots, tells how
many eigenvalues lie above the shift.  Bisection on that count isolates one
eigenvalue after the other, Rayleigh quotient iteration then converges to it
cubically, and the count proves that the result has the number it was sought under.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the same eigenvalues,
    by Householder reflections.  Its LDLᵀ needs no pivoting to give exact signs."""
    a = np.array(matrix, float)
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        length = np.linalg.norm(v)
        v[0] += np.copysign(length, v[0])
        if not (size := np.linalg.norm(v)):
            continue
        v /= size
        rest = a[k + 1 :, k + 1 :]
        p = rest @ v
        p -= (v @ p) * v
        rest -= 2 * (np.outer(v, p) + np.outer(p, v))
        a[k + 1, k] -= 2 * v[0] * (v @ a[k + 1 :, k])
    return a.diagonal().copy(), a.diagonal(-1).copy()


def count_above(diagonal: np.ndarray, off: np.ndarray, shift: float) -> int:
    """How many eigenvalues exceed ``shift``: the positive pivots of the LDLᵀ of
    the tridiagonal matrix less ``shift`` on its diagonal."""
    least = max(EPS**2 * max(np.abs(diagonal).max(), np.abs(off).max(initial=0)), np.finfo(float).tiny)
    pivot, positive = 1.0, 0
    for d, e in zip(diagonal.tolist(), [0.0, *off.tolist()]):
        pivot = d - shift - e * e / pivot
        if abs(pivot) < least:
            pivot = -least
        positive += pivot > 0
    return positive


def _refined(matrix: np.ndarray, shift: float, found: np.ndarray, seed: int) -> tuple[float, np.ndarray]:
    """An eigenpair near ``shift``, at right angles to the vectors in ``found``."""
    n, scale = len(matrix), np.abs(matrix).max()
    v = np.random.default_rng(seed).standard_normal(n)
    value = shift
    for step in range(40):
        v -= found.T @ (found @ v)
        v /= np.linalg.norm(v)
        # The first steps keep the shift, so that v turns to the nearest eigenvector.
        if step > 2:
            value = v @ matrix @ v
            if np.linalg.norm(matrix @ v - value * v) <= 4 * EPS * scale * np.sqrt(n):
                break
        try:
            v = np.linalg.solve(matrix - value * np.eye(n), v)
        except np.linalg.LinAlgError:
            v = np.linalg.solve(matrix - (value + 4 * EPS * scale) * np.eye(n), v)
    v -= found.T @ (found @ v)
    v /= np.linalg.norm(v)
    return float(v @ matrix @ v), v


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a covariance matrix, falling, and their
    unit eigenvectors as rows.  Fewer if fewer exceed zero by more than rounding.
    Equal eigenvalues get vectors at right angles to each other."""
    n = len(matrix)
    values, vectors = np.zeros(0), np.zeros((0, n))
    diagonal, off = tridiagonal(matrix)
    top = float(np.abs(matrix).sum(axis=1).max())
    floor = 8 * n * EPS * top
    for k in range(1, min(count, count_above(diagonal, off, floor)) + 1):
        low, high = floor, top * (1 + 4 * EPS)  # above(low) >= k > above(high)
        while True:
            middle = (low + high) / 2
            if count_above(diagonal, off, middle) >= k:
                low = middle
            else:
                high = middle
            tied = high - low <= 8 * n * EPS * top
            alone = count_above(diagonal, off, low) - count_above(diagonal, off, high) == 1
            if not (alone or tied):
                continue
            value, vector = _refined(matrix, (low + high) / 2, vectors, k)
            slack = 8 * n * EPS * top
            if low - slack <= value <= high + slack:
                break
            if tied:
                raise ArithmeticError(f"eigenvalue {k} was isolated but not reached")
        values, vectors = np.append(values, value), np.vstack([vectors, vector])
    return values, vectors
