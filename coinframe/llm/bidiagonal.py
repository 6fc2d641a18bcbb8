"""Singular values and right singular vectors of a small square matrix, to high relative accuracy.

The matrix is brought to bidiagonal form by Householder reflections. Its squared
singular values come from the quotient-difference algorithm with shifts, which only
adds, multiplies and divides positive numbers, so small values keep their digits.
Each vector then follows from a factorisation that is twisted where it is nearest
to singular.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(np.float64).eps
APART = 1e-10  # vectors whose inner product is larger are turned until they are orthogonal


def reflector(x: np.ndarray) -> tuple[np.ndarray, float]:
    """Unit vector ``u`` and ``a`` such that ``x - 2 u (u.x)`` is ``(a, 0, 0, ...)``."""
    u, length = x.copy(), float(np.linalg.norm(x))
    a = -length if x[0] > 0 else length
    u[0] -= a
    norm = np.linalg.norm(u)
    return (u / norm if norm else u), a


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, diagonal above it, and ``right``: ``matrix = left @ B @ right.T`` with orthogonal factors."""
    b, d = matrix.astype(np.float64).copy(), len(matrix)
    right = np.eye(d)
    diagonal, above = np.zeros(d), np.zeros(max(d - 1, 0))
    for k in range(d):
        u, diagonal[k] = reflector(b[k:, k])
        b[k:, k:] -= 2 * np.outer(u, u @ b[k:, k:])
        if k < d - 1:
            u, above[k] = reflector(b[k, k + 1:])
            b[k:, k + 1:] -= 2 * np.outer(b[k:, k + 1:] @ u, u)
            right[:, k + 1:] -= 2 * np.outer(right[:, k + 1:] @ u, u)
    return diagonal, above, right


def shifted(q: np.ndarray, e: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """One quotient-difference step: the same matrix less ``shift``, and the pivots on the way; None if the shift is too large."""
    new_q, new_e, pivots = np.empty_like(q), np.empty_like(e), np.empty_like(q)
    pivot = q[0] - shift
    for i in range(len(e)):
        pivots[i] = pivot
        new_q[i] = pivot + e[i]
        if pivot < 0 or new_q[i] <= 0:
            return None
        ratio = q[i + 1] / new_q[i]
        new_e[i] = e[i] * ratio
        pivot = pivot * ratio - shift
    new_q[-1] = pivots[-1] = pivot
    return None if pivot < 0 else (new_q, new_e, pivots)


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """All squared singular values of a bidiagonal matrix, in descending order.

    A step without a shift yields the trace of the inverse, and so a lower bound of
    the smallest value, which is the next shift. When the last value has separated
    from the others, it is final.
    """
    q, e = diagonal ** 2, above ** 2
    found, moved, least = [], 0.0, EPS ** 2 * (q.sum() + e.sum())
    while len(q):
        if len(q) == 1 or e[-1] <= EPS ** 2 * (moved + q[-1]) + least * EPS:
            found.append(moved + q[-1])
            q, e = q[:-1], e[:-1]
            continue
        step = shifted(q, e, 0.0)
        if step is None:  # an exact zero on the diagonal
            q = np.maximum(q, least)
            continue
        q, e, pivots = step
        shift = 0.0 if pivots.min() <= 0 else (1 - 8 * len(q) * EPS) / float(np.sum(1 / pivots))
        if shift > EPS * (moved + q[-1]) and (step := shifted(q, e, shift)) is not None:
            q, e, moved = step[0], step[1], moved + shift
    return np.sort(np.array(found))[::-1]


def twisted_vector(diagonal: np.ndarray, above: np.ndarray, value: float) -> np.ndarray:
    """Unit right singular vector of a bidiagonal matrix for one of its squared singular values."""
    n, tiny = len(diagonal), EPS ** 2 * float(np.sum(diagonal ** 2) + np.sum(above ** 2)) + np.finfo(np.float64).tiny
    d = np.maximum(diagonal ** 2, tiny)
    low = above * diagonal[:-1] / d[:-1]
    for _ in range(2):
        top, down = np.empty(n), np.empty(max(n - 1, 0))
        bottom, up = np.empty(n), np.empty(max(n - 1, 0))
        top[0] = -value
        for i in range(n - 1):
            pivot = top[i] + d[i]
            down[i] = d[i] * low[i] / (pivot if abs(pivot) > tiny else tiny)
            top[i + 1] = down[i] * low[i] * top[i] - value
        bottom[-1] = d[-1] - value
        for i in range(n - 2, -1, -1):
            pivot = d[i] * low[i] ** 2 + bottom[i + 1]
            ratio = d[i] / (pivot if abs(pivot) > tiny else tiny)
            up[i] = low[i] * ratio
            bottom[i] = bottom[i + 1] * ratio - value
        gap = top + bottom + value
        twist = int(np.argmin(np.abs(gap)))
        z = np.zeros(n)
        z[twist] = 1.0
        for i in range(twist - 1, -1, -1):
            z[i] = -down[i] * z[i + 1]
        for i in range(twist, n - 1):
            z[i + 1] = -up[i] * z[i]
        value = max(value + gap[twist] / float(z @ z), 0.0)
    return z / np.linalg.norm(z)


def turned_apart(matrix: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Orthogonal vectors for singular values too close to tell apart: pairs are turned until their images are orthogonal too."""
    vectors, _ = np.linalg.qr(vectors)
    images = matrix @ vectors
    for _ in range(30):
        largest = 0.0
        for i in range(len(matrix) - 1):
            for j in range(i + 1, len(matrix)):
                a, b, c = images[:, i] @ images[:, i], images[:, j] @ images[:, j], images[:, i] @ images[:, j]
                if abs(c) <= 4 * EPS * np.sqrt(a * b) or not c:
                    continue
                largest = max(largest, abs(c) / np.sqrt(a * b))
                slope = (b - a) / (2 * c)
                t = (1.0 if slope >= 0 else -1.0) / (abs(slope) + np.hypot(1, slope))
                cos = 1 / np.hypot(1, t)
                turn = np.array([[cos, cos * t], [-cos * t, cos]])
                images[:, [i, j]], vectors[:, [i, j]] = images[:, [i, j]] @ turn, vectors[:, [i, j]] @ turn
        if largest < 64 * EPS:
            break
    return vectors[:, np.argsort(-np.sum(images ** 2, axis=0), kind="stable")]


def right_singular(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared singular values of a square matrix, largest first, and its right singular vectors as columns.

    A vector's largest entry (the first such one) is positive.
    """
    scale = float(np.abs(matrix).max(initial=0.0))
    if not scale:
        return np.zeros(len(matrix)), np.eye(len(matrix))
    diagonal, above, right = bidiagonalise(matrix / scale)
    values = squared_singular_values(diagonal, above)
    vectors = right @ np.stack([twisted_vector(diagonal, above, v) for v in values], axis=1)
    if np.abs(vectors.T @ vectors - np.eye(len(matrix))).max() > APART:
        vectors = turned_apart(matrix / scale, vectors)
    sign = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(matrix))])
    return values * scale ** 2, vectors * sign
