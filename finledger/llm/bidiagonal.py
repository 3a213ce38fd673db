"""Singular values and right singular vectors of a small matrix, by qd transforms.

The matrix becomes bidiagonal by Householder reflections. The dqds algorithm finds
the squares of its singular values to high relative accuracy, also of tiny ones, as
it neither squares the matrix nor subtracts. Each vector comes from a twisted
factorisation: one from the top and one from the bottom meet where the residual is
least. Values that agree to ten digits have no vectors of their own, only a common
space; inverse iteration finds that.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
#: Relative differences of squares of singular values: below the first, their vectors are made orthogonal to each
#: other; below the second, they share a space.
CLOSE, SAME = 1e-5, 1e-10


def bidiagonalize(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(diagonal, upper diagonal, V) of a square matrix: U^T matrix V is bidiagonal."""
    a = np.array(matrix, float)
    size = len(a)
    right = np.eye(size)

    def reflector(x: np.ndarray) -> np.ndarray:
        v = x.copy()
        v[0] += np.copysign(np.linalg.norm(x), x[0])
        length = np.linalg.norm(v)
        return v / length if length else v

    for k in range(size):
        v = reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k + 2 < size:
            v = reflector(a[k, k + 1 :])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ v, v)
            right[:, k + 1 :] -= 2 * np.outer(right[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def _transform(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]]:
    """One dqds step: (q, e) of the shifted array and the d that a next shift is judged by."""
    new_q, new_e, ds = [], [], []
    d = q[0] - shift
    for i, off in enumerate(e):
        ds.append(d)
        new_q.append(d + off)
        ratio = q[i + 1] / new_q[i] if new_q[i] else 0.0
        new_e.append(off * ratio)
        d = d * ratio - shift
    return [*new_q, d], new_e, [*ds, d]


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """The squares of the singular values of an unreduced bidiagonal matrix, falling."""
    q, e = [float(x) ** 2 for x in diagonal], [float(x) ** 2 for x in upper]
    found, passed = [], 0.0  # passed: the sum of all shifts so far
    while q:
        if len(q) == 1 or e[-1] <= EPS * EPS * (passed + q[-1]) or e[-1] < 1e-300:
            found.append(passed + q.pop())
            e = e[:-1]
            continue
        # The end of the array tells the least value well once it is nearly split off.
        ends = q[-2] + e[-2] if len(q) > 2 else q[-2]
        mean, product = (ends + e[-1] + q[-1]) / 2, ends * q[-1]
        guess = product / (mean + max(mean * mean - product, 0.0) ** 0.5) if mean else 0.0
        _, _, ds = _transform(q, e, 0.0)
        # Newton's step from below never passes the least value.
        safe = 1 / sum(1 / d for d in ds) if min(ds) > 0 else 0.0
        for shift in (guess * (1 - 1e-9) - e[-1], safe * (1 - 1e-12), 0.0):
            if shift < safe * (1 - 1e-12):
                continue
            new_q, new_e, ds = _transform(q, e, shift)
            if min(ds) >= 0:
                break
        else:
            new_q, new_e, _ = _transform(q, e, 0.0)
            shift = 0.0
        q, e, passed = new_q, new_e, passed + shift
    return np.sort(np.array(found))[::-1]


def twisted_vectors(diagonal: np.ndarray, upper: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """Unit right singular vectors, as columns, of an unreduced bidiagonal matrix for positive ``squares``."""
    size, count = len(diagonal), len(squares)
    if size == 1:
        return np.ones((1, count))
    q, e = diagonal**2, upper**2
    tiny = EPS * EPS * q.max()

    def apart(x: np.ndarray) -> np.ndarray:
        return np.where(np.abs(x) < tiny, tiny, x)

    # B^T B - s from the top: unit lower factors and s_k; from the bottom: unit upper factors and p_k.
    down, up = np.empty((size - 1, count)), np.empty((size - 1, count))
    tops, bottoms = np.empty((size, count)), np.empty((size, count))
    tops[0] = -squares
    for i in range(size - 1):
        pivot = apart(tops[i] + q[i])
        down[i] = diagonal[i] * upper[i] / pivot
        tops[i + 1] = tops[i] * e[i] / pivot - squares
    bottoms[-1] = q[-1] - squares
    for i in range(size - 2, -1, -1):
        pivot = apart(e[i] + bottoms[i + 1])
        up[i] = diagonal[i] * upper[i] / pivot
        bottoms[i] = bottoms[i + 1] * q[i] / pivot - squares
    residual = np.abs(tops + bottoms + squares) + tiny

    vectors = np.zeros((size, count))
    for i, j in _groups(squares, SAME):
        if j - i > 1:
            vectors[:, i:j] = _common_space(diagonal, upper, squares[i:j])
            continue
        twist = int(np.argmin(residual[:, i]))
        vectors[twist, i] = 1
        for k in range(twist - 1, -1, -1):
            vectors[k, i] = -down[k, i] * vectors[k + 1, i]
        for k in range(twist, size - 1):
            vectors[k + 1, i] = -up[k, i] * vectors[k, i]
        vectors[:, i] /= np.linalg.norm(vectors[:, i])
    for i, j in _groups(squares, CLOSE):
        if j - i > 1:
            basis, triangle = np.linalg.qr(vectors[:, i:j])
            vectors[:, i:j] = basis * np.copysign(1, np.diag(triangle))
    return vectors


def _groups(falling: np.ndarray, gap: float) -> list[tuple[int, int]]:
    """Ranges of values that follow each other at less than the relative ``gap``."""
    cuts = np.flatnonzero(falling[:-1] - falling[1:] > gap * falling[:-1]) + 1
    return list(zip([0, *cuts], [*cuts, len(falling)])) if len(falling) else []


def _common_space(diagonal: np.ndarray, upper: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """An orthonormal basis of the space that belongs to equal values, by inverse iteration."""
    matrix = np.diag(diagonal) + np.diag(upper, 1)
    shifted = matrix.T @ matrix - squares.mean() * (1 + SAME / 1000) * np.eye(len(diagonal))
    basis = np.random.default_rng(0).standard_normal((len(diagonal), len(squares)))
    for _ in range(5):
        basis = np.linalg.qr(np.linalg.solve(shifted, basis))[0]
    return basis


def right_singular(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(squares of the singular values, falling; unit right singular vectors as columns) of a square matrix.

    Values that are zero to working precision are left out.
    """
    diagonal, upper, right = bidiagonalize(matrix)
    scale = max(np.abs(diagonal).max(initial=0), np.abs(upper).max(initial=0))
    if not scale:
        return np.zeros(0), np.zeros((len(right), 0))
    # Where an entry of the upper diagonal vanishes to working precision, the matrix falls apart in two.
    cuts = [0, *(np.flatnonzero(np.abs(upper) <= len(right) * EPS * scale) + 1), len(diagonal)]
    values, vectors = [], []
    for a, b in zip(cuts, cuts[1:]):
        squares = squared_singular_values(diagonal[a:b], upper[a : b - 1])
        squares = squares[squares > (len(right) * EPS * scale) ** 2]
        values.append(squares)
        vectors.append(right[:, a:b] @ twisted_vectors(diagonal[a:b], upper[a : b - 1], squares))
    squares, found = np.concatenate(values), np.hstack(vectors)
    order = np.argsort(-squares, kind="stable")
    return squares[order], found[:, order]
