"""The leading eigenvalues of a symmetric matrix by spectrum slicing.

The factors L D Lᵀ of a shifted matrix have as many negative pivots as the matrix has eigenvalues
below the shift (Sylvester's law of inertia). Such counts isolate an eigenvalue by its number,
Rayleigh quotient iteration then converges cubically, and two more counts make sure that it found
the eigenvalue with that number.
"""

from __future__ import annotations

import numpy as np

_GROWTH = (1 + 17**0.5) / 8
_EPS = np.finfo(np.float64).eps


def count_below(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues lie below ``shift``: the negative pivots of the shifted matrix, with
    pivot blocks of one or two rows chosen so that the factors don't grow."""
    a, below = matrix - shift * np.eye(len(matrix)), 0
    while len(a):
        column = np.abs(a[1:, 0])
        largest = column.max(initial=0.0)
        rows = 1
        if abs(a[0, 0]) < _GROWTH * largest:
            r = int(column.argmax()) + 1
            beside = np.abs(np.delete(a[r], r)).max()
            if abs(a[0, 0]) * beside < _GROWTH * largest**2:
                to = 0 if abs(a[r, r]) >= _GROWTH * beside else 1
                rows = 1 + to
                a[[to, r]] = a[[r, to]]
                a[:, [to, r]] = a[:, [r, to]]
        if rows == 2:  # such a block always has one negative and one positive eigenvalue
            below += 1
            a = a[2:, 2:] - a[2:, :2] @ np.linalg.solve(a[:2, :2], a[:2, 2:])
        else:
            below += a[0, 0] < 0
            a = a[1:, 1:] - (np.outer(a[1:, 0], a[0, 1:] / a[0, 0]) if a[0, 0] else 0.0)
    return int(below)


def _iterate(matrix: np.ndarray, near: float, found: np.ndarray, scale: float) -> tuple[float, np.ndarray]:
    """An eigenpair close to ``near`` and at right angles to the vectors already found."""
    def turned(v: np.ndarray) -> np.ndarray:
        for _ in range(2):
            v = v - found @ (found.T @ v)
            v = v / np.linalg.norm(v)
        return v

    vector, value = turned(np.random.default_rng(len(found.T)).standard_normal(len(matrix))), near
    best = (np.inf, value, vector)
    for step in range(30):
        shifted = matrix - value * np.eye(len(matrix))
        try:
            solved = np.linalg.solve(shifted, vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            solved = np.linalg.solve(shifted - 4 * _EPS * scale * np.eye(len(matrix)), vector)
        vector = turned(solved / np.abs(solved).max())
        # The first steps keep the shift, so that the nearest eigenvalue gains the upper hand.
        if step >= 2:
            value = float(vector @ matrix @ vector)
            error = float(np.linalg.norm(matrix @ vector - value * vector))
            if error >= best[0] / 2:
                break
            best = (error, value, vector)
    return best[1], best[2]


def leading_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The up to ``most`` largest eigenvalues in falling order, and their unit vectors as columns.

    Only eigenvalues above the rounding noise of the largest are returned. Equal eigenvalues come
    with vectors at right angles to each other.
    """
    n = len(matrix)
    scale = float(np.abs(matrix).sum(axis=1).max(initial=0.0))
    noise = 4 * n * _EPS * scale
    counts: dict[float, int] = {}

    def above(shift: float) -> int:
        if shift not in counts:
            counts[shift] = n - count_below(matrix, shift)
        return counts[shift]

    values, vectors = np.zeros(0), np.zeros((n, 0))
    for number in range(min(most, above(noise) if scale else 0)):
        # The wanted eigenvalue has ``number`` others above it.
        low = max((s for s, c in counts.items() if c > number), default=noise)
        high = min((s for s, c in counts.items() if c <= number), default=2 * scale)
        while True:
            middle = (low + high) / 2
            narrow = high - low <= noise
            if narrow or (above(low) == number + 1 and above(high) == number):
                value, vector = _iterate(matrix, middle, vectors, scale)
                if narrow or (low <= value <= high and above(value - noise) > number >= above(value + noise)):
                    break
            low, high = (middle, high) if above(middle) > number else (low, middle)
        values, vectors = np.append(values, value), np.column_stack((vectors, vector))
    return values, vectors
