"""Leading eigenvalues of a symmetric matrix by spectrum slicing.

The pivots of an LDLᵀ decomposition of ``matrix - shift`` are positive as often as there are
eigenvalues above the shift.  Such counts halve the range of an eigenvalue until it is alone in
it, Rayleigh quotient iteration then converges within a few steps, and two more counts
prove that the value found has the number it should have.
"""

from __future__ import annotations

import numpy as np

#: Smallest part of the largest entry that a single pivot may be, so that entries grow least.
_PIVOT = (1 + 17**0.5) / 8


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues lie above ``shift``."""
    rest, above = matrix - shift * np.eye(len(matrix)), 0
    while len(rest):
        size = np.abs(rest)
        diagonal = size.diagonal().copy()
        np.fill_diagonal(size, 0)
        single = diagonal.argmax()
        pair = np.unravel_index(size.argmax(), size.shape)
        if not max(diagonal[single], size[pair]):
            break
        if diagonal[single] >= _PIVOT * size[pair]:
            at, above = [single], above + int(rest[single, single] > 0)
        else:
            at, above = list(pair), above + 1  # such a pivot of two rows has one eigenvalue of either sign
        keep = np.delete(np.arange(len(rest)), at)
        side = rest[np.ix_(keep, at)]
        rest = rest[np.ix_(keep, keep)] - side @ np.linalg.solve(rest[np.ix_(at, at)], side.T)
    return above


def leading_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` largest eigenvalues that are positive beyond rounding, falling, and their unit eigenvectors as rows."""
    norm = np.abs(matrix).sum(axis=1).max(initial=0)
    least = 4 * len(matrix) * np.finfo(float).eps * norm
    values, vectors = np.zeros(0), np.zeros((0, len(matrix)))
    if not norm:
        return values, vectors
    counts = {least: eigenvalues_above(matrix, least), norm * 1.01: 0}
    for number in range(1, min(most, counts[least]) + 1):
        value, vector = _eigenpair(matrix, number, counts, vectors, least)
        if not eigenvalues_above(matrix, value + least) < number <= eigenvalues_above(matrix, value - least):
            raise ArithmeticError(f"eigenvalue {number} is not where it was found")
        values, vectors = np.append(values, value), np.vstack([vectors, vector])
    return values, vectors


def _eigenpair(matrix: np.ndarray, number: int, counts: dict[float, int], known: np.ndarray, least: float) -> tuple[float, np.ndarray]:
    """The eigenvalue with this number from above; ``counts`` holds the eigenvalues above each shift tried so far."""
    while True:
        low = max(s for s, above in counts.items() if above >= number)
        high = min(s for s, above in counts.items() if above < number)
        middle = (low + high) / 2
        tight = high - low <= least
        if tight or (counts[low], counts[high]) == (number, number - 1):
            value, vector = _refined(matrix, middle, known, least)
            if low - least <= value <= high + least:
                return value, vector
            if tight:
                raise ArithmeticError(f"no eigenvector found for eigenvalue {number}")
        counts[middle] = eigenvalues_above(matrix, middle)


def _refined(matrix: np.ndarray, near: float, known: np.ndarray, least: float) -> tuple[float, np.ndarray]:
    """The eigenpair closest to ``near`` apart from the ``known`` eigenvectors."""

    def solved(shift: float, vector: np.ndarray) -> np.ndarray:
        try:
            out = np.linalg.solve(matrix - shift * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last digit
            out = np.linalg.solve(matrix - (shift + least) * np.eye(len(matrix)), vector)
        for _ in range(2):
            out = out / np.linalg.norm(out)
            out = out - known.T @ (known @ out)
        return out / np.linalg.norm(out)

    vector = np.random.default_rng(len(known)).normal(size=len(matrix))
    for _ in range(3):
        vector = solved(near, vector)
    value, best = vector @ matrix @ vector, np.inf
    for _ in range(50):
        off = np.linalg.norm(matrix @ vector - value * vector)
        if off >= best / 2 and off <= least:
            break
        best = min(best, off)
        vector = solved(value, vector)
        value = vector @ matrix @ vector
    return float(value), vector
