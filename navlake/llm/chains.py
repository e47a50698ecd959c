"""Forward and backward recursions over many chains of different lengths at once.

Chains lie one after the other in the rows of an array.  The recursions go step by
step through all chains that are still running, longest first, so a step costs
a few array operations however many chains there are.  Values are scaled at every
step, which keeps them exact on chains of any length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Chains:
    """Chains whose rows begin at ``first`` (one more entry than there are chains)."""

    first: np.ndarray

    def __post_init__(self) -> None:
        lengths = np.diff(self.first)
        order = np.argsort(-lengths, kind="stable")
        self._begin = self.first[:-1][order]
        running = np.bincount(lengths, minlength=1)[::-1].cumsum()[::-1]
        self._running = running[1:]  # chains longer than 0, 1, 2 ... steps

    def forward(self, fits: np.ndarray, start: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """State probabilities given the rows so far, and the probability of each row given those before it.

        ``fits`` holds how well each state explains each row, ``start`` and ``moves`` the state probabilities.
        """
        seen, scale, now = np.empty_like(fits), np.empty(len(fits)), None
        for step, running in enumerate(self._running):
            rows = self._begin[:running] + step
            now = (start if now is None else now[:running] @ moves) * fits[rows]
            total = now.sum(axis=1)
            now = now / total[:, None]
            seen[rows], scale[rows] = now, total
        return seen, scale

    def backward(self, fits: np.ndarray, moves: np.ndarray, scale: np.ndarray) -> np.ndarray:
        """What the rows that follow say about each row's state; times ``seen`` it gives the posterior."""
        ahead = np.ones_like(fits)
        for step in range(len(self._running) - 2, -1, -1):
            rows = self._begin[: self._running[step + 1]] + step
            ahead[rows] = ((fits[rows + 1] * ahead[rows + 1]) / scale[rows + 1][:, None]) @ moves.T
        return ahead

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sums of row values by chain."""
        sums = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=float)])
        return sums[self.first[1:]] - sums[self.first[:-1]]
