"""Adam optimiser for training the small models (Kingma and Ba, "Adam", 2015)."""

from __future__ import annotations

import numpy as np


class Adam:
    """Computes updates from gradients using per-parameter adaptive learning rates."""

    def __init__(self, rate: float) -> None:
        self._rate = rate
        self._steps = 0
        self._mean = 0.0
        self._square = 0.0

    def step(self, gradient: np.ndarray) -> np.ndarray:
        """Update the moment estimates and return the delta to add to the parameters."""
        self._steps += 1
        self._mean = 0.9 * self._mean + 0.1 * gradient
        self._square = 0.99 * self._square + 0.01 * gradient**2
        rms = np.sqrt(self._square / (1 - 0.99**self._steps))
        return -self._rate * self._mean / (1 - 0.9**self._steps) / (rms + 1e-8)
