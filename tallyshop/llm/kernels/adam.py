"""The Adam optimiser (Kingma and Ba, 2015)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

MEAN_DECAY = 0.9
SQUARE_DECAY = 0.99
EPSILON = 1e-8


class Adam:
    """Updates parameters in place using moving averages of the gradients and their squares."""

    def __init__(self, parameters: Sequence[np.ndarray]):
        self._tracked = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        """Apply one update, given a gradient for each parameter array."""
        self._steps += 1
        for (param, first_moment, second_moment), grad in zip(
            self._tracked, gradients, strict=True
        ):
            first_moment += (1 - MEAN_DECAY) * (grad - first_moment)
            second_moment += (1 - SQUARE_DECAY) * (grad**2 - second_moment)
            denominator = (
                np.sqrt(second_moment / (1 - SQUARE_DECAY**self._steps)) + EPSILON
            )
            param -= (
                learning_rate
                * first_moment
                / (1 - MEAN_DECAY**self._steps)
                / denominator
            )
