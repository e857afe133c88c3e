"""The Adam optimizer (Kingma and Ba, 2015), for small models trained on a bounded sample."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


class Adam:
    """Updates ``weights`` in place, with a learning rate that decays linearly from ``rate`` to zero over ``steps``."""

    def __init__(self, weights: Sequence[np.ndarray], rate: float, steps: int):
        self.weights = weights
        self.rate = rate
        self.steps = steps
        self.taken = 0
        self.means = [np.zeros_like(param) for param in weights]
        self.squares = [np.zeros_like(param) for param in weights]

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        rate = self.rate * (1 - self.taken / self.steps)
        self.taken += 1
        for param, first_moment, second_moment, gradient in zip(
            self.weights, self.means, self.squares, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            param -= (
                rate
                * first_moment
                / (1 - 0.9**self.taken)
                / (np.sqrt(second_moment / (1 - 0.99**self.taken)) + 1e-8)
            )
