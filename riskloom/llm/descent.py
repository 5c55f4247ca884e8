"""Gradient descent for small models fitted on bounded samples."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


class Adam:
    """In-place Adam (Kingma and Ba, 2015) with linear learning rate decay to 0 over ``n_steps``."""

    def __init__(self, parameters: Sequence[np.ndarray], lr: float, n_steps: int):
        self.parameters = parameters
        self.rate = lr
        self.n_steps = n_steps
        self.taken = 0
        self.means = [np.zeros_like(parameter) for parameter in parameters]
        self.squares = [np.zeros_like(parameter) for parameter in parameters]

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        lr = self.rate * (1 - self.taken / self.n_steps)
        self.taken += 1
        lr *= (1 - 0.99**self.taken) ** 0.5 / (1 - 0.9**self.taken)
        for parameter, gradient, first_moment, second_moment in zip(
            self.parameters, gradients, self.means, self.squares
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            parameter -= lr * first_moment / (np.sqrt(second_moment) + 1e-8)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
