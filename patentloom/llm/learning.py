"""Shared utilities for the small NumPy models."""

from collections.abc import Sequence

import numpy as np


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class Adam:
    """Adam optimizer (Kingma and Ba, 2015) that updates parameter arrays in place."""

    def __init__(
        self, parameters: Sequence[np.ndarray], learning_rate: float, steps: int
    ):
        self._parameters = parameters
        self._means = [np.zeros_like(parameter) for parameter in parameters]
        self._squares = [np.zeros_like(parameter) for parameter in parameters]
        self._rate = learning_rate
        self._steps = steps
        self._taken = 0

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        """Apply one update. The learning rate decays linearly to near zero over ``steps``."""
        learning_rate = self._rate * (1 - self._taken / self._steps)
        self._taken += 1
        learning_rate *= (1 - 0.99**self._taken) ** 0.5 / (1 - 0.9**self._taken)
        for parameter, gradient, first_moment, second_moment in zip(
            self._parameters, gradients, self._means, self._squares, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            parameter -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
