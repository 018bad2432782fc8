"""Shared utilities for models trained by gradient descent."""

from collections.abc import Sequence

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates the parameter arrays in place."""

    def __init__(self, parameters: Sequence[np.ndarray], learning_rate: float):
        self._parameters = parameters
        self._learning_rate = learning_rate
        self._means = [np.zeros_like(p) for p in parameters]
        self._squares = [np.zeros_like(p) for p in parameters]
        self._n_steps = 0

    def step(self, gradients: Sequence[np.ndarray], lr_scale: float = 1.0) -> None:
        """Apply one update, with the learning rate multiplied by `lr_scale`."""
        self._n_steps += 1
        step_size = (
            self._learning_rate
            * (1 - 0.99**self._n_steps) ** 0.5
            / (1 - 0.9**self._n_steps)
        )
        for parameter, gradient, first_moment, second_moment in zip(
            self._parameters, gradients, self._means, self._squares, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            parameter -= (
                lr_scale * step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
