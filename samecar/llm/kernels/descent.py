"""Activation functions and the Adam optimizer shared by the small models."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def softplus(logits: np.ndarray) -> np.ndarray:
    """Return log(1 + exp(logits)) without overflow."""
    return np.logaddexp(0, logits)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Return 1 / (1 + exp(-logits)) without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def logit(probabilities: np.ndarray) -> np.ndarray:
    """Return the log-odds, the inverse of `sigmoid`."""
    return np.log(probabilities) - np.log1p(-probabilities)


class Adam:
    """Adam optimizer that updates `parameters` in place. The learning `rate` decays linearly to zero over `steps`."""

    def __init__(self, parameters: Sequence[np.ndarray], rate: float, steps: int):
        self.parameters = parameters
        self.rate = rate
        self.steps = steps
        self.taken = 0
        self.means = [np.zeros_like(param) for param in parameters]
        self.squares = [np.zeros_like(param) for param in parameters]

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        """Perform one optimization step, given the gradient of each parameter."""
        lr = self.rate * (1 - self.taken / self.steps)
        self.taken += 1
        for param, exp_avg, exp_avg_sq, gradient in zip(
            self.parameters, self.means, self.squares, gradients
        ):
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.01 * (gradient**2 - exp_avg_sq)
            param -= (
                lr
                * exp_avg
                / (1 - 0.9**self.taken)
                / (np.sqrt(exp_avg_sq / (1 - 0.99**self.taken)) + 1e-8)
            )
