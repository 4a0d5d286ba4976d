"""Logistic regression for the classifiers' small, bounded training sets with few features."""

from dataclasses import dataclass
from typing import Self

import numpy as np

_MAX_ITERATIONS = 100


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


@dataclass(frozen=True)
class LogisticModel:
    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray, ridge: float = 0.1) -> Self:
        """Fit the model with Newton's method on standardised features.

        Platt's label smoothing keeps the weights finite when the classes are separable or only one class is present.
        For empty input, all weights are 0.
        """
        if not len(labels):
            return cls(np.zeros(features.shape[1]), 0.0)
        n_positive = np.count_nonzero(labels)
        targets = np.where(
            labels,
            (n_positive + 1) / (n_positive + 2),
            1 / (len(labels) - n_positive + 2),
        )
        mean = features.mean(axis=0)
        std = features.std(axis=0)
        std[std < 1e-9] = 1
        design = np.column_stack([(features - mean) / std, np.ones(len(labels))])
        penalty = np.append(np.full(len(mean), ridge), 1e-9)

        def loss(candidate: np.ndarray) -> float:
            log_odds = design @ candidate
            return (
                np.logaddexp(0, log_odds) - targets * log_odds
            ).sum() + penalty @ candidate**2 / 2

        coefficients = np.zeros(len(penalty))
        for _ in range(_MAX_ITERATIONS):
            probs = sigmoid(design @ coefficients)
            hessian = (design.T * (probs * (1 - probs))) @ design + np.diag(penalty)
            step = np.linalg.solve(
                hessian, design.T @ (targets - probs) - penalty * coefficients
            )
            while np.abs(step).max() >= 1e-8 and loss(coefficients + step) > loss(
                coefficients
            ):
                step /= 2
            if np.abs(step).max() < 1e-8:
                break
            coefficients += step
        weights = coefficients[:-1] / std
        return cls(weights, float(coefficients[-1] - weights @ mean))

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return (features * self.weights).sum(axis=1) + self.intercept
