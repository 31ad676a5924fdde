"""Logistic regression on a bounded sample."""

import numpy as np

_MAX_ITERATIONS = 50


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return (1 + np.tanh(logits / 2)) / 2


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray, ridge: float = 1.0
) -> np.ndarray:
    """Fit MAP weights with an L2 penalty of strength `ridge` centered on `prior`. With no examples, return `prior`."""
    weights = prior.astype(float)
    for _ in range(_MAX_ITERATIONS):
        probabilities = sigmoid(features @ weights)
        gradient = features.T @ (probabilities - labels) + ridge * (weights - prior)
        hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + ridge * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        # Cap the step size, because full Newton steps overshoot when the classes are separable.
        weights -= step / max(1.0, abs(step).max())
    return weights
