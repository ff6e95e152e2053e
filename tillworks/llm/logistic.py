"""Logistic regression on soft labels, for a bounded number of examples with few features."""

import numpy as np


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Return the weights that minimize cross-entropy plus ``l2_penalty * ||weights||^2 / 2``.

    Targets are probabilities. Uses Newton's method with a step-halving line search.
    """

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        cross_entropy = (np.logaddexp(0, logits) - targets * logits).sum()
        return cross_entropy + l2_penalty * weights @ weights / 2

    weights = np.zeros(features.shape[1])
    for _ in range(100):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (probs - targets) + l2_penalty * weights
        hessian = features.T * (probs * (1 - probs)) @ features
        step = np.linalg.solve(hessian + l2_penalty * np.eye(len(weights)), gradient)
        if gradient @ step < 1e-9:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
    return weights
