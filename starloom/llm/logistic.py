"""Logistic regression on a small table of counts or a bounded sample."""

import numpy as np


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(log_odds / 2))


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, weights: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit coefficients that minimise weighted log loss plus an L2 penalty. Targets may be probabilities."""

    def compute_loss(coefficients: np.ndarray) -> float:
        log_odds = features @ coefficients
        return (
            weights @ (np.logaddexp(0, log_odds) - targets * log_odds)
            + penalty / 2 * coefficients @ coefficients
        )

    coef = np.zeros(features.shape[1])
    for _ in range(100):
        probs = sigmoid(features @ coef)
        gradient = features.T @ (weights * (probs - targets)) + penalty * coef
        hessian = (
            features.T * (weights * probs * (1 - probs))
        ) @ features + penalty * np.eye(len(coef))
        step = np.linalg.solve(hessian, gradient)
        # A full Newton step can overshoot when the classes are nearly separable.
        while np.abs(step).max() > 1e-9 and compute_loss(coef - step) > compute_loss(
            coef
        ):
            step /= 2
        coef -= step
        if np.abs(step).max() < 1e-8:
            break
    return coef
