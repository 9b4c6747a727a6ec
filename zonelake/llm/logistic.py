"""Regularized logistic regression for datasets that fit in the memory of a single process."""

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    lasso: float = 0.0,
    ridge: float = 1e-6,
    start: np.ndarray | None = None,
) -> np.ndarray:
    """Fit the model and return the intercept followed by one coefficient per `features` column.

    `targets` may be soft labels, and rows are weighted by `sample_weights`. The L1 (`lasso`) and L2
    (`ridge`) penalties are added to the summed log-loss and exclude the intercept. Each Newton step
    is solved by coordinate descent, which gives exact zeros (Friedman, Hastie and Tibshirani, 2010).
    """
    design = np.column_stack([np.ones(len(features)), features])
    penalty_mask = np.arange(design.shape[1]) > 0
    # A small L2 penalty keeps the intercept finite when all targets belong to one class.
    l1_penalties = lasso * penalty_mask
    l2_penalties = np.where(penalty_mask, ridge, 1e-3)

    def loss(coefficients: np.ndarray) -> float:
        logits = design @ coefficients
        penalty = (
            l1_penalties @ np.abs(coefficients) + l2_penalties @ coefficients**2 / 2
        )
        return sample_weights @ (np.logaddexp(0, logits) - targets * logits) + penalty

    coefs = np.zeros(design.shape[1]) if start is None else start
    for _ in range(100):
        probs = sigmoid(design @ coefs)
        gradient = (
            design.T @ (sample_weights * (probs - targets)) + l2_penalties * coefs
        )
        hessian = (
            design.T * (sample_weights * probs * (1 - probs))
        ) @ design + np.diag(l2_penalties)
        step = _newton_step(hessian, gradient, coefs, l1_penalties)
        prev_loss = loss(coefs)
        while (new_loss := loss(coefs + step)) > prev_loss:
            step /= 2
        coefs = coefs + step
        if prev_loss - new_loss < 1e-4:
            break
    return coefs


def _newton_step(
    hessian: np.ndarray,
    gradient: np.ndarray,
    coefs: np.ndarray,
    l1_penalties: np.ndarray,
) -> np.ndarray:
    if not l1_penalties.any():
        return -np.linalg.solve(hessian, gradient)
    new_coefs = coefs.copy()
    gradient = gradient.copy()
    for _ in range(100):
        improvement = 0.0
        for column in np.flatnonzero(
            (new_coefs != 0) | (np.abs(gradient) > l1_penalties)
        ):
            curvature = hessian[column, column]
            rho = curvature * new_coefs[column] - gradient[column]
            updated_coef = (
                np.sign(rho) * max(abs(rho) - l1_penalties[column], 0) / curvature
            )
            gradient += (updated_coef - new_coefs[column]) * hessian[column]
            improvement += curvature * (updated_coef - new_coefs[column]) ** 2
            new_coefs[column] = updated_coef
        if improvement < 1e-5:
            break
    return new_coefs - coefs
