"""A linear support vector machine for training sets that fit in a single task."""

from __future__ import annotations

import numpy as np

_NEWTON_STEPS = 50
_GRADIENT_STEPS = 60


def fit_svm(
    features: np.ndarray, is_positive: np.ndarray, costs: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise the cost-weighted squared hinge loss, with an L2 penalty on both.

    Uses the truncated Newton method of Keerthi and DeCoste (2005).
    """
    labels, costs = np.where(is_positive, 1, -1).astype(features.dtype), costs.astype(
        features.dtype
    )

    def compute_margins(weights: np.ndarray) -> np.ndarray:
        return features @ weights[:-1] + weights[-1]

    def multiply_transpose(row_values: np.ndarray) -> np.ndarray:
        return np.append(row_values @ features, row_values.sum())

    def compute_slack(weights: np.ndarray) -> np.ndarray:
        return np.maximum(0, 1 - labels * compute_margins(weights))

    def compute_loss(weights: np.ndarray) -> float:
        return weights @ weights / 2 + costs @ compute_slack(weights) ** 2

    def solve_newton_step(gradient: np.ndarray, curvature: np.ndarray) -> np.ndarray:
        step = np.zeros_like(gradient)
        residual = -gradient
        direction = -gradient
        for _ in range(_GRADIENT_STEPS):
            residual_norm_sq = residual @ residual
            if residual_norm_sq <= 1e-3 * (gradient @ gradient):
                break
            hessian_product = direction + multiply_transpose(
                curvature * compute_margins(direction)
            )
            step_size = residual_norm_sq / (direction @ hessian_product)
            step = step + step_size * direction
            residual = residual - step_size * hessian_product
            direction = residual + residual @ residual / residual_norm_sq * direction
        return step

    weights = np.zeros(features.shape[1] + 1, features.dtype)
    for _ in range(_NEWTON_STEPS):
        slack = compute_slack(weights)
        previous_loss = compute_loss(weights)
        step = solve_newton_step(
            weights - multiply_transpose(2 * costs * labels * slack),
            2 * costs * (slack > 0),
        )
        while (new_loss := compute_loss(weights + step)) > previous_loss:
            step /= 2
        weights += step
        if previous_loss - new_loss <= 1e-4 * previous_loss:
            break
    return weights[:-1], float(weights[-1])


def balanced_costs(is_positive: np.ndarray, mean_cost: float) -> np.ndarray:
    """Return per-sample costs that average ``mean_cost`` and give both classes the same total."""
    return (
        mean_cost
        * len(is_positive)
        / (2 * np.where(is_positive, is_positive.sum(), (~is_positive).sum()))
    )


def logistic(values: np.ndarray) -> np.ndarray:
    """Compute the logistic (sigmoid) function without overflow."""
    return (1 + np.tanh(np.asarray(values, np.float64) / 2)) / 2
