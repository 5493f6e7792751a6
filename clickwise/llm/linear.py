"""Linear classifiers trained on an in-memory sample with Newton's method."""

from collections.abc import Callable

import numpy as np

MAX_STEPS = 50
TOLERANCE = 1e-4
_ROWS_PER_BATCH = 8192
# A small penalty that keeps the Hessian invertible when no row is inside the margin.
_BIAS_PENALTY = 1e-4

# Maps each row's signed margin to the loss and its first and second derivatives.
Loss = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def fit_svm(
    features: np.ndarray, is_positive: np.ndarray, costs: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a support vector machine with squared hinge loss and per-row costs, and return its weights and bias."""

    def squared_hinge(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        slack = np.maximum(1 - margins, 0)
        return costs * slack**2, -2 * costs * slack, 2 * costs * (slack > 0)

    params = _minimise(features, is_positive, squared_hinge)
    return params[:-1].astype(features.dtype), float(params[-1])


def fit_logistic(
    features: np.ndarray, is_positive: np.ndarray, cost: float = 10.0
) -> np.ndarray:
    """Return logistic regression coefficients followed by the intercept. Coefficients are 0 if a class is missing."""
    if is_positive.all() or not is_positive.any():
        return np.append(
            np.zeros(features.shape[1]),
            np.log((is_positive.sum() + 0.5) / ((~is_positive).sum() + 1)),
        )

    def log_loss(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        error_prob = np.exp(-np.logaddexp(0, margins))
        return (
            cost * np.logaddexp(0, -margins),
            -cost * error_prob,
            cost * error_prob * (1 - error_prob),
        )

    return _minimise(features, is_positive, log_loss)


def _minimise(features: np.ndarray, is_positive: np.ndarray, loss: Loss) -> np.ndarray:
    """Minimise the total loss plus half the squared L2 norm of the weights. Return the weights, then the bias."""
    signs = np.where(is_positive, 1.0, -1.0)
    penalty = np.append(np.ones(features.shape[1]), _BIAS_PENALTY)

    def evaluate(params: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        losses, derivatives, curvatures = loss(
            signs * (features @ params[:-1].astype(features.dtype) + params[-1])
        )
        return losses.sum() + penalty @ params**2 / 2, signs * derivatives, curvatures

    weights = np.zeros(features.shape[1] + 1)
    objective, derivatives, curvatures = evaluate(weights)
    for _ in range(MAX_STEPS):
        gradient = penalty * weights
        hessian = np.diag(penalty)
        active_rows = np.flatnonzero(derivatives)
        for rows in np.array_split(
            active_rows, len(active_rows) // _ROWS_PER_BATCH + 1
        ):
            inputs = np.column_stack(
                [features[rows], np.ones(len(rows), features.dtype)]
            )
            gradient += derivatives[rows].astype(features.dtype) @ inputs
            inputs *= np.sqrt(curvatures[rows, None]).astype(features.dtype)
            hessian += inputs.T @ inputs
        step = np.linalg.solve(hessian, gradient)
        prev_objective = objective
        while (trial := evaluate(weights - step))[0] > prev_objective and np.abs(
            step
        ).max() > 1e-9:
            step /= 2
        weights, (objective, derivatives, curvatures) = weights - step, trial
        if prev_objective - objective <= TOLERANCE * prev_objective:
            break
    return weights
