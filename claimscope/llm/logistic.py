"""L1-regularized logistic regression for a training sample of bounded size."""

from collections.abc import Sequence

import numpy as np

# A design matrix column as (row indices, values) of its nonzero entries. It must have at least one.
SparseColumn = tuple[np.ndarray, np.ndarray]

# Each round grows the active set by up to this many features, or by up to its current size if that is larger.
_ACTIVE_SET_STEP = 64
_SWEEPS_PER_ROUND = 8


def sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margin)


def fit_lasso(
    columns: Sequence[SparseColumn],
    labels: np.ndarray,
    used: np.ndarray,
    penalty: float,
    non_negative: int = 0,
    tolerance: float = 1e-4,
    max_rounds: int = 50,
) -> tuple[np.ndarray, float, np.ndarray]:
    """Minimize the log loss on the rows selected by the ``used`` mask, plus ``penalty`` times the weights' L1 norm.

    The first ``non_negative`` weights are constrained to be non-negative.

    Each round computes the full gradient and stops if no feature's estimated loss reduction reaches ``tolerance``.
    Otherwise it runs coordinate descent with damped Newton steps on the nonzero weights and the best new candidates.
    A pseudocount of 0.5 per class keeps the intercept finite when all training rows have the same label.

    Returns the weights, the intercept and the margins of all rows. Margins of rows outside ``used`` are
    out-of-sample predictions.
    """
    weights = np.zeros(len(columns))
    lower_bounds = np.where(np.arange(len(columns)) < non_negative, 0.0, -np.inf)
    intercept = float(
        np.log((labels[used].sum() + 0.5) / ((1 - labels[used]).sum() + 0.5))
    )
    margins = np.full(len(labels), intercept)
    all_rows, all_values = map(np.concatenate, zip(*columns))
    column_offsets = np.cumsum([0, *(len(rows) for rows, _ in columns[:-1])])
    for _ in range(max_rounds):
        probs = sigmoid(margins)
        gradient = np.add.reduceat(
            all_values * (used * (probs - labels))[all_rows], column_offsets
        )
        descent_rates = np.where(lower_bounds, np.abs(gradient), -gradient)
        kkt_violations = np.where(
            weights,
            np.abs(gradient + penalty * np.sign(weights)),
            descent_rates - penalty,
        )
        hessian_diag = np.add.reduceat(
            all_values**2 * (used * probs * (1 - probs))[all_rows], column_offsets
        )
        estimated_gains = np.maximum(kkt_violations, 0) ** 2 / (hessian_diag + 1)
        if estimated_gains.max() < tolerance:
            break
        nonzero = np.flatnonzero(weights)
        candidates = np.flatnonzero((weights == 0) & (kkt_violations > 0))
        top_indices = np.argsort(-estimated_gains[candidates], kind="stable")[
            : max(_ACTIVE_SET_STEP, len(nonzero))
        ]
        active_set = np.append(nonzero, candidates[top_indices])
        for _ in range(_SWEEPS_PER_ROUND):
            for feature in active_set:
                rows, values = columns[feature]
                step = _step(
                    weights[feature],
                    values * used[rows],
                    sigmoid(margins[rows]),
                    labels[rows],
                    penalty,
                )
                step = max(step, lower_bounds[feature] - weights[feature])
                weights[feature] += step
                margins[rows] += step * values
            probs = sigmoid(np.append(margins[used], intercept))
            step = np.clip(
                (labels[used].sum() + 0.5 - probs.sum()) / (probs @ (1 - probs) + 1e-9),
                -1,
                1,
            )
            intercept = intercept + step
            active_set = active_set[weights[active_set] != 0]
            margins += step
    return weights, float(intercept), margins


def _step(
    weight: float,
    values: np.ndarray,
    probs: np.ndarray,
    labels: np.ndarray,
    penalty: float,
) -> float:
    gradient = values @ (probs - labels)
    hessian = values**2 @ (probs * (1 - probs)) + 1e-9
    unpenalized = weight - gradient / hessian
    soft_thresholded = np.sign(unpenalized) * max(
        abs(unpenalized) - penalty / hessian, 0.0
    )
    return min(max(soft_thresholded - weight, -1.0), 1.0)
