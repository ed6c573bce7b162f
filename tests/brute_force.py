"""Row-by-row Python reference implementations of the modelling rules, used to verify the Spark versions."""

import hashlib
import math
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

import numpy as np

CATEGORICAL_FEATURES = ("brand", "region", "claim_type")
NUMERIC_FEATURES = ("store_age_years", "is_weekend", "is_winter")

Claim = Mapping[str, Any]
Slot = tuple[str, str | None]


def is_finite(value: float | None) -> bool:
    return value is not None and math.isfinite(value)


def bucket(claim_id: int, buckets: int = 10_000) -> int:
    return int(hashlib.md5(f"42:{claim_id}".encode()).hexdigest()[:8], 16) % buckets


def add_calendar_flags(claim: Claim) -> dict[str, Any]:
    day = claim["incident_date"]
    is_weekend, is_winter = (
        (day.weekday() >= 5, day.month in (12, 1, 2, 3)) if day else (False, False)
    )
    return {**claim, "is_weekend": int(is_weekend), "is_winter": int(is_winter)}


def filter_trainable(claims: Iterable[Claim]) -> list[dict[str, Any]]:
    return [
        add_calendar_flags(claim)
        for claim in claims
        if is_finite(claim["total_claim_cost"]) and claim["total_claim_cost"] > 0
        if claim["store_age_years"] is not None
    ]


def split(claims: Sequence[Claim]) -> tuple[list[Claim], list[Claim]]:
    """Split claims into training and test sets by hash bucket."""
    train = [claim for claim in claims if bucket(claim["claim_id"]) < 8000]
    return train, [claim for claim in claims if bucket(claim["claim_id"]) >= 8000]


def costs(claims: Iterable[Claim]) -> np.ndarray:
    return np.array([claim["total_claim_cost"] for claim in claims])


def rmse(actual: np.ndarray, predicted: np.ndarray | float) -> float:
    return float(np.sqrt(np.mean((actual - predicted) ** 2)))


def mae(actual: np.ndarray, predicted: np.ndarray | float) -> float:
    return float(np.mean(np.abs(actual - predicted)))


def slots(
    claims: Sequence[Claim], categorical_columns: Sequence[str] = CATEGORICAL_FEATURES
) -> list[Slot]:
    """Return the feature layout: each categorical column's values by descending frequency, then numeric features."""
    layout = []
    for name in categorical_columns:
        counts = Counter(claim[name] for claim in claims if claim[name] is not None)
        layout += [
            (name, value)
            for value in sorted(counts, key=lambda value: (-counts[value], value))
        ]
    return layout + [(name, None) for name in NUMERIC_FEATURES]


def build_design_matrix(claims: Sequence[Claim], layout: Sequence[Slot]) -> np.ndarray:
    rows = [
        [
            claim[name] if value is None else claim[name] == value
            for name, value in layout
        ]
        for claim in claims
    ]
    return np.array(rows, float).reshape(len(claims), len(layout))


def fit_gamma_log(features: np.ndarray, cost: np.ndarray, penalty: float) -> np.ndarray:
    """Fit a ridge-penalised, log-link Gamma GLM by damped Newton steps and return its intercept and coefficients."""
    features = np.column_stack([np.ones(len(cost)), features])
    ridge = np.array([0.0] + [penalty] * (features.shape[1] - 1))
    beta = np.zeros(features.shape[1])
    beta[0] = np.log(cost.mean())
    for _ in range(100):
        ratio = cost * np.exp(-features @ beta)
        gradient = features.T @ (1 - ratio) / len(cost) + ridge * beta
        beta -= (
            np.linalg.solve(
                (features.T * ratio) @ features / len(cost) + np.diag(ridge), gradient
            )
            / 2
        )
    return beta


def fit_gamma_inverse(
    features: np.ndarray, cost: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit a ridge-penalised, inverse-link Gamma GLM, using step halving to keep every linear predictor positive."""
    features = np.column_stack([np.ones(len(cost)), features])
    ridge = np.array([0.0] + [penalty] * (features.shape[1] - 1))
    beta = np.zeros(features.shape[1])
    beta[0] = 1 / cost.mean()
    for _ in range(100):
        mean = 1 / (features @ beta)
        gradient = features.T @ (cost - mean) / len(cost) + ridge * beta
        step = (
            np.linalg.solve(
                (features.T * mean**2) @ features / len(cost) + np.diag(ridge), gradient
            )
            / 2
        )
        while (features @ (beta - step)).min() <= 0:
            step /= 2
        beta -= step
    return beta


def predict_gamma(beta: np.ndarray, features: np.ndarray) -> np.ndarray:
    return np.exp(beta[0] + features @ beta[1:])


def ntiles(num_rows: int, buckets: int = 10) -> list[int]:
    """Return the 1-based NTILE bucket for each position in a sorted list."""
    return [
        tile
        for tile, indices in enumerate(np.array_split(np.arange(num_rows), buckets), 1)
        for _ in indices
    ]


def isotonic_regression(totals: Sequence[float], weights: Sequence[int]) -> list[float]:
    """Compute the non-decreasing fit by the max-min formula: the max over starts of the min mean over ends."""
    cum_totals = np.cumsum([0.0, *totals])
    cum_weights = np.cumsum([0, *weights])
    return [
        max(
            (
                (cum_totals[i + 1 :] - cum_totals[start])
                / (cum_weights[i + 1 :] - cum_weights[start])
            ).min()
            for start in range(i + 1)
        )
        for i in range(len(totals))
    ]


def replay_revisions(
    claims: Iterable[Claim], revisions: Iterable[Claim]
) -> list[Claim]:
    """Apply all revisions in event-time order and return the resulting claims snapshot."""
    claims_by_id = {claim["claim_id"]: claim for claim in claims}
    for revision in sorted(
        revisions, key=lambda row: (row["changed_at"], row["revision_id"])
    ):
        claims_by_id[revision["claim_id"]] = revision
    return [claim for claim in claims_by_id.values() if not claim.get("is_deleted")]


def area_under_roc(labels: np.ndarray, scores: np.ndarray) -> float:
    pairwise_diffs = scores[labels == 1][:, None] - scores[labels == 0][None, :]
    return float(np.mean((pairwise_diffs > 0) + (pairwise_diffs == 0) / 2))
