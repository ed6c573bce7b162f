"""Distribution families and link functions for generalised linear models."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from claimscope.execution import register_module_by_value

register_module_by_value(__name__)

LossTerms = tuple[np.ndarray, np.ndarray, np.ndarray]


class Family(NamedTuple):
    """A GLM family. ``terms`` maps linear predictors and labels to the per-row convex loss and first two derivatives.

    ``mean`` is the inverse of ``link`` and ``labels`` is the predicate for valid labels, both in SQL. If
    ``is_positive`` is set, the linear predictor must stay positive and has the scale of ``link`` applied to the mean.
    """

    terms: Callable[[np.ndarray, np.ndarray], LossTerms]
    link: Callable[[np.ndarray], np.ndarray]
    mean: str
    labels: str
    is_positive: bool = False

    @property
    def longest_step(self) -> float:
        """The maximum step size per coefficient. Far from the optimum, Newton's method overshoots on exponentials."""
        return np.inf if self.is_positive else 3.0


def _gamma_log_loss(linear: np.ndarray, label: np.ndarray) -> LossTerms:
    ratio = label * np.exp(-linear)
    return ratio + linear, 1 - ratio, ratio


def _gamma_inverse_loss(linear: np.ndarray, label: np.ndarray) -> LossTerms:
    return label * linear - np.log(linear), label - 1 / linear, linear**-2


def _poisson_log_loss(linear: np.ndarray, label: np.ndarray) -> LossTerms:
    mean = np.exp(linear)
    return mean - label * linear, mean - label, mean


def _binomial_logit_loss(linear: np.ndarray, label: np.ndarray) -> LossTerms:
    prob_pos = 1 / (1 + np.exp(-linear))
    prob_neg = 1 / (1 + np.exp(linear))
    return (
        np.logaddexp(0, linear) - label * linear,
        (1 - label) * prob_pos - label * prob_neg,
        prob_pos * prob_neg,
    )


# Supported links per distribution. The first is the default.
FAMILIES = {
    "gamma": {
        "log": Family(_gamma_log_loss, np.log, "exp({0})", "label > 0"),
        "inverse": Family(
            _gamma_inverse_loss,
            np.reciprocal,
            "if({0} > 0, 1 / ({0}), NULL)",
            "label > 0",
            is_positive=True,
        ),
    },
    "poisson": {"log": Family(_poisson_log_loss, np.log, "exp({0})", "label >= 0")},
    "binomial": {
        "logit": Family(
            _binomial_logit_loss,
            lambda prob: np.log(prob / (1 - prob)),
            "1 / (1 + exp(-({0})))",
            "label BETWEEN 0 AND 1",
        )
    },
}


def get_family(name: str, link: str | None = None) -> Family:
    links = FAMILIES.get(name, {})
    if (link := link or next(iter(links), None)) not in links:
        supported = "; ".join(
            f"{family} with {' or '.join(family_links)}"
            for family, family_links in FAMILIES.items()
        )
        raise ValueError(
            f"There is no {name} model with the link {link}. Choose from: {supported}"
        )
    return links[link]
