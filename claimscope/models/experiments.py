"""Train and evaluate Spark or claimscope estimators using a shared encoding and holdout split."""

import logging
from collections.abc import Mapping
from dataclasses import replace

from pyspark.ml import Estimator, Pipeline
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if, isnotnull, isnull, lit

from claimscope import policy
from claimscope.estimators import CalendarFlags, SlotEncoder
from claimscope.execution import run_concurrently
from claimscope.functions.metrics import mae, rmse
from claimscope.models.cells import is_trainable
from claimscope.models.holdout import (
    SPLIT_COLUMN,
    ErrorMetrics,
    filter_split,
    with_split,
)
from claimscope.models.registry import ModelRegistry, Run, utc_now
from claimscope.models.severity import PREDICTION, FittedModel
from claimscope.operators.layout import FEATURES
from claimscope.sources.scratch import materialize

log = logging.getLogger(__name__)


def run_experiments(
    claims: DataFrame,
    candidates: Mapping[str, Estimator],
    registry: ModelRegistry,
    encoder: Pipeline | None = None,
) -> dict[str, int]:
    """Fit, evaluate and register each candidate, and return the registered versions by name.

    ``encoder`` is an unfitted pipeline ending in a ``SlotEncoder``, optionally preceded by stages that call
    ``with_derived_predictors``. It is fitted once, on the training claims. Each candidate reads MLlib's default
    ``features`` and ``label`` columns and may itself be a pipeline. Its run records all of its parameters and its
    error metrics over the test claims with a non-null prediction.
    """
    started_at = utc_now()
    split_claims = with_split(claims.filter(is_trainable()))
    encoder_model = (encoder or Pipeline(stages=[CalendarFlags(), SlotEncoder()])).fit(
        filter_split(split_claims, "train")
    )
    encoded = materialize(
        encoder_model.transform(split_claims).select(
            SPLIT_COLUMN, FEATURES, col(policy.COST_COLUMN).alias("label")
        )
    )
    train, test = (
        filter_split(encoded, name).filter(isnotnull(FEATURES))
        for name in ("train", "test")
    )
    train_count, baseline = train.agg(count("*"), avg("label")).first()
    if not train_count:
        raise ValueError("There are no usable claims to train on")

    def fit_and_evaluate(name: str) -> tuple[FittedModel, Run]:
        model = FittedModel(
            encoder_model.stages[-1].encoding,
            candidates[name].fit(train),
            train_count,
            baseline,
        )
        metric_exprs = (
            count("*"),
            rmse("label", PREDICTION),
            mae("label", PREDICTION),
            rmse("label", lit(baseline)),
        )
        *metrics, unscored_count = (
            model.predict(test).agg(*metric_exprs, count_if(isnull(PREDICTION))).first()
        )
        level = logging.WARNING if model.converged is False else logging.INFO
        log.log(
            level,
            "%s: RMSE %s, %d claims unscored, converged: %s",
            name,
            metrics[1],
            unscored_count,
            model.converged,
        )
        return model, replace(
            Run.of(name, started_at, model, ErrorMetrics(*metrics)),
            unscored_rows=unscored_count,
        )

    results = run_concurrently(claims.sparkSession, fit_and_evaluate, candidates)
    return {run.name: registry.register(run.name, model, run) for model, run in results}
