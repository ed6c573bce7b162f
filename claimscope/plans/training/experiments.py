"""Experiments for comparing candidate models."""

from collections.abc import Mapping
from typing import Any

from pyspark.ml import Estimator, regression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, try_element_at

from claimscope import estimators
from claimscope.functions.columns import any_of
from claimscope.models.experiments import run_experiments
from claimscope.models.registry import ModelRegistry
from claimscope.sources.stored import Warehouse
from claimscope.sources.tables import load

STANDARD_CANDIDATES = {
    "gamma_log": {"model": "RidgeGLM", "link": "log"},
    "gamma_inverse": {"model": "RidgeGLM", "link": "inverse"},
    "gbt": {"model": "BundledTrees"},
}


def run_model_experiment(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    candidates: Mapping[str, Estimator | Mapping[str, Any]] = STANDARD_CANDIDATES,
) -> DataFrame:
    """Fit and register each candidate model using the same feature encoding, and return the run records.

    A candidate is an estimator, or a mapping of its class name (``model``) and parameters, such as
    {"model": "RandomForestRegressor", "numTrees": 50}. The name is looked up in ``claimscope.estimators``, then
    ``pyspark.ml.regression``. Parameters, error metrics and Gamma convergence status are logged to ``model_runs``.
    ``unscored_rows`` counts test claims for which the inverse link yields no positive prediction.
    """
    registry = ModelRegistry(Warehouse.at(spark, output_dir))
    candidate_estimators = {
        name: spec if isinstance(spec, Estimator) else _build_estimator(**spec)
        for name, spec in candidates.items()
    }
    versions = run_experiments(
        load(spark, source, "claims"), candidate_estimators, registry
    )
    is_new_run = any_of(
        (col("model_name") == name) & (col("model_version") == version)
        for name, version in versions.items()
    )
    candidate_cols = col("run_name").alias("candidate"), try_element_at(
        "parameters", lit("link")
    ).alias("link")
    return (
        registry.runs()
        .filter(is_new_run)
        .select(
            *candidate_cols,
            "params.train_rows",
            "test_rows",
            "unscored_rows",
            "metrics.*"
        )
    )


def _build_estimator(model: str, **parameters: Any) -> Estimator:
    return getattr(estimators if hasattr(estimators, model) else regression, model)(
        **parameters
    )
