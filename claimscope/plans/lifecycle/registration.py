"""Train, register and promote production models."""

import operator

from pyspark.sql import DataFrame, SparkSession

from claimscope import policy
from claimscope.execution import run_concurrently
from claimscope.models.cells import WEIGHT_COL
from claimscope.models.holdout import Holdout, filter_split
from claimscope.models.registry import ModelRegistry, Run, StoredModel, utc_now
from claimscope.models.severity import FittedModel, fit_gbt
from claimscope.operators.lift import top_decile_cutoff
from claimscope.operators.revisions import apply_revisions
from claimscope.sources.scratch import materialize
from claimscope.sources.stored import Warehouse
from claimscope.sources.tables import load, create_small_dataframe

TRIAGE_MODEL = "claims_triage"


def train_and_register_model(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    model_name: str = policy.PRODUCTION_MODEL,
    run_name: str = policy.PRODUCTION_RUN,
) -> DataFrame:
    """Train a GBT model, register it as the next version, and return the run record.

    The version bundles the model, its feature encoding and a signature of raw claim columns, so it can score
    raw notices. Earlier versions are retained, and an interrupted run registers nothing.
    """
    started_at = utc_now()
    registry = ModelRegistry(Warehouse.at(spark, output_dir))
    holdout = Holdout.of_claims(load(spark, source, "claims"))
    model = fit_gbt(holdout.training)
    version = registry.register(
        model_name,
        model,
        Run.of(run_name, started_at, model, *holdout.test_errors(model)),
    )
    return registry.run_of(model_name, version).select(
        "run_name",
        "model_name",
        "model_version",
        "params.*",
        "test_rows",
        "metrics.*",
        "baseline_rmse",
        "signature_inputs",
    )


def fit_triage_model(holdout: Holdout) -> tuple[FittedModel, float | None]:
    """Fit a GBT model and return it with the top-decile cutoff of its test set predictions."""
    model = fit_gbt(holdout.training)
    predictions = materialize(
        model.predict(filter_split(holdout.cells, "test")).select(
            "prediction", WEIGHT_COL
        )
    )
    return model, top_decile_cutoff(predictions, weight=WEIGHT_COL)


def get_or_train_triage_model(
    spark: SparkSession, source: str, registry: ModelRegistry
) -> StoredModel:
    """Load the champion triage model and its ``cutoff``, training and promoting one first if none exists."""
    if registry.champion(TRIAGE_MODEL) is None:
        started_at = utc_now()
        holdout = Holdout.of_claims(load(spark, source, "claims"))
        model, cutoff = fit_triage_model(holdout)
        run = Run.of("triage", started_at, model, *holdout.test_errors(model))
        registry.promote(
            TRIAGE_MODEL,
            registry.register(TRIAGE_MODEL, model, run, {"cutoff": cutoff}),
        )
    return registry.load(TRIAGE_MODEL)


def retrain_and_promote(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    model_name: str = policy.PRODUCTION_MODEL,
) -> DataFrame:
    """Retrain on the claims with all revisions applied, and promote the new model only if its RMSE is lower.

    The 'current' model is the registry's champion; if none exists, one is fitted on the unrevised claims and
    promoted first. Both it and the 'candidate' are evaluated on the revised test set, which neither was
    trained on. Promotion is the last step, so an interrupted job leaves the current model in production.
    """
    started_at = utc_now()
    registry = ModelRegistry(Warehouse.at(spark, output_dir))
    claims = load(spark, source, "claims")
    revised = Holdout.of_claims(
        apply_revisions(claims, load(spark, source, "claim_revisions"))
    )
    has_champion = registry.champion(model_name) is not None

    def load_or_fit_current() -> FittedModel:
        return (
            registry.load(model_name).model
            if has_champion
            else fit_gbt(Holdout.of_claims(claims).training)
        )

    current, candidate = run_concurrently(
        spark, operator.call, [load_or_fit_current, lambda: fit_gbt(revised.training)]
    )
    old_metrics, new_metrics = revised.test_errors(current, candidate)
    if not has_champion:
        first_version = registry.register(
            model_name, current, Run.of("current", started_at, current, old_metrics)
        )
        registry.promote(model_name, first_version)
    version = registry.register(
        model_name, candidate, Run.of("candidate", started_at, candidate, new_metrics)
    )
    is_better = new_metrics.test_rows > 0 and new_metrics.rmse < old_metrics.rmse
    if is_better:
        registry.promote(model_name, version)

    return create_small_dataframe(
        spark,
        [
            (
                "current",
                current.train_rows,
                old_metrics.test_rows,
                old_metrics.rmse,
                old_metrics.baseline_rmse,
                not is_better,
            ),
            (
                "candidate",
                candidate.train_rows,
                new_metrics.test_rows,
                new_metrics.rmse,
                new_metrics.baseline_rmse,
                is_better,
            ),
        ],
        "model string, train_rows bigint, test_rows bigint, rmse double, baseline_rmse double, is_champion boolean",
    )
