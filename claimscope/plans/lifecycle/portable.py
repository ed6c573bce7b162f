"""Export models as Spark ML pipelines that can be loaded without this library."""

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, raise_error, when

from claimscope.execution import run_concurrently
from claimscope.functions.vectors import nonzero_entries
from claimscope.models.holdout import Holdout
from claimscope.models.registry import ModelRegistry, Run, utc_now
from claimscope.operators.layout import FEATURES
from claimscope.sources.stored import Warehouse
from claimscope.sources.tables import load

log = logging.getLogger(__name__)


def export_portable_models(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Export the Gamma GLM and GBT models as Spark ML pipelines, then reload them and score the notices.

    The models are registered as the next versions of ``portable_glm`` and ``portable_gbt``, and their export
    paths are logged. ``PipelineModel.load(path).transform(notices)`` maps raw columns to ``prediction``, and
    the exported ``signature.json`` lists the inputs and outputs. The job fails if a reloaded model's predictions
    differ from the fitted model's. Returns each notice that has a store age, with its non-zero feature entries.
    """
    started_at = utc_now()
    registry = ModelRegistry(Warehouse.at(spark, output_dir))
    holdout = Holdout.of_claims(load(spark, source, "claims"))
    models, paths = holdout.fit_standard_models(), []
    for model, metrics in zip(models.values(), holdout.test_errors(*models.values())):
        name = f"portable_{model.kind}"
        version = registry.register(
            name, model, Run.of(name, started_at, model, metrics)
        )
        paths.append(registry.export(name, version))
        log.info("%s is in %s", name, paths[-1])

    inputs = holdout.training.encoding.layout.inputs
    notices = load(spark, source, "claim_notices").filter(
        col("store_age_years").isNotNull()
    )
    scored = notices.select("notice_id", *inputs).distinct()
    for model, reloaded in zip(
        models.values(),
        run_concurrently(spark, PipelineModel.read().session(spark).load, paths),
    ):
        passthrough_cols = [name for name in scored.columns if name != FEATURES]
        comparison = reloaded.transform(
            model.score(scored.select(passthrough_cols), "fitted")
        )
        mismatch_error = raise_error(
            f"The exported {model.kind} model does not predict as the fitted one"
        )
        validated = when(
            col("prediction") == col("fitted"), col("prediction")
        ).otherwise(mismatch_error)
        scored = comparison.select(
            *passthrough_cols, FEATURES, validated.alias(f"{model.kind}_prediction")
        )
    return scored.select(
        "notice_id", *nonzero_entries(FEATURES), "glm_prediction", "gbt_prediction"
    )
