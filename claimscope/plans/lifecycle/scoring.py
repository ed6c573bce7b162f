"""Batch scoring of new claim notices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    lit,
    posexplode,
    sort_array,
    struct,
)

from claimscope import policy
from claimscope.models.cells import TrainingSet, aggregate_cells, get_trainable_claims
from claimscope.models.holdout import Holdout, filter_split
from claimscope.models.inspection import shapley_values, get_baseline_profile
from claimscope.models.registry import ModelRegistry, Run, utc_now
from claimscope.models.severity import fit_gbt
from claimscope.models.signature import check_signature
from claimscope.operators.features import calendar_features
from claimscope.operators.joins import null_safe_join
from claimscope.operators.keys import latest_per_key
from claimscope.operators.lift import flag_high_exposure
from claimscope.plans.lifecycle.registration import fit_triage_model
from claimscope.sources.scratch import materialize
from claimscope.sources.stored import Warehouse
from claimscope.sources.tables import load, read_source_table


def score_new_claims(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    model_name: str = policy.PRODUCTION_MODEL,
    version: int | None = None,
) -> DataFrame:
    """Predict the final claim cost for each notice with a registered model and overwrite ``notice_predictions``.

    ``version`` defaults to the champion. If there is none, a new version is first fitted on all trainable
    claims and registered. Notices are validated against the model signature, and those without a store age
    get no prediction. ``has_unseen`` flags rows with a category not seen in training, which the model treats
    as missing.
    """
    warehouse = Warehouse.at(spark, output_dir)
    registry = ModelRegistry(warehouse)
    notices = read_source_table(spark, source, "claim_notices")
    if version is None and registry.champion(model_name) is None:
        started_at = utc_now()
        model = fit_gbt(
            TrainingSet.of(
                aggregate_cells(get_trainable_claims(load(spark, source, "claims")))
            )
        )
        version = registry.register(
            model_name, model, Run.of("all_claims", started_at, model)
        )

    stored_model = registry.load(model_name, version)
    stored_model.signature.require(notices)
    scored = stored_model.score(
        notices.select(
            "notice_id", "claim_id", *stored_model.signature.inputs
        ).distinct()
    )
    encoding = stored_model.model.encoding
    has_unseen = encoding.has_unseen().alias("has_unseen")
    predictions = encoding.indexed(scored).select(
        "notice_id", "claim_id", has_unseen, "prediction"
    )
    return warehouse.table("notice_predictions").replace(predictions)


def explain_claim_predictions(spark: SparkSession, source: str) -> DataFrame:
    """Return each predictor's dollar contribution to the prediction for new claims flagged as high exposure.

    Each claim is scored on its latest notice and flagged if its GBT prediction reaches the test set's
    top-decile cutoff. It gets one row for each of the six predictors, with its ``feature_value`` and the
    ``typical_value`` of the baseline (the most common claim profile). ``contribution`` is the predictor's
    Shapley value, so ``typical_prediction`` plus a claim's six contributions equals its ``prediction``.
    """
    holdout = Holdout.of_claims(load(spark, source, "claims"))
    model, cutoff = fit_triage_model(holdout)
    baseline = get_baseline_profile(filter_split(holdout.cells, "train"))

    notices = calendar_features(load(spark, source, "claim_notices"))
    notices = notices.select("claim_id", "received_at", "notice_id", *policy.PREDICTORS)
    latest_notices = latest_per_key(notices, ["claim_id"], ["received_at", "notice_id"])
    flagged = flag_high_exposure(model.predict(latest_notices), cutoff).filter(
        "is_high_exposure"
    )
    flagged = materialize(
        flagged.select(
            "claim_id", "notice_id", "prediction", "cutoff", *policy.PREDICTORS
        )
    )

    # Claims with identical predictors have the same Shapley values, so compute them once per combination.
    explanations = materialize(
        shapley_values(model, flagged.select(*policy.PREDICTORS).distinct(), baseline)
    )
    contributions = [
        struct(
            (-F.abs(f"{name}_contribution")).alias("order"),
            lit(name).alias("feature"),
            col(name).cast("string").alias("feature_value"),
            lit(baseline[name]).cast("string").alias("typical_value"),
            col(f"{name}_contribution").alias("contribution"),
        )
        for name in policy.PREDICTORS
    ]
    explained = null_safe_join(flagged, explanations, policy.PREDICTORS)
    return explained.select(
        "*", posexplode(sort_array(array(*contributions))).alias("place", "reason")
    ).select(
        "claim_id",
        "notice_id",
        "reason.feature",
        "reason.feature_value",
        "reason.typical_value",
        "reason.contribution",
        (col("place") + 1).alias("contribution_rank"),
        "typical_prediction",
        "prediction",
        "cutoff",
    )


def check_model_signature(
    spark: SparkSession, source: str, table: str = "claim_notices"
) -> DataFrame:
    """Validate a scoring input table against every field in ``model_signatures``.

    ``version_passes`` indicates which model versions can score the table as is. The table is read without
    schema enforcement, since its schema is what is being validated.
    """
    field_results = check_signature(
        read_source_table(spark, source, table), load(spark, source, "model_signatures")
    )
    version_key = ["model_name", "model_version"]
    version_results = field_results.groupBy(*version_key).agg(
        bool_and(col("status") == "ok").alias("version_passes")
    )
    return field_results.join(version_results, version_key).select(
        "field_id",
        *version_key,
        "column_name",
        "actual_type",
        "null_rows",
        "status",
        "version_passes",
    )
