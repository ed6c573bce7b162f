"""Severity model with per-store coefficients."""

import logging

from pyspark.sql import DataFrame, SparkSession

from claimscope import policy
from claimscope.estimators import RidgeGLM
from claimscope.functions.numeric import is_positive
from claimscope.functions.vectors import nonzero_entries
from claimscope.models.feature_table import FeatureTable
from claimscope.models.holdout import filter_split, with_split
from claimscope.models.linear import label_coefficients
from claimscope.operators.features import (
    with_calendar_flags,
    fit_features,
    select_modeling_columns,
)
from claimscope.operators.layout import FEATURES
from claimscope.sources.stored import Warehouse
from claimscope.sources.tables import load, create_small_dataframe

log = logging.getLogger(__name__)

# Claim count at which a store's own experience gets about 50% credibility.
HALF_CREDIBILITY_CLAIMS = 50.0

_PRICED_CLAIMS_SCHEMA = "claim_id bigint, slot_count int, slot_indices array<int>, slot_values array<double>, prediction double"


def store_level_severity(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    credibility: float = HALF_CREDIBILITY_CLAIMS,
) -> DataFrame:
    """Predict each claim's cost with a Gamma GLM on the standard predictors and a one-hot encoded store ID.

    An L2 penalty of ``credibility / 2`` times the squared coefficients is added to the summed loss, so low-volume
    stores shrink toward their segment while high-volume stores follow their own experience. Stores are never
    pooled, regardless of cardinality. The model is fitted from sparse vectors that overwrite ``store_level_vectors``.
    Also overwrites ``store_level_vocabulary``, ``store_level_coefficients`` and the convergence report
    ``store_level_fit``. Claims without a store age are excluded. With no training claims, nothing is written or scored.
    """
    claims = with_calendar_flags(
        load(spark, source, "claims").filter("store_age_years IS NOT NULL")
    )
    if _get_training_claims(claims).isEmpty():
        return create_small_dataframe(spark, [], _PRICED_CLAIMS_SCHEMA)
    warehouse = Warehouse.at(spark, output_dir)
    encoding = fit_features(
        _get_training_claims(claims), [*policy.CATEGORICAL_FEATURES, "store_id"]
    )
    vectors = FeatureTable(warehouse, "store_level").replace(
        select_modeling_columns(encoding.vectors(claims)), encoding
    )

    training = _get_training_claims(vectors)
    model = RidgeGLM(
        labelCol=policy.COST_COLUMN, regParam=credibility / training.count()
    ).fit(training)
    warehouse.table("store_level_coefficients").replace(
        label_coefficients(model.solution.coefficients, encoding)
    )
    diagnostics = (
        model.solution.converged,
        model.solution.steps,
        model.solution.imbalance,
    )
    log.log(
        logging.INFO if diagnostics[0] else logging.WARNING,
        "Converged: %s after %d steps, within %g",
        *diagnostics
    )
    report = create_small_dataframe(
        spark, [diagnostics], "converged boolean, steps int, imbalance double"
    )
    warehouse.table("store_level_fit").replace(report)
    return model.transform(vectors).select(
        "claim_id", *nonzero_entries(FEATURES), "prediction"
    )


def _get_training_claims(claims: DataFrame) -> DataFrame:
    return filter_split(
        with_split(claims.filter(is_positive(policy.COST_COLUMN))), "train"
    )
