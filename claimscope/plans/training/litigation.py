"""Litigation probability model for claims."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from claimscope.models.cells import TrainingSet, aggregate_cells
from claimscope.models.holdout import filter_split, with_split
from claimscope.models.severity import fit_glm
from claimscope.operators.features import calendar_features
from claimscope.sources.tables import load

# Minimal regularization to keep a rare category's coefficient finite when none or all of its claims were litigated.
LITIGATION_PENALTY = 0.001


def predict_litigation(
    spark: SparkSession, source: str, penalty: float = LITIGATION_PENALTY
) -> DataFrame:
    """Predict the litigation probability of each test claim from features known at first notice.

    The model is a logistic regression on the litigation labels that the legal team recorded for training claims.
    Cost and reserve are excluded from the predictors to avoid target leakage.
    """
    is_trainable = col("is_litigated").isin(0, 1) & col("store_age_years").isNotNull()
    claims = with_split(load(spark, source, "claims").filter(is_trainable))
    cells = aggregate_cells(
        calendar_features(filter_split(claims, "train")), label="is_litigated"
    )
    model = fit_glm(TrainingSet.of(cells), "binomial", penalty)
    return model.score(filter_split(claims, "test"), "probability").select(
        "claim_id", "is_litigated", "probability"
    )
