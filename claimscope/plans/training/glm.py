"""Actuarial reports for the Gamma severity GLM: coefficients, regularization path and per-brand fits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct

from claimscope import policy
from claimscope.execution import run_concurrently
from claimscope.functions.metrics import mae, rmse
from claimscope.models.cells import (
    LABEL_COL,
    WEIGHT_COL,
    aggregate_cells,
    get_trainable_claims,
)
from claimscope.models.holdout import Holdout, filter_split, with_split
from claimscope.models.linear import fit_linear
from claimscope.models.severity import fit_glm
from claimscope.operators.rating import INTERCEPT, rate_claims
from claimscope.sources.scratch import materialize
from claimscope.sources.stored import Warehouse
from claimscope.sources.tables import load

PENALTIES = (0.003, 0.03, 0.3, 1.0)


def fit_gamma_glm(
    spark: SparkSession, source: str, penalty: float = policy.GLM_PENALTY
) -> DataFrame:
    """Fit the standard Gamma GLM on the training split and return its log-scale coefficients.

    ``nonzero_claims`` counts the training claims with a nonzero value for each term. The result follows the
    rating plan schema, so it can be passed to ``rate_claims``.
    """
    holdout = Holdout.of_claims(load(spark, source, "claims"))
    terms = fit_glm(holdout.training, penalty=penalty).terms()
    return terms.select(
        "feature",
        "category",
        col("weight").cast("bigint").alias("nonzero_claims"),
        "coefficient",
    )


def glm_penalty_path(
    spark: SparkSession, source: str, penalties: Sequence[float] = PENALTIES
) -> DataFrame:
    """Refit the Gamma GLM at several regularization strengths to measure the default penalty's effect on accuracy.

    A large penalty shrinks high-cost claim types toward the mean, giving a ``predicted_to_actual`` well
    below 1. Such a model would under-reserve. All models are evaluated in a single pass.
    """
    holdout = Holdout.of_claims(load(spark, source, "claims"))
    fitted_models = run_concurrently(
        spark, lambda penalty: fit_glm(holdout.training, penalty=penalty), penalties
    )
    models = {f"model_{index}": model for index, model in enumerate(fitted_models)}
    metric_structs = [
        struct(
            lit(float(penalty)).alias("penalty"),
            rmse(policy.COST_COLUMN, name).alias("rmse"),
            mae(policy.COST_COLUMN, name).alias("mae"),
            (F.sum(name) / F.sum(policy.COST_COLUMN)).alias("predicted_to_actual"),
            lit(model.regressor.coefficient_norm()).alias("coefficient_norm"),
        )
        for penalty, (name, model) in zip(penalties, models.items())
    ]
    return (
        holdout.test_predictions(models)
        .agg(array(*metric_structs).alias("reports"))
        .select(inline("reports"))
    )


def glm_per_brand(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    min_train_rows: int = 100,
) -> DataFrame:
    """Fit a Gamma GLM for each brand with enough training claims and evaluate it on that brand's test split.

    Shows whether the effects of region and claim type vary by brand. All brands are fitted in the same passes
    over the data. Overwrites ``brand_coefficients`` with the terms of all models.
    """
    claims = with_split(
        get_trainable_claims(load(spark, source, "claims")).filter(
            col("brand").isNotNull()
        )
    )
    cells = aggregate_cells(filter_split(claims, "train"))
    train_counts = cells.groupBy("brand").agg(F.sum(WEIGHT_COL).alias("train_rows"))
    eligible_brands = materialize(
        train_counts.filter(col("train_rows") >= min_train_rows)
    )
    categorical_cols = [name for name in policy.CATEGORICAL_FEATURES if name != "brand"]
    cells = cells.join(eligible_brands, "brand", "semi")
    fit_kwargs = {
        "numbers": policy.NUMERIC_FEATURES,
        "penalty": policy.GLM_PENALTY,
        "by": "brand",
    }
    fit = fit_linear(
        cells, "gamma", col(LABEL_COL), col(WEIGHT_COL), categorical_cols, **fit_kwargs
    )
    coefficients = fit.require_convergence().coefficients.drop("weight")
    terms = (
        Warehouse.at(spark, output_dir)
        .table("brand_coefficients")
        .replace(coefficients)
    )

    test_metrics = (
        rate_claims(filter_split(claims, "test"), terms, ["brand"], categorical_cols)
        .groupBy("brand")
        .agg(
            count("*").alias("test_rows"),
            rmse(policy.COST_COLUMN, "rated_cost").alias("rmse"),
            mae(policy.COST_COLUMN, "rated_cost").alias("mae"),
        )
    )
    intercepts = terms.filter(col("feature") == INTERCEPT).select(
        "brand", col("coefficient").alias("intercept")
    )
    report = (
        eligible_brands.join(intercepts, "brand")
        .join(test_metrics, "brand", "left")
        .fillna({"test_rows": 0})
    )
    return report.select("brand", "train_rows", "test_rows", "intercept", "rmse", "mae")
