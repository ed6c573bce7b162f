"""Cross-validation and out-of-time backtesting for the cost models."""

import operator
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import greatest, lit, year

from claimscope.functions.draws import hash_bucket
from claimscope.models.cells import get_trainable_claims
from claimscope.models.severity import STANDARD_TRAINERS
from claimscope.models.validation import FOLD_COLUMN, evaluate_folds
from claimscope.sources.tables import load, create_small_dataframe


def cross_validate_models(
    spark: SparkSession, source: str, folds: int = 5
) -> DataFrame:
    """Run k-fold cross-validation on the Gamma GLM and the GBT model.

    ``is_winner`` marks all rows of the model with the lower mean RMSE; ties go to the GLM. The variation
    across folds shows how reliable a single holdout is.
    """
    claims = get_trainable_claims(load(spark, source, "claims")).withColumn(
        FOLD_COLUMN, hash_bucket("claim_id", folds)
    )
    results = evaluate_folds(claims, range(folds), operator.ne, list(STANDARD_TRAINERS))
    best_kind = min(
        STANDARD_TRAINERS,
        key=lambda kind: sum(row.rmse for row in results if row.model == kind),
    )
    get_output_fields = operator.itemgetter(
        "model", FOLD_COLUMN, "test_rows", "rmse", "mae", "baseline_rmse"
    )
    return create_small_dataframe(
        spark,
        sorted((*get_output_fields(row), row.model == best_kind) for row in results),
        "model string, fold int, test_rows bigint, rmse double, mae double, baseline_rmse double, is_winner boolean",
    )


def out_of_time_backtest(
    spark: SparkSession, source: str, years: Sequence[int] = (2023, 2024, 2025)
) -> DataFrame:
    """For each test year, fit the GBT model on all earlier claims and evaluate it on that year's claims.

    A random holdout hides the inflation and claim mix drift that a model faces in production.
    Here they show up as a ``predicted_total`` that lags ``actual_total``.
    """
    incident_year = year("incident_date")
    claims = get_trainable_claims(load(spark, source, "claims")).filter(
        incident_year <= max(years)
    )
    # Years before the first test year are only used for training, so they share one fold.
    claims = claims.withColumn(
        FOLD_COLUMN, greatest(incident_year, lit(min(years) - 1))
    )
    metric_columns = [
        "train_rows",
        "test_rows",
        "rmse",
        "mae",
        "baseline_rmse",
        "actual_total",
        "predicted_total",
    ]
    results = evaluate_folds(claims, years, operator.lt, ["gbt"])
    return create_small_dataframe(
        spark,
        sorted(map(operator.itemgetter(FOLD_COLUMN, *metric_columns), results)),
        "test_year int, train_rows bigint, test_rows bigint, rmse double, mae double, baseline_rmse double, "
        "actual_total double, predicted_total double",
    )
