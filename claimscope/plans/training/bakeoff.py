"""Comparison of the Gamma GLM and gradient-boosted trees on the standard holdout."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from claimscope import policy
from claimscope.functions.numeric import floor_to_multiple, weighted_mean
from claimscope.models.cells import LABEL_COL, WEIGHT_COL, cell_rmse
from claimscope.models.holdout import Holdout, filter_split
from claimscope.models.severity import FittedModel
from claimscope.operators.comparison import compare_models
from claimscope.operators.lift import sort_by_decile, lift_table
from claimscope.sources.scratch import materialize
from claimscope.sources.stored import Warehouse
from claimscope.sources.tables import load, create_small_dataframe

log = logging.getLogger(__name__)

LIFT_TABLE = "bakeoff_lift"
SUMMARY_TABLE = "bakeoff_summary"


def model_bakeoff_lift(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Fit both cost models and return the decile lift table of the one with the lower holdout RMSE.

    A steep rise in actual cost from decile 1 to 10 shows that the model separates shock losses from routine
    claims at first notice of loss. The GLM is the baseline and wins ties. Overwrites ``bakeoff_lift`` and
    ``bakeoff_summary``, which holds each model's error metrics and the unusable, training and test claim counts.
    """
    claims = load(spark, source, "claims")
    holdout = Holdout.of_claims(claims)
    return run_bakeoff(
        holdout,
        holdout.fit_standard_models(),
        claims.count(),
        Warehouse.at(spark, output_dir),
    )


def run_bakeoff(
    holdout: Holdout,
    models: Mapping[str, FittedModel],
    total_count: int,
    warehouse: Warehouse,
) -> DataFrame:
    """Evaluate fitted models on a holdout drawn from ``total_count`` claims and write the summary and lift tables."""
    scored = materialize(holdout.test_predictions(models))
    results = compare_models(scored, {name: name for name in models}).collect()
    if not results:
        raise ValueError("There are no usable test claims to compare the models on")
    winner = next(row.model for row in results if row.is_winner)

    train_count = holdout.training.claims
    test_count = results[0].claims
    unusable_count = total_count - train_count - test_count
    log.info(
        "%d training, %d test and %d unusable claims",
        train_count,
        test_count,
        unusable_count,
    )
    for row in results:
        log.info(
            "%s: RMSE %.2f, MAE %.2f%s",
            row.model,
            row.rmse,
            row.mae,
            ", the winner" if row.is_winner else "",
        )
    summary = create_small_dataframe(
        warehouse.spark,
        [
            (
                row.model,
                row.rmse,
                row.mae,
                row.is_winner,
                unusable_count,
                train_count,
                test_count,
            )
            for row in results
        ],
        "model string, rmse double, mae double, is_winner boolean, "
        "unusable_claims bigint, train_claims bigint, test_claims bigint",
    )
    warehouse.table(SUMMARY_TABLE).replace(summary)

    lift = lift_table(scored, score=winner).select(
        "decile",
        "claims",
        "avg_predicted_cost",
        "avg_actual_cost",
        lit(winner).alias("winner"),
        *(
            lit(row[metric]).alias(f"{row.model}_{metric}")
            for row in results
            for metric in ("rmse", "mae")
        ),
    )
    return sort_by_decile(warehouse.table(LIFT_TABLE).replace(sort_by_decile(lift)))


def holdout_predictions(spark: SparkSession, source: str) -> DataFrame:
    """Predict the cost of every test claim with both models, for claim-level analysis."""
    holdout = Holdout.of_claims(load(spark, source, "claims"))
    models = holdout.fit_standard_models()
    return holdout.test_predictions(
        {f"{name}_prediction": model for name, model in models.items()}
    )


def bakeoff_by_segment(spark: SparkSession, source: str) -> DataFrame:
    """Compare the two models' test errors by claim type and store age band.

    The GLM applies one store age effect to all claim types and is constrained by regularization, while the trees
    can fit a separate curve per type. ``error_saved`` is the trees' reduction in squared error for a segment.
    Its largest values show where they outperform the GLM, and it sums to the overall gap in squared error.
    """
    holdout = Holdout.of_claims(load(spark, source, "claims"))
    models = holdout.fit_standard_models()
    cells = filter_split(holdout.cells, "test")
    for name, model in models.items():
        cells = model.predict(cells, name)
    segment_metrics = cells.groupBy(
        "claim_type",
        floor_to_multiple("store_age_years", policy.AGE_BAND_YEARS).alias("age_band"),
    ).agg(
        F.sum(WEIGHT_COL).alias("claims"),
        weighted_mean(LABEL_COL, WEIGHT_COL).alias("mean_cost"),
        *(weighted_mean(name, WEIGHT_COL).alias(f"{name}_mean") for name in models),
        *(cell_rmse(name).alias(f"{name}_rmse") for name in models),
    )
    return segment_metrics.withColumn(
        "error_saved", col("claims") * (col("glm_rmse") ** 2 - col("gbt_rmse") ** 2)
    )
