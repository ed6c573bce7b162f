"""Hyperparameter tuning and model inspection for gradient-boosted trees (GBT)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from claimscope import policy
from claimscope.execution import run_concurrently
from claimscope.functions.numeric import weighted_mean
from claimscope.models.cells import (
    LABEL_COL,
    WEIGHT_COL,
    TrainingSet,
    cell_rmse,
    aggregate_cells,
    get_trainable_claims,
)
from claimscope.models.holdout import Holdout, filter_split
from claimscope.models.inspection import (
    feature_importance,
    partial_dependence,
    rmse_by_tree_count,
)
from claimscope.models.registry import EMPTY_METRICS, ModelRegistry, Run, utc_now
from claimscope.models.severity import fit_gbt
from claimscope.models.tree_table import predict_from_table, build_tree_table
from claimscope.sources.scratch import materialize
from claimscope.sources.stored import Warehouse
from claimscope.sources.tables import load, create_small_dataframe

TUNING_SHARES = {"train": 0.6, "validation": 0.2, "test": 0.2}


def gbt_learning_curve(
    spark: SparkSession, source: str, max_iter: int = policy.GBT_MAX_ITER
) -> DataFrame:
    """Return the training and test RMSE after each boosting iteration, for choosing the number of trees.

    Once the test error starts rising, additional trees overfit. ``baseline_rmse`` is the error of always
    predicting the mean. The whole curve is computed from a single fit.
    """
    holdout = Holdout.of_claims(load(spark, source, "claims"))
    model = fit_gbt(holdout.training, max_iter)
    train_rmse, test_rmse = run_concurrently(
        spark,
        lambda split: rmse_by_tree_count(model, filter_split(holdout.cells, split)),
        ["train", "test"],
    )
    baseline_rmse = (
        filter_split(holdout.cells, "test")
        .agg(cell_rmse(lit(model.baseline)))
        .first()[0]
    )
    best_index = test_rmse.index(min(test_rmse)) if baseline_rmse is not None else None
    return create_small_dataframe(
        spark,
        [
            (i + 1, train_rmse[i], test_rmse[i], baseline_rmse, i == best_index)
            for i in range(max_iter)
        ],
        "trees int, train_rmse double, test_rmse double, baseline_rmse double, is_best boolean",
    )


def tune_gbt(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    depths: Sequence[int] = (3, 5, 7),
    tree_counts: Sequence[int] = (10, 20),
    model_name: str = policy.PRODUCTION_MODEL,
) -> DataFrame:
    """Grid-search tree depth and count on a validation set, then evaluate only the best model on the test set.

    Ties go to the simpler model. A smaller ensemble is a prefix of a larger one, so each depth is fitted once. Every
    candidate is logged in ``model_runs`` with its ``validation_rmse``. Only the best one has test ``metrics``,
    and it is registered as a new version of ``model_name`` without being promoted.
    """
    started_at = utc_now()
    holdout = Holdout.of_claims(load(spark, source, "claims"), TUNING_SHARES)
    training = holdout.training
    validation = filter_split(holdout.cells, "validation")
    validation_rows, baseline_rmse = validation.agg(
        F.sum(WEIGHT_COL), cell_rmse(lit(training.mean_label))
    ).first()
    if not validation_rows:
        raise ValueError("There are no usable validation claims to choose on")

    models = dict(
        zip(
            depths,
            run_concurrently(
                spark, lambda depth: fit_gbt(training, max(tree_counts), depth), depths
            ),
        )
    )
    rmse_curves = dict(
        zip(
            depths,
            run_concurrently(
                spark,
                lambda depth: rmse_by_tree_count(models[depth], validation),
                depths,
            ),
        )
    )
    rmse_by_params = {
        (depth, num_trees): rmse_curves[depth][num_trees - 1]
        for depth in sorted(depths)
        for num_trees in sorted(tree_counts)
    }
    best_params = best_depth, best_num_trees = min(
        rmse_by_params, key=rmse_by_params.get
    )
    best_model = (
        models[best_depth]
        if best_num_trees == max(tree_counts)
        else fit_gbt(training, best_num_trees, best_depth)
    )
    (test_metrics,) = holdout.test_errors(best_model)

    runs = {
        (depth, num_trees): Run(
            f"gbt_depth_{depth}_trees_{num_trees}",
            started_at,
            best_model.kind,
            num_trees,
            depth,
            training.claims,
            test_metrics if (depth, num_trees) == best_params else EMPTY_METRICS,
            rmse,
        )
        for (depth, num_trees), rmse in rmse_by_params.items()
    }
    registry = ModelRegistry(Warehouse.at(spark, output_dir))
    registry.record([run for params, run in runs.items() if params != best_params])
    registry.register(model_name, best_model, runs[best_params])
    row_counts = (training.claims, validation_rows)
    return create_small_dataframe(
        spark,
        [
            (
                *params,
                *row_counts,
                rmse,
                baseline_rmse,
                params == best_params,
                test_metrics.rmse if params == best_params else None,
            )
            for params, rmse in rmse_by_params.items()
        ],
        "max_depth int, max_iter int, train_rows bigint, validation_rows bigint, validation_rmse double, "
        "baseline_rmse double, is_best boolean, test_rmse double",
    )


def gbt_feature_importance(spark: SparkSession, source: str) -> DataFrame:
    """Rank the six predictors by their share of the model's total reduction in squared error.

    The model is fitted on all trainable claims, and importance is summed over the categories of each predictor.
    """
    training = TrainingSet.of(
        aggregate_cells(get_trainable_claims(load(spark, source, "claims")))
    )
    importances = feature_importance(fit_gbt(training), training)
    ranked_features = sorted(importances, key=lambda name: (-importances[name], name))
    rows = [
        (name, importances[name], rank) for rank, name in enumerate(ranked_features, 1)
    ]
    return create_small_dataframe(
        spark, rows, "feature string, importance double, importance_rank int"
    )


def publish_gbt_trees(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Replace ``gbt_trees`` with the GBT model's splits and leaves, for auditing and for scoring in plain SQL.

    The root of a tree is node 1. From node n a claim goes to 2n + 1 if its ``feature`` is in ``categories`` or
    exceeds ``threshold``, and otherwise to 2n. Its prediction is the sum of the leaf values it reaches. The job
    fails unless scoring from the stored table alone reproduces the model's prediction for every test claim.
    """
    holdout = Holdout.of_claims(load(spark, source, "claims"))
    model = fit_gbt(holdout.training)
    stored_trees = (
        Warehouse.at(spark, output_dir)
        .table("gbt_trees")
        .replace(build_tree_table(model).coalesce(1))
    )
    model_predictions = materialize(
        model.predict(
            filter_split(holdout.cells, "test").select(*holdout.predictors), "fitted"
        )
    )
    is_within_tolerance = F.abs(col("prediction") - col("fitted")) <= 1e-9 * (
        F.abs("fitted") + model.baseline
    )
    if (
        predict_from_table(model_predictions, stored_trees)
        .filter(is_within_tolerance)
        .count()
        != model_predictions.count()
    ):
        raise ArithmeticError("The stored trees do not predict as the fitted ones")
    return stored_trees


def store_age_effects(
    spark: SparkSession,
    source: str,
    ages: Sequence[int] = (0, 5, 10, 15, 19),
    min_claims: int = 100,
) -> DataFrame:
    """Compute the partial dependence of GBT-predicted cost on store age for each claim type.

    All claims of a type are scored with the store age set to each value in turn, which controls for
    differences in brand, region and season. The result shows where refitting old stores would pay off.
    """
    cells = aggregate_cells(get_trainable_claims(load(spark, source, "claims")))
    model = fit_gbt(TrainingSet.of(cells))
    claim_type_stats = cells.groupBy("claim_type").agg(
        F.sum(WEIGHT_COL).alias("claims"),
        weighted_mean(LABEL_COL, WEIGHT_COL).alias("mean_cost"),
    )
    effects = partial_dependence(
        model, cells, "store_age_years", ages, by=["claim_type"]
    )
    return effects.join(
        claim_type_stats.filter(col("claims") >= min_claims), "claim_type"
    ).select(
        "claim_type",
        col("store_age_years").alias("store_age"),
        "claims",
        "mean_cost",
        "mean_prediction",
    )
