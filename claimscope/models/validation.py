"""Cross-validation: refit models on the training folds and evaluate them on each test fold."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from claimscope import policy
from claimscope.execution import run_concurrently
from claimscope.functions.metrics import mae, rmse
from claimscope.models.cells import TrainingSet, aggregate_cells
from claimscope.models.severity import STANDARD_TRAINERS
from claimscope.operators.comparison import unpivot_predictions
from claimscope.operators.joins import null_safe_join
from claimscope.sources.scratch import materialize

FOLD_COLUMN = "part"


def evaluate_folds(
    claims: DataFrame,
    test_folds: Sequence[int],
    is_train_fold: Callable[[int, int], bool],
    model_types: Sequence[str],
) -> list[Row]:
    """Compute error metrics for each model type on every test fold that has both training and test claims.

    ``claims`` must be valid for modelling and have a small integer fold ID in ``part``.
    ``is_train_fold(fold, test_fold)`` returns whether a fold may be used for training. The encoding is refitted
    for each test fold to prevent data leakage. Claims are scanned twice regardless of the number of models:
    once to aggregate them into cells, and once to join them to the cell predictions.
    """
    spark = claims.sparkSession
    cells_df = aggregate_cells(claims, [FOLD_COLUMN, *policy.PREDICTORS])
    folds = [
        row[FOLD_COLUMN] for row in cells_df.select(FOLD_COLUMN).distinct().collect()
    ]
    train_folds = {
        test_fold: [fold for fold in folds if is_train_fold(fold, test_fold)]
        for test_fold in test_folds
        if test_fold in folds
    }

    def predict_fold(test_fold: int) -> DataFrame:
        training = TrainingSet.of(
            cells_df.filter(col(FOLD_COLUMN).isin(train_folds[test_fold]))
        )
        models = run_concurrently(
            spark,
            lambda model_type: STANDARD_TRAINERS[model_type](training),
            model_types,
        )
        test_df = cells_df.filter(col(FOLD_COLUMN) == test_fold)
        for model in models:
            test_df = model.predict(test_df, model.kind)
        train_stats = [
            lit(training.claims).alias("train_rows"),
            lit(training.mean_label).alias("baseline"),
        ]
        return test_df.select(
            FOLD_COLUMN, *policy.PREDICTORS, *train_stats, *model_types
        )

    predictions = run_concurrently(
        spark,
        predict_fold,
        [test_fold for test_fold, train_ids in train_folds.items() if train_ids],
    )
    if not predictions:
        return []
    scored_df = null_safe_join(
        claims,
        materialize(reduce(DataFrame.unionByName, predictions)),
        [FOLD_COLUMN, *policy.PREDICTORS],
    )
    scored_df = scored_df.select(
        FOLD_COLUMN, "train_rows", "baseline", policy.COST_COLUMN, *model_types
    )
    return (
        unpivot_predictions(
            scored_df, {model_type: model_type for model_type in model_types}
        )
        .groupBy("model", FOLD_COLUMN, "train_rows")
        .agg(
            count("*").alias("test_rows"),
            rmse(policy.COST_COLUMN, "prediction").alias("rmse"),
            mae(policy.COST_COLUMN, "prediction").alias("mae"),
            rmse(policy.COST_COLUMN, "baseline").alias("baseline_rmse"),
            F.sum(policy.COST_COLUMN).alias("actual_total"),
            F.sum("prediction").alias("predicted_total"),
        )
        .collect()
    )
