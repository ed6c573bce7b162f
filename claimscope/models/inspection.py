"""Model inspection: error by tree count, feature importance, partial dependence and Shapley values."""

from collections.abc import Mapping, Sequence
from math import comb, sqrt
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_get,
    col,
    desc,
    explode,
    get,
    lit,
    sequence,
    struct,
    when,
)

from claimscope import policy
from claimscope.functions.columns import array_literal
from claimscope.functions.metrics import squared_error
from claimscope.functions.numeric import weighted_mean
from claimscope.models.cells import LABEL_COL, WEIGHT_COL, TrainingSet
from claimscope.models.severity import FittedModel


def rmse_by_tree_count(model: FittedModel, cells: DataFrame) -> list[float | None]:
    """Return the claim-level RMSE using the first 1, 2, ... trees. Every entry is None if ``cells`` is empty."""
    within_cell_variance = cells.agg(weighted_mean("variance", WEIGHT_COL)).first()[0]
    if within_cell_variance is None:
        return [None] * model.max_iter
    return [
        sqrt(within_cell_variance + mse)
        for mse in model.regressor.errors_by_trees(model.encoding.fields(cells))
    ]


def feature_importance(model: FittedModel, training: TrainingSet) -> dict[str, float]:
    """Return each predictor's fraction of the squared error reduction, or all zeros if the trees never split.

    MLlib's built-in importance overweights later trees, which are fitted to doubled residuals and then shrunk.
    This function weights each tree by its actual reduction in training error.
    """
    baseline_mse = training.cells.agg(
        weighted_mean(squared_error(LABEL_COL, lit(model.baseline)), WEIGHT_COL)
    ).first()[0]
    errors = [baseline_mse, *model.regressor.errors_by_trees(training.rows)]
    tree_gains = np.maximum(-np.diff(errors), 0.0)
    input_gains = tree_gains @ np.array(
        [tree.featureImportances.toArray() for tree in model.regressor.booster.trees]
    )
    importances = dict.fromkeys(model.encoding.layout.predictors, 0.0)
    for tree_input, gain in zip(model.regressor.inputs, input_gains):
        importances[tree_input.feature] += (
            float(gain / input_gains.sum()) if gain else 0.0
        )
    return importances


def partial_dependence(
    model: FittedModel,
    cells: DataFrame,
    predictor: str,
    values: Sequence[int],
    by: Sequence[str],
) -> DataFrame:
    """Compute the claim-weighted ``mean_prediction`` per group with an integer predictor set to each of ``values``."""
    other_predictors = [name for name in policy.PREDICTORS if name != predictor]
    grouped = cells.groupBy(*other_predictors).agg(F.sum(WEIGHT_COL).alias(WEIGHT_COL))
    grid = grouped.withColumn(predictor, explode(array_literal(values, "int")))
    predictions = model.predict(grid)
    return predictions.groupBy(*by, predictor).agg(
        weighted_mean("prediction", WEIGHT_COL).alias("mean_prediction")
    )


def get_baseline_profile(cells: DataFrame) -> dict[str, Any]:
    """Return the most frequent combination of predictor values."""
    return (
        cells.orderBy(desc(WEIGHT_COL), *policy.PREDICTORS)
        .select(*policy.PREDICTORS)
        .first()
        .asDict()
    )


def shapley_values(
    model: FittedModel, profiles: DataFrame, baseline_profile: Mapping[str, Any]
) -> DataFrame:
    """Attribute the difference between each profile's prediction and the baseline profile's to the predictors.

    ``profiles`` holds distinct predictor combinations. The result adds ``typical_prediction`` and one
    ``<predictor>_contribution`` column per predictor. The Shapley values are exact: each profile is scored for all
    64 coalitions, with absent predictors set to their baseline values, so the contributions sum to the difference.
    """
    predictors = policy.PREDICTORS
    num_predictors = len(policy.PREDICTORS)
    in_coalition = {
        name: bit_get("_mixture", lit(bit)) == 1 for bit, name in enumerate(predictors)
    }
    coalition_mask = explode(sequence(lit(0), lit(2**num_predictors - 1))).alias(
        "_mixture"
    )
    coalitions = profiles.select(
        struct(*predictors).alias("_profile"), coalition_mask
    ).withColumns(
        {
            name: when(in_coalition[name], col("_profile")[name]).otherwise(
                baseline_profile[name]
            )
            for name in predictors
        }
    )

    # A coalition's prediction is added for predictors it includes and subtracted for those it excludes. In both
    # cases the Shapley weight depends on the number of other predictors in the coalition.
    weights = array_literal(
        [
            1 / (num_predictors * comb(num_predictors - 1, k))
            for k in range(num_predictors)
        ],
        "double",
    )
    coalition_size = bit_count("_mixture")

    def sum_contribution(name: str) -> Column:
        weight = when(in_coalition[name], get(weights, coalition_size - 1)).otherwise(
            -get(weights, coalition_size)
        )
        return F.sum(weight * col("prediction")).alias(f"{name}_contribution")

    baseline_prediction = F.max(when(col("_mixture") == 0, col("prediction"))).alias(
        "typical_prediction"
    )
    predictions = model.predict(coalitions)
    contributions = predictions.groupBy("_profile").agg(
        baseline_prediction, *map(sum_contribution, predictors)
    )
    return contributions.select("_profile.*", *contributions.columns[1:])
