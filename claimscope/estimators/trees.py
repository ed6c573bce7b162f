"""MLlib gradient-boosted trees with feature bundling, so compute cost does not grow with vocabulary size.

MLlib bins every feature of every row, including zeros. The indicators in a one-hot block are mutually exclusive, so
many can share one input. The most frequent categories keep a dedicated input each, and a block with no other
categories yields exactly the same trees as plain one-hot encoding. The rest are target-encoded into one bundled input:
each gets a bin (``grade``) based on how far its mean training label is from the global mean. Unseen categories and
those whose difference is not significant get the neutral bin. Otherwise the trees would waste depth overfitting
categories that contain a single claim.
"""

import math
from functools import reduce
from typing import Any, NamedTuple, Self

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import TypeConverters
from pyspark.ml.param.shared import HasMaxIter, HasSeed
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import cbrt, ceil, col, count, expr, isnotnull, signum, when

from claimscope import policy
from claimscope.estimators.base import (
    LABEL_COL,
    WEIGHT_COL,
    FittedStage,
    RegressorParams,
    ParamsOnlyStage,
    make_param,
)
from claimscope.functions.numeric import weighted_mean
from claimscope.operators.layout import OneHotBlock, Layout, temp_column_name
from claimscope.sources.scratch import checkpoint, materialize

# Features and prediction columns of the underlying MLlib model.
TREE_INPUTS = "_tree_inputs"
TREE_SUM = "_tree_sum"

CELLS_PER_TASK = 10_000

# Bins range from 0 to 30 to fit within MLlib's 32 bins. They are finest about one standard deviation from the mean,
# where each boundary is 1.5 times the previous one. The outermost bins start at 50 standard deviations.
NEUTRAL_BIN = 15
NUM_BINS = 2 * NEUTRAL_BIN + 1


class TreeInput(NamedTuple):
    """A tree input feature: an 'indicator' or 'number' at index ``slot`` of the feature vector, or a 'bundle'."""

    feature: str
    kind: str
    slot: int | None
    sql: str


def build_tree_inputs(layout: Layout, max_one_hot: int) -> list[TreeInput]:
    """Return the tree inputs in order. Their SQL references the temporary index, grade and value columns."""
    inputs = []
    for block in layout.blocks:
        for i, slot in enumerate(block.slots[:max_one_hot]):
            inputs.append(
                TreeInput(
                    block.name,
                    "indicator",
                    slot,
                    f"double({block.index_column} <=> {i})",
                )
            )
        if block.width > max_one_hot:
            bin_col = temp_column_name(block.name, "grade")
            inputs.append(
                TreeInput(
                    block.name, "bundle", None, f"coalesce({bin_col}, {NEUTRAL_BIN}D)"
                )
            )
    numeric_slots = enumerate(layout.numbers, layout.first_number)
    return inputs + [
        TreeInput(name, "number", slot, temp_column_name(name, "value"))
        for slot, name in numeric_slots
    ]


class _TreeParams(RegressorParams, HasMaxIter, HasSeed):
    maxDepth = make_param(
        "maxDepth", "the most splits from a tree's root to a leaf", TypeConverters.toInt
    )
    ownInputs = make_param(
        "ownInputs",
        "how many categories of a block stay out of its bundle",
        TypeConverters.toInt,
    )

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(
            maxIter=policy.GBT_MAX_ITER,
            maxDepth=policy.GBT_MAX_DEPTH,
            seed=policy.SEED,
            ownInputs=64,
        )

    def _bundled(
        self, unpacked_df: DataFrame, layout: Layout, bins_df: DataFrame | None
    ) -> DataFrame:
        """Add the ``TREE_INPUTS`` vector and the temporary columns used to build it."""
        max_one_hot = self.getOrDefault(self.ownInputs)
        for block in layout.blocks:
            if block.width > max_one_hot:
                unpacked_df = block.attach(
                    unpacked_df, bins_df, "grade", temp_column_name(block.name, "grade")
                )
        numeric_exprs = (
            f"coalesce(get(_values, int(array_position(_indices, {slot})) - 1), 0D) AS {temp_column_name(name, 'value')}"
            for slot, name in enumerate(layout.numbers, layout.first_number)
        )
        inputs = expr(
            f"array({', '.join(tree_input.sql for tree_input in build_tree_inputs(layout, max_one_hot))})"
        )
        return unpacked_df.selectExpr("*", *numeric_exprs).withColumn(
            TREE_INPUTS, array_to_vector(inputs)
        )


class BundledTrees(ParamsOnlyStage, Estimator, _TreeParams):
    """Gradient-boosted regressor with ``maxIter`` trees and squared loss. Predictions may be zero or negative."""

    def _fit(self, dataset: DataFrame) -> "BundledTreesModel":
        layout, cells = Layout.of(dataset, self.getFeaturesCol()), self.cells_of(
            dataset
        )
        num_cells, global_mean = cells.agg(
            count("*"), weighted_mean(LABEL_COL, WEIGHT_COL)
        ).first()
        if not num_cells or math.isnan(global_mean):
            raise ValueError(
                "Every label must be finite"
                if num_cells
                else "There are no usable claims to train on"
            )
        cells, max_one_hot = layout.unpack(cells), self.getOrDefault(self.ownInputs)
        bin_dfs = [
            _bin_categories(cells, global_mean, block, max_one_hot)
            for block in layout.blocks
            if block.width > max_one_hot
        ]
        bins_df = (
            materialize(reduce(lambda left, right: left.union(right), bin_dfs))
            if bin_dfs
            else None
        )

        # Split thresholds come from a seeded sample, so reproducibility needs deterministic partitioning and row order.
        train_df = self._bundled(cells, layout, bins_df).select(
            "_indices", "_values", TREE_INPUTS, LABEL_COL, WEIGHT_COL
        )
        train_df = train_df.repartition(
            math.ceil(num_cells / CELLS_PER_TASK), "_indices", "_values"
        )
        train_df = train_df.sortWithinPartitions("_indices", "_values").drop(
            "_indices", "_values"
        )
        train_df = train_df.withMetadata(
            TREE_INPUTS,
            _build_ml_metadata(build_tree_inputs(layout, max_one_hot), num_cells),
        )
        hyperparams = {
            name: self.getOrDefault(name) for name in ("maxIter", "maxDepth", "seed")
        }
        columns = {
            "featuresCol": TREE_INPUTS,
            "labelCol": LABEL_COL,
            "weightCol": WEIGHT_COL,
            "predictionCol": TREE_SUM,
        }
        booster = GBTRegressor(**hyperparams, **columns).fit(checkpoint(train_df))
        return self._copyValues(BundledTreesModel(layout, bins_df, booster))


class BundledTreesModel(FittedStage, Model, _TreeParams):
    """A fitted MLlib ``booster`` plus ``grades``, the non-neutral bins by ``slot`` (None if no block is bundled)."""

    def __init__(
        self, layout: Layout, bins_df: DataFrame | None, booster: GBTRegressionModel
    ):
        super().__init__()
        self.layout = layout
        self.grades = bins_df
        self.booster = booster

    @property
    def inputs(self) -> list[TreeInput]:
        return build_tree_inputs(self.layout, self.getOrDefault(self.ownInputs))

    def errors_by_trees(self, cells: DataFrame) -> list[float]:
        """Return the weighted MSE against the mean labels of encoded cells after each boosting iteration."""
        df = self._bundled(
            self.layout.unpack(cells, self.getFeaturesCol()), self.layout, self.grades
        )
        return self.booster.evaluateEachIteration(
            df.select(TREE_INPUTS, LABEL_COL, WEIGHT_COL), "squared"
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        df = self._bundled(
            self.layout.unpack(dataset, self.getFeaturesCol()), self.layout, self.grades
        )
        df = self.booster.transform(df)
        predictions_df = df.withColumn(
            self.getPredictionCol(), when(isnotnull("_indices"), col(TREE_SUM))
        )
        return predictions_df.drop(*df.columns[len(dataset.columns) :])

    def save_state(self, spark: SparkSession, path: str) -> dict[str, Any]:
        self.booster.write().session(spark).save(f"{path}/booster")
        if self.grades is not None:
            self.grades.write.parquet(f"{path}/grades")
        return {"layout": self.layout.to_json(), "has_grades": self.grades is not None}

    @classmethod
    def load_state(cls, spark: SparkSession, path: str, state: dict[str, Any]) -> Self:
        bins_df = (
            spark.read.schema("slot int, grade double").parquet(f"{path}/grades")
            if state["has_grades"]
            else None
        )
        booster = GBTRegressionModel.read().session(spark).load(f"{path}/booster")
        return cls(Layout.from_json(state["layout"]), bins_df, booster)


def _bin_categories(
    cells: DataFrame, global_mean: float, block: OneHotBlock, max_one_hot: int
) -> DataFrame:
    """Return the bin (``grade``) of each bundled ``slot`` whose mean differs significantly from the global mean.

    With k categories, chance alone produces differences of up to sqrt(2 ln k) standard errors. Noise is estimated
    as the within-category variance, smoothed by adding one cell's share of the total variation per category.
    """
    residual = col(LABEL_COL) - global_mean
    slot = (col(block.index_column) + block.start).alias("slot")
    aggs = [
        count("*").alias("cells"),
        F.sum(WEIGHT_COL).alias("weight"),
        F.sum(col(WEIGHT_COL) * residual**2).alias("squares"),
    ]
    stats_df = materialize(
        cells.groupBy(slot).agg(weighted_mean(residual, WEIGHT_COL).alias("gap"), *aggs)
    )
    bundled_df = stats_df.filter(col("slot") >= block.start + max_one_hot)
    ss_per_cell, variance = stats_df.selectExpr(
        "sum(squares) / sum(cells)", "sum(squares) / sum(weight)"
    ).first()
    num_categories, num_cells, ss_within = bundled_df.selectExpr(
        "count(*)", "sum(cells)", "sum(squares - weight * gap * gap)"
    ).first()
    noise_var = (max(ss_within or 0.0, 0.0) + num_categories * ss_per_cell) / (
        num_cells or 1
    )
    mean_diff = col("gap")
    significant_df = bundled_df.filter(
        col("weight") * mean_diff**2 > 2 * math.log(num_categories or 1) * noise_var
    )
    scaled_diff = cbrt(mean_diff**2 / variance)
    bin_offset = ceil(NEUTRAL_BIN * scaled_diff / (1 + scaled_diff))
    return significant_df.select(
        "slot", (NEUTRAL_BIN + signum(mean_diff) * bin_offset).alias("grade")
    )


def _build_ml_metadata(inputs: list[TreeInput], num_cells: int) -> dict:
    """Build ML attribute metadata. Marking an input as categorical lets MLlib split on even its rarest value.

    MLlib rejects categorical inputs with more values than rows. Those stay numeric, as so few rows are not sampled.
    """
    attrs = {}
    for i, tree_input in enumerate(inputs):
        if tree_input.kind == "indicator" and num_cells >= 2:
            attrs.setdefault("binary", []).append({"idx": i})
        elif tree_input.kind == "bundle" and num_cells >= NUM_BINS:
            attrs.setdefault("nominal", []).append({"idx": i, "num_vals": NUM_BINS})
        else:
            attrs.setdefault("numeric", []).append({"idx": i})
    return {"ml_attr": {"attrs": attrs, "num_attrs": len(inputs)}}
