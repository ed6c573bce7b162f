"""Aggregate claims into cells (groups with identical predictor values) for training.

Generalised linear models and squared-loss trees depend on such a group only through its row count and
mean label, so fitting one weighted row per cell gives the same model as fitting individual claims.
The claims are scanned once, with partial aggregation before the shuffle. The roughly 100 passes of a fit
then run over the cells, whose count depends on predictor cardinality rather than on the number of claims.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, sqrt, var_pop

from claimscope import policy
from claimscope.estimators.base import LABEL_COL, WEIGHT_COL
from claimscope.functions.metrics import squared_error
from claimscope.functions.numeric import is_positive, weighted_mean
from claimscope.operators.features import Encoding, calendar_features, fit_features
from claimscope.operators.layout import FEATURES
from claimscope.sources.scratch import materialize

# Aggregate columns produced by ``aggregate_cells``.
CELL_COLUMNS = (WEIGHT_COL, LABEL_COL, "variance", "lowest", "highest")


def is_trainable() -> Column:
    """Match claims with a positive cost (needed by Gamma models) and a store age (needed by the feature vector)."""
    return is_positive(policy.COST_COLUMN) & col("store_age_years").isNotNull()


def get_trainable_claims(claims: DataFrame) -> DataFrame:
    """Filter to claims that can train a cost model and add their calendar features."""
    return calendar_features(claims.filter(is_trainable()))


def aggregate_cells(
    claims: DataFrame,
    group_cols: Sequence[str] = policy.PREDICTORS,
    label: str = policy.COST_COLUMN,
) -> DataFrame:
    """Group by ``group_cols`` and compute each cell's claim count and label mean, variance, minimum and maximum."""
    return materialize(
        claims.groupBy(*group_cols).agg(
            count("*").alias(WEIGHT_COL),
            avg(label).alias(LABEL_COL),
            var_pop(label).alias("variance"),
            F.min(label).alias("lowest"),
            F.max(label).alias("highest"),
        )
    )


def cell_rmse(prediction: Column | str) -> Column:
    """Compute claim-level RMSE from the within-cell variance plus the squared error of each cell's mean."""
    return sqrt(
        weighted_mean(
            col("variance") + squared_error(LABEL_COL, prediction), WEIGHT_COL
        )
    )


@dataclass(frozen=True)
class TrainingSet:
    """Training cells, one per predictor combination, with the total claim count and overall mean label."""

    encoding: Encoding
    cells: DataFrame
    claims: int
    mean_label: float

    @classmethod
    def of(cls, cells: DataFrame, encoding: Encoding | None = None) -> "TrainingSet":
        """Build a training set from raw or encoded cells, fitting the default encoding on them if none is given."""
        claim_count, mean_label = cells.agg(
            F.sum(WEIGHT_COL), weighted_mean(LABEL_COL, WEIGHT_COL)
        ).first()
        if not claim_count:
            raise ValueError("There are no usable claims to train on")
        return cls(
            encoding or fit_features(cells, weight=WEIGHT_COL),
            cells,
            claim_count,
            mean_label,
        )

    @property
    def rows(self) -> DataFrame:
        """The cells as the features, label and weight columns that this library's estimators expect."""
        encoded = (
            self.cells
            if self.encoding.has_encoded(self.cells)
            else self.encoding.fields(self.cells)
        )
        return encoded.select(FEATURES, LABEL_COL, WEIGHT_COL)
