"""Split trainable claims into training and holdout sets."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull, lit, struct

from claimscope import policy
from claimscope.execution import run_concurrently
from claimscope.functions.metrics import mae, rmse
from claimscope.functions.numeric import is_positive
from claimscope.models.cells import (
    WEIGHT_COL,
    TrainingSet,
    aggregate_cells,
    get_trainable_claims,
)
from claimscope.models.severity import STANDARD_TRAINERS, FittedModel
from claimscope.operators.features import Encoding, fit_features
from claimscope.operators.joins import null_safe_join_by_hash
from claimscope.operators.layout import FEATURES
from claimscope.operators.sampling import assign_cohort
from claimscope.sources.scratch import materialize

SPLIT_COLUMN = "subset"


class ErrorMetrics(NamedTuple):
    """A model's error metrics on the test set. The metrics are None if the set is empty."""

    test_rows: int
    rmse: float | None
    mae: float | None
    baseline_rmse: float | None


def with_split(
    claims: DataFrame, fractions: Mapping[str, float] = policy.HOLDOUT_SHARES
) -> DataFrame:
    """Add a ``subset`` column determined only by ``claim_id``, so claims never move between train and test."""
    return assign_cohort(claims, "claim_id", fractions, output=SPLIT_COLUMN)


def filter_split(df: DataFrame, split_name: str) -> DataFrame:
    return df.filter(col(SPLIT_COLUMN) == split_name)


@dataclass(frozen=True)
class Holdout:
    """``claims`` and their ``cells``, each with a ``subset`` column, plus a training set of the 'train' cells.

    Claims are grouped into cells by the ``predictors`` columns.
    """

    claims: DataFrame
    cells: DataFrame
    predictors: Sequence[str]
    training: TrainingSet

    @classmethod
    def of_claims(
        cls, claims: DataFrame, fractions: Mapping[str, float] = policy.HOLDOUT_SHARES
    ) -> "Holdout":
        """Build a holdout from raw claims using the default predictors."""
        return cls.of_predictors(
            get_trainable_claims(claims),
            policy.CATEGORICAL_FEATURES,
            policy.NUMERIC_FEATURES,
            fractions,
        )

    @classmethod
    def of_predictors(
        cls,
        trainable_claims: DataFrame,
        categorical_cols: Sequence[str],
        numeric_cols: Sequence[str],
        fractions: Mapping[str, float] = policy.HOLDOUT_SHARES,
    ) -> "Holdout":
        """Build a holdout from trainable claims and custom predictors. The encoding is fitted on training data only."""
        split_claims = with_split(trainable_claims, fractions)
        predictors = [*categorical_cols, *numeric_cols]
        cells = aggregate_cells(split_claims, [SPLIT_COLUMN, *predictors])
        encoding = fit_features(
            filter_split(cells, "train"), categorical_cols, numeric_cols, WEIGHT_COL
        )
        return cls(
            split_claims,
            cells,
            predictors,
            TrainingSet.of(filter_split(cells, "train"), encoding),
        )

    @classmethod
    def of_features(cls, vectors: DataFrame, encoding: Encoding) -> "Holdout":
        """Build a holdout from a stored feature table and its encoding, without re-encoding the vectors."""
        split_claims = with_split(
            vectors.filter(is_positive(policy.COST_COLUMN) & isnotnull(FEATURES))
        )
        cells = aggregate_cells(split_claims, [SPLIT_COLUMN, FEATURES])
        return cls(
            split_claims,
            cells,
            [FEATURES],
            TrainingSet.of(filter_split(cells, "train"), encoding),
        )

    @property
    def test_claims(self) -> DataFrame:
        return filter_split(self.claims, "test")

    def fit_standard_models(self) -> dict[str, FittedModel]:
        models = run_concurrently(
            self.claims.sparkSession,
            lambda trainer: trainer(self.training),
            STANDARD_TRAINERS.values(),
        )
        return dict(zip(STANDARD_TRAINERS, models))

    def test_predictions(self, models: Mapping[str, FittedModel]) -> DataFrame:
        """Return the ID and cost of each test claim, with one prediction column named after each model.

        Each model scores the cells using its own encoding, and the predictions are joined back to the claims.
        """
        cells = filter_split(self.cells, "test").select(*self.predictors)
        for name, model in models.items():
            cells = model.predict(cells, name)
        predictions = null_safe_join_by_hash(
            self.test_claims, materialize(cells), self.predictors
        )
        return predictions.select("claim_id", policy.COST_COLUMN, *models)

    def test_errors(self, *models: FittedModel) -> list[ErrorMetrics]:
        """Compute every model's error metrics on the test claims in a single pass."""
        models_by_name = {f"model_{i}": model for i, model in enumerate(models)}
        metric_exprs = [
            struct(
                count("*"),
                rmse(policy.COST_COLUMN, name),
                mae(policy.COST_COLUMN, name),
                rmse(policy.COST_COLUMN, lit(model.baseline)),
            )
            for name, model in models_by_name.items()
        ]
        return [
            ErrorMetrics(*metrics)
            for metrics in self.test_predictions(models_by_name)
            .agg(*metric_exprs)
            .first()
        ]
