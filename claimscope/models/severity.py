"""Supported model types: a penalised GLM (the actuarial standard) and gradient-boosted trees."""

from dataclasses import dataclass

from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from claimscope import policy
from claimscope.estimators import (
    BundledTrees,
    BundledTreesModel,
    RidgeGLM,
    RidgeGLMModel,
)
from claimscope.functions.columns import quoted
from claimscope.models.cells import LABEL_COL, WEIGHT_COL, TrainingSet
from claimscope.models.linear import label_coefficients
from claimscope.models.newton import MAX_ITERATIONS
from claimscope.operators.features import Encoding
from claimscope.operators.layout import FEATURES

PREDICTION = "prediction"

_MODEL_TYPES = {RidgeGLMModel: "glm", BundledTreesModel: "gbt"}


@dataclass(frozen=True)
class FittedModel:
    """A fitted regressor and the feature encoding it needs to score raw claims.

    The regressor is any fitted stage, from Spark or this library, that maps ``features`` to ``prediction``.
    ``baseline`` is the mean training label, the naive prediction that a useful model must outperform.
    """

    encoding: Encoding
    regressor: Transformer
    train_rows: int
    baseline: float

    @property
    def kind(self) -> str:
        return _MODEL_TYPES.get(type(self.regressor), type(self.regressor).__name__)

    @property
    def max_iter(self) -> int | None:
        return (
            self.regressor.solution.steps
            if self.kind == "glm"
            else self._setting("maxIter")
        )

    @property
    def max_depth(self) -> int | None:
        return self._setting("maxDepth")

    @property
    def converged(self) -> bool | None:
        """Whether the fit converged, or None if the regressor does not report convergence."""
        return self.regressor.solution.converged if self.kind == "glm" else None

    def terms(self) -> DataFrame:
        """Return the GLM coefficients as a rating plan on the link scale, each with the ``weight`` of its claims."""
        return label_coefficients(self.regressor.solution.coefficients, self.encoding)

    def predict(self, df: DataFrame, output_col: str = PREDICTION) -> DataFrame:
        """Add predictions to rows that have either the predictor columns or feature vectors from this encoding.

        The prediction is null if any numeric feature is not finite. This library's regressors need no Python UDFs.
        """
        df = df.drop(output_col)
        input_df = df.withColumnRenamed(PREDICTION, "_own_prediction")
        if self.encoding.has_encoded(df):
            scored_df = self.regressor.transform(input_df)
            prediction = col(PREDICTION)
        else:
            input_df = input_df.withColumnRenamed(FEATURES, "_own_features")
            encode = (
                self.encoding.fields
                if type(self.regressor) in _MODEL_TYPES
                else self.encoding.vectors
            )
            scored_df = self.regressor.transform(encode(input_df, missing_as_zero=True))
            prediction = when(
                expr(self.encoding.layout.has_numbers_sql), col(PREDICTION)
            )
        return scored_df.select(*map(quoted, input_df.columns), prediction).toDF(
            *df.columns, output_col
        )

    def score(self, claims: DataFrame, output_col: str = PREDICTION) -> DataFrame:
        """Add predictions to raw claims (batch or streaming). The prediction is null if store age is missing."""
        derived_cols = {
            name: expr(sql) for name, sql in self.encoding.layout.derived.items()
        }
        scored_df = self.predict(claims.withColumns(derived_cols), output_col)
        return scored_df.select(
            *map(quoted, [*claims.drop(output_col).columns, output_col])
        )

    def _setting(self, name: str) -> int | None:
        return (
            self.regressor.getOrDefault(name) if self.regressor.hasParam(name) else None
        )


def fit_glm(
    training: TrainingSet,
    family: str = "gamma",
    penalty: float = policy.GLM_PENALTY,
    max_iter: int = MAX_ITERATIONS,
    link: str | None = None,
) -> FittedModel:
    """Fit a 'gamma', 'poisson' or 'binomial' GLM with an intercept and a ridge penalty on the unscaled coefficients.

    A typical portfolio converges in well under ten iterations, while extreme costs need more. Raises
    ``ArithmeticError`` instead of returning coefficients if the fit has not converged after ``max_iter``.
    """
    glm = RidgeGLM(
        family=family,
        regParam=penalty,
        maxIter=max_iter,
        labelCol=LABEL_COL,
        weightCol=WEIGHT_COL,
    )
    regressor = glm.fit(training.rows, {glm.link: link} if link else None)
    regressor.solution.require_convergence()
    return FittedModel(
        training.encoding, regressor, training.claims, training.mean_label
    )


def fit_gbt(
    training: TrainingSet,
    max_iter: int = policy.GBT_MAX_ITER,
    max_depth: int = policy.GBT_MAX_DEPTH,
    seed: int = policy.SEED,
) -> FittedModel:
    """Fit ``max_iter`` boosted regression trees with squared loss. Predictions are not guaranteed to be positive."""
    gbt = BundledTrees(
        maxIter=max_iter,
        maxDepth=max_depth,
        seed=seed,
        labelCol=LABEL_COL,
        weightCol=WEIGHT_COL,
    )
    return FittedModel(
        training.encoding, gbt.fit(training.rows), training.claims, training.mean_label
    )


# Trainers with default hyperparameters, by model type. The GLM is listed first so the incumbent wins ties.
STANDARD_TRAINERS = {"glm": fit_glm, "gbt": fit_gbt}
