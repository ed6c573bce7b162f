"""Ridge-penalised generalised linear model (GLM) for feature vectors of any size."""

from collections.abc import Sequence
from typing import Any, Self

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.param import TypeConverters
from pyspark.ml.param.shared import HasMaxIter, HasRegParam, HasTol
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, sqrt

from claimscope import policy
from claimscope.estimators.base import (
    LABEL_COL,
    WEIGHT_COL,
    FittedStage,
    RegressorParams,
    ParamsOnlyStage,
    make_param,
)
from claimscope.functions.columns import array_literal
from claimscope.models.families import FAMILIES, Family, get_family
from claimscope.models.newton import (
    DESIGN_COLUMNS,
    INTERCEPT_SLOT,
    MAX_ITERATIONS,
    TOLERANCE,
    Fit,
    fit_sparse,
)
from claimscope.operators.layout import Layout, temp_column_name

# Keeps binomial labels inside (0, 1): the intercept diverges if they are all 0 or all 1.
_SHARE_MARGIN = 1e-9


class _GLMParams(RegressorParams, HasRegParam, HasMaxIter, HasTol):
    family = make_param("family", "gamma, poisson or binomial", TypeConverters.toString)
    link = make_param(
        "link",
        "log or inverse for gamma, log for poisson, logit for binomial",
        TypeConverters.toString,
    )

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(
            family="gamma",
            regParam=policy.GLM_PENALTY,
            maxIter=MAX_ITERATIONS,
            tol=TOLERANCE,
        )

    def chosen_family(self) -> Family:
        link = self.getOrDefault(self.link) if self.isDefined(self.link) else None
        return get_family(self.getOrDefault(self.family), link)


class RidgeGLM(ParamsOnlyStage, Estimator, _GLMParams):
    """GLM that minimises mean loss plus ``regParam / 2`` times the squared L2 norm of the unscaled coefficients.

    The intercept is not penalised. This is the ``GeneralizedLinearRegression`` objective without its 4,096-feature
    limit. Typical log-link fits take well under ten iterations. Check the model's ``solution`` for convergence.
    """

    def _fit(self, dataset: DataFrame) -> "RidgeGLMModel":
        layout = Layout.of(dataset, self.getFeaturesCol())
        family = self.chosen_family()
        label = col(LABEL_COL)
        if (family_name := self.getOrDefault(self.family)) == "binomial":
            label = _SHARE_MARGIN + (1 - 2 * _SHARE_MARGIN) * label
        cells = layout.unpack(self.cells_of(dataset, family.labels))
        design_df = cells.select(lit(0), label, WEIGHT_COL, "_indices", "_values").toDF(
            *DESIGN_COLUMNS
        )
        fit = fit_sparse(
            design_df,
            family,
            layout.widest,
            self.getRegParam(),
            self.getMaxIter(),
            self.getTol(),
        )

        dense_coefs = (
            fit.coefficients.filter(~col("slot").between(0, layout.first_number - 1))
            .toArrow()
            .sort_by("slot")
        )
        if not len(dense_coefs):
            raise ValueError("There are no usable claims to train on")
        slots = dense_coefs["slot"].to_numpy()
        values = dense_coefs["coefficient"].to_numpy()
        slopes = np.zeros(len(layout.numbers))
        slopes[slots[1:] - layout.first_number] = values[1:]
        solution = fit._replace(coefficients=fit.coefficients.drop("model"))
        model = RidgeGLMModel(layout, solution, float(values[0]), slopes.tolist())
        return self._copyValues(
            model._setDefault(link=next(iter(FAMILIES[family_name])))
        )


class RidgeGLMModel(FittedStage, Model, _GLMParams):
    """Fitted GLM that joins one-hot features to the coefficient table and applies ``slopes`` to numeric features.

    The prediction is null if the feature vector is null or, with the inverse link, the linear predictor is not positive.
    """

    def __init__(
        self, layout: Layout, solution: Fit, intercept: float, slopes: Sequence[float]
    ):
        super().__init__()
        self.layout = layout
        self.solution = solution
        self.intercept = intercept
        self.slopes = slopes

    def coefficient_norm(self) -> float:
        """Return the L2 norm of the coefficients, excluding the intercept."""
        coefficients_df = self.solution.coefficients.filter(
            col("slot") != INTERCEPT_SLOT
        )
        return (
            coefficients_df.agg(sqrt(F.sum(col("coefficient") ** 2))).first()[0] or 0.0
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        df = self.layout.unpack(dataset, self.getFeaturesCol())
        partial_sum_sql = f"{self.intercept!r}D"
        for block in self.layout.blocks:
            term_col = temp_column_name(block.name, "term")
            df = block.attach(df, self.solution.coefficients, "coefficient", term_col)
            partial_sum_sql += f" + coalesce({term_col}, 0D)"
        terms_sql = f"zip_with(_indices, _values, (slot, value) -> get(_slopes, slot - {self.layout.first_number}) * value)"
        linear_predictor = expr(
            f"aggregate({terms_sql}, {partial_sum_sql}, (total, term) -> total + coalesce(term, 0D))"
        )
        df = df.withColumn("_slopes", array_literal(self.slopes, "double")).withColumn(
            "_linear", linear_predictor
        )
        predictions_df = df.withColumn(
            self.getPredictionCol(), expr(self.chosen_family().mean.format("_linear"))
        )
        return predictions_df.drop(*df.columns[len(dataset.columns) :])

    def save_state(self, spark: SparkSession, path: str) -> dict[str, Any]:
        coefficients_df, *progress = self.solution
        coefficients_df.write.parquet(f"{path}/coefficients")
        return {
            "layout": self.layout.to_json(),
            "progress": progress,
            "plain": [self.intercept, self.slopes],
        }

    @classmethod
    def load_state(cls, spark: SparkSession, path: str, state: dict[str, Any]) -> Self:
        coefficients_df = spark.read.schema(
            "slot int, coefficient double, weight double"
        ).parquet(f"{path}/coefficients")
        return cls(
            Layout.from_json(state["layout"]),
            Fit(coefficients_df, *state["progress"]),
            *state["plain"],
        )
