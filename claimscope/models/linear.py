"""Fit generalised linear models on named columns and return their coefficients as rating terms."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when

from claimscope.models.families import get_family
from claimscope.models.newton import (
    DESIGN_COLUMNS,
    INTERCEPT_SLOT,
    MAX_ITERATIONS,
    TOLERANCE,
    Fit,
    fit_sparse,
)
from claimscope.operators.features import Encoding, fit_features
from claimscope.operators.rating import INTERCEPT
from claimscope.sources.scratch import materialize


def fit_linear(
    rows: DataFrame,
    family: str,
    label: Column,
    weight: Column,
    categories: Sequence[str],
    numbers: Sequence[str] = (),
    penalty: float = 0.0,
    by: str | None = None,
    link: str | None = None,
    max_steps: int = MAX_ITERATIONS,
    tolerance: float = TOLERANCE,
) -> Fit:
    """Minimise the weighted mean loss plus ``penalty / 2`` times the sum of squared non-intercept coefficients.

    Coefficients are named by ``label_coefficients``. If ``by`` names a string column, one model is fitted per value
    and the result includes that column. Null categories contribute nothing. Empty input yields no coefficients.
    """
    encoding = fit_features(rows, categories, numbers)
    group_encoding = by and fit_features(rows, [by], ())
    indexed, model_idx = (
        (group_encoding.indexed(rows), group_encoding.index(by))
        if by
        else (rows, lit(0))
    )
    design = encoding.indexed(indexed).select(
        model_idx, label, weight, *map(expr, encoding.layout.entries_sql)
    )
    design = materialize(design.toDF(*DESIGN_COLUMNS))
    fit = fit_sparse(
        design,
        get_family(family, link),
        encoding.layout.widest,
        penalty,
        max_steps,
        tolerance,
    )
    terms = label_coefficients(fit.coefficients, encoding)
    if by:
        group_lookup = group_encoding.vocabulary.select(
            col("slot").alias("model"), col("category").alias(by)
        )
        terms = terms.join(group_lookup, "model", "left").select(by, *terms.columns)
    return fit._replace(coefficients=terms.drop("model", "slot"))


def label_coefficients(coefficients: DataFrame, encoding: Encoding) -> DataFrame:
    """Join ``feature`` and ``category`` onto the coefficients by ``slot`` to produce a rating plan."""
    feature = (
        when(col("slot") == INTERCEPT_SLOT, INTERCEPT)
        .otherwise(col("feature"))
        .alias("feature")
    )
    return coefficients.join(encoding.slots, "slot", "left").select(
        feature, "category", *coefficients.columns
    )
