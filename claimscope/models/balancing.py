"""Multiplicative rating factors that reproduce the total cost of each category.

These are the factors of Bailey's minimum-bias method, equivalent to an unpenalised Poisson regression, which
Newton's method fits in a few iterations. The input has one row per combination of categories.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, exp, lit, substr, when

from claimscope.models.linear import fit_linear
from claimscope.models.newton import MAX_ITERATIONS, TOLERANCE
from claimscope.operators.joins import null_safe_join, global_aggregate
from claimscope.operators.rating import INTERCEPT
from claimscope.sources.scratch import materialize


class BalancingResult(NamedTuple):
    """Fitted rating factors and convergence diagnostics.

    ``factors`` maps each column to a lookup table of its categories and their ``<column>_factor``.
    ``imbalance`` is the largest remaining relative difference between a category's fitted and actual cost.
    """

    factors: dict[str, DataFrame]
    steps: int
    imbalance: float
    converged: bool


def fit_balancing_factors(
    totals: DataFrame,
    columns: Sequence[str],
    tolerance: float = TOLERANCE,
    max_steps: int = MAX_ITERATIONS,
) -> BalancingResult:
    """Fit one set of factors per column to rows with ``claims`` and a positive ``total_cost``.

    Null is treated as its own category. The first column's factors absorb the intercept (the base cost).
    """
    claims = col("claims")
    solver_options = {"max_steps": max_steps, "tolerance": tolerance}
    # Prefix every non-null value so that the empty string can serve as the null sentinel.
    encoded = totals.withColumns(
        {name: coalesce(concat(lit("="), name), lit("")) for name in columns}
    )
    fit = fit_linear(
        encoded,
        "poisson",
        col("total_cost") / claims,
        claims,
        columns,
        **solver_options,
    )
    coefficients = materialize(fit.coefficients)

    def build_lookup(column: str) -> DataFrame:
        intercept = global_aggregate(
            coefficients.filter(col("feature") == INTERCEPT), F.sum("coefficient")
        )
        factor = exp(
            col("coefficient") + (intercept if column == columns[0] else 0.0)
        ).alias(f"{column}_factor")
        value = when(col("category") != "", substr("category", lit(2))).alias(column)
        return coefficients.filter(col("feature") == column).select(value, factor)

    return BalancingResult(
        {column: build_lookup(column) for column in columns},
        fit.steps,
        fit.imbalance,
        fit.converged,
    )


def with_fitted_cost(df: DataFrame, factors: dict[str, DataFrame]) -> DataFrame:
    """Add ``fitted_cost``, the product of the row's factors, or null if any of its categories has no factor."""
    joined = df
    for column, lookup in factors.items():
        joined = null_safe_join(
            joined, lookup.select(column, f"{column}_factor"), [column], "left"
        )
    product = math.prod((col(f"{column}_factor") for column in factors), start=lit(1.0))
    return joined.select(*df.columns, product.alias("fitted_cost"))
