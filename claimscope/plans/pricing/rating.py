"""Rating factors and relativities by brand, region and claim type."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from claimscope import policy
from claimscope.functions.numeric import is_positive
from claimscope.models.balancing import fit_balancing_factors, with_fitted_cost
from claimscope.operators import portfolio
from claimscope.operators.rating import rate_claims
from claimscope.sources.stored import Warehouse
from claimscope.sources.tables import load, create_small_dataframe

log = logging.getLogger(__name__)


def score_with_rating_terms(spark: SparkSession, source: str) -> DataFrame:
    """Rate every claim, open or settled, with the log-linear rating plan in ``rating_terms``.

    ``unrated_columns`` counts the claim's categorical values that have no rating term, which reveals gaps in
    the plan. ``rated_cost`` is null for claims without a store age.
    """
    rated = rate_claims(
        load(spark, source, "claims"), load(spark, source, "rating_terms")
    )
    return rated.select("claim_id", "rated_cost", "unrated_columns")


def segment_relativities(spark: SparkSession, source: str) -> DataFrame:
    """Compute the cost of each brand and region segment relative to the mean cost of all paid claims.

    ``mix_adjusted_relativity`` controls for the segment's claim type mix, so it measures the relative cost of
    an equivalent claim in that segment.
    """
    return portfolio.segment_relativities(
        load(spark, source, "claims").filter(is_positive(policy.COST_COLUMN))
    )


def balanced_rating_factors(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Fit multiplicative rating factors that reproduce the total cost of each brand, region and claim type.

    Matching these marginal totals avoids cross-subsidies. Overwrites ``brand_factors``, ``region_factors``,
    ``claim_type_factors`` and the convergence report ``rating_factor_fit``. Returns the mean and fitted cost
    of every combination that has paid claims.
    """
    warehouse = Warehouse.at(spark, output_dir)
    paid_claims = load(spark, source, "claims").filter(is_positive(policy.COST_COLUMN))
    totals = portfolio.cost_totals(paid_claims, policy.CATEGORICAL_FEATURES)
    fit = fit_balancing_factors(totals, policy.CATEGORICAL_FEATURES)
    factors = {
        name: warehouse.table(f"{name}_factors").replace(df)
        for name, df in fit.factors.items()
    }

    diagnostics = (fit.converged, fit.steps, fit.imbalance)
    log.log(
        logging.INFO if fit.converged else logging.WARNING,
        "Converged: %s after %d steps, within %g",
        *diagnostics,
    )
    report = create_small_dataframe(
        spark, [diagnostics], "converged boolean, steps int, imbalance double"
    )
    warehouse.table("rating_factor_fit").replace(report)

    cells = totals.select(
        *policy.CATEGORICAL_FEATURES,
        "claims",
        (col("total_cost") / col("claims")).alias("mean_cost"),
    )
    return with_fitted_cost(cells, factors)
