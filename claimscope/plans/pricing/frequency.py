"""Frequency-severity pricing with store sales as the exposure base."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, year

from claimscope import policy
from claimscope.functions.numeric import finite_or_null, is_positive, sum_or_zero
from claimscope.models.linear import fit_linear
from claimscope.operators.joins import null_safe_join
from claimscope.operators.keys import latest_per_key
from claimscope.operators.rating import rate_claims
from claimscope.sources.scratch import materialize
from claimscope.sources.stored import Warehouse
from claimscope.sources.tables import load

log = logging.getLogger(__name__)

# Exposure unit for claim frequency, in dollars of sales.
SALES_UNIT = 1_000_000

_STORE_YEAR_KEY = ["store_id", "exposure_year"]
_SEGMENT_KEY = ["brand", "region"]


def price_store_years(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    penalty: float = policy.GLM_PENALTY,
) -> DataFrame:
    """Compute each store-year's pure premium as its expected claim count times its segment's mean severity.

    Frequency per million of sales comes from a ridge-penalized Poisson model on brand and region, fitted on
    each store-year's latest filing where sales are positive. Segments with no settled claims use the overall
    mean severity. Overwrites ``frequency_coefficients`` and ``frequency_fit``; the latter records convergence
    and the cost of claims that match no priced store-year. If no claims match, the result is empty.
    """
    filings = latest_per_key(
        load(spark, source, "store_exposure"), _STORE_YEAR_KEY, ["exposure_id"]
    )
    store_years = filings.filter(is_positive("sales")).join(
        load(spark, source, "stores"), "store_id"
    )
    cost = finite_or_null(policy.COST_COLUMN)
    losses = load(spark, source, "claims").groupBy(
        "store_id", year("incident_date").alias("exposure_year")
    )
    losses = losses.agg(
        F.count("*").alias("claims"),
        F.count(cost).alias("costs"),
        sum_or_zero(cost).alias("cost"),
    )
    joined = store_years.select(*_STORE_YEAR_KEY, "sales", *_SEGMENT_KEY).join(
        losses, _STORE_YEAR_KEY, "full"
    )
    joined = materialize(joined.fillna(0, ["claims", "costs", "cost"]))
    store_years = joined.filter(col("sales").isNotNull())

    sums = [F.sum(name).alias(name) for name in ("sales", "claims", "costs", "cost")]
    segments = materialize(
        store_years.groupBy(*_SEGMENT_KEY).agg(F.count("*").alias("years"), *sums)
    )
    totals = segments.agg(
        F.sum("years").alias("years"), _mean_cost(F.sum("cost"), F.sum("costs")), *sums
    ).first()

    # Rescale the penalty: it is defined for a loss averaged over store-years, but the solver averages over sales.
    exposure = col("sales") / SALES_UNIT
    scaled_penalty = (
        penalty * totals.years * SALES_UNIT / totals.sales if totals.claims else 0
    )
    segments = segments.filter(lit(bool(totals.claims)))
    fit = fit_linear(
        segments,
        "poisson",
        col("claims") / exposure,
        exposure,
        _SEGMENT_KEY,
        penalty=scaled_penalty,
    )

    warehouse = Warehouse.at(spark, output_dir)
    coefficients = warehouse.table("frequency_coefficients").replace(
        fit.coefficients.drop("weight")
    )
    report = joined.filter(col("sales").isNull()).agg(
        lit(fit.converged).alias("converged"),
        lit(fit.steps).alias("steps"),
        coalesce(F.sum("claims"), lit(0)).alias("unpriced_claims"),
        sum_or_zero("cost").alias("unpriced_cost"),
    )
    level = logging.INFO if fit.converged else logging.WARNING
    message = "Converged: %s after %d steps. %d claims that cost %.2f match no priced store-year"
    log.log(level, message, *warehouse.table("frequency_fit").replace(report).first())

    severity = coalesce(
        _mean_cost(col("cost"), col("costs")), lit(totals.severity)
    ).alias("severity")
    rates = rate_claims(
        segments, coefficients, categories=_SEGMENT_KEY, numbers=()
    ).select(*_SEGMENT_KEY, "rated_cost", severity)
    expected_claims = exposure * col("rated_cost")
    return null_safe_join(store_years, materialize(rates), _SEGMENT_KEY).select(
        *_STORE_YEAR_KEY,
        "sales",
        "claims",
        expected_claims.alias("expected_claims"),
        "severity",
        (expected_claims * col("severity")).alias("pure_premium"),
    )


def _mean_cost(total: Column, count: Column) -> Column:
    return try_divide(total, count).alias("severity")
