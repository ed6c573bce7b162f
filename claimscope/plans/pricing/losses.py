"""Severity trend and loss layer analysis, used to price for inflation and large losses."""

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    covar_pop,
    datediff,
    expm1,
    greatest,
    inline,
    least,
    lit,
    log,
    sqrt,
    struct,
    try_divide,
    var_pop,
)

from claimscope import policy
from claimscope.functions.dates import in_book_period
from claimscope.functions.numeric import is_positive
from claimscope.sources.tables import load

DAYS_PER_YEAR = 365.25

# Z-score for a two-sided 95% confidence interval.
CONFIDENCE_Z_SCORE = 1.96

# Boundaries between loss layers, in dollars.
LAYER_LIMITS = (10_000.0, 25_000.0, 50_000.0, 100_000.0)


def severity_trend(
    spark: SparkSession,
    source: str,
    as_of: date = policy.VALUATION_DATE,
    min_claims: int = 100,
) -> DataFrame:
    """Estimate the annual severity trend for each claim type, with a 95% confidence interval.

    The cost models have no trend term, so their predictions need this adjustment over time. The trend comes
    from regressing log cost on incident date for paid claims in the book period; the log scale limits the
    influence of a single large loss. It is null for a claim type whose claims all share one incident date.
    """
    claims = load(spark, source, "claims").filter(
        is_positive(policy.COST_COLUMN) & in_book_period("incident_date", as_of)
    )
    log_cost = log(policy.COST_COLUMN)
    years = datediff("incident_date", lit(as_of)) / DAYS_PER_YEAR
    stats_by_type = claims.groupBy("claim_type").agg(
        count("*").alias("claims"),
        avg(policy.COST_COLUMN).alias("mean_cost"),
        try_divide(covar_pop(log_cost, years), var_pop(years)).alias("slope"),
        try_divide(var_pop(log_cost), var_pop(years)).alias("variance_ratio"),
    )
    slope = col("slope")
    residual_variance_ratio = greatest(col("variance_ratio") - slope * slope, lit(0.0))
    margin = CONFIDENCE_Z_SCORE * sqrt(
        try_divide(residual_variance_ratio, col("claims") - 2)
    )
    return stats_by_type.filter(col("claims") >= min_claims).select(
        "claim_type",
        "claims",
        "mean_cost",
        expm1(slope).alias("annual_trend"),
        expm1(slope - margin).alias("trend_low"),
        expm1(slope + margin).alias("trend_high"),
    )


def cost_by_layer(
    spark: SparkSession, source: str, limits: Sequence[float] = LAYER_LIMITS
) -> DataFrame:
    """Split each brand's paid claim costs into loss layers, to help decide how much risk to retain or insure.

    A layer holds the portion of each claim's cost between ``layer_from`` and ``layer_to``; the top layer is
    unbounded. ``claims`` counts the claims exceeding ``layer_from``. A brand's layers sum to its total cost.
    """
    cost = col(policy.COST_COLUMN)

    def aggregate_layer(lower: float, upper: float | None) -> Column:
        layer_to = lit(upper).cast("double")
        layer_cost = F.sum(greatest(least(cost, layer_to) - lower, lit(0.0)))
        return struct(
            lit(float(lower)).alias("layer_from"),
            layer_to.alias("layer_to"),
            count_if(cost > lower).alias("claims"),
            layer_cost.alias("layer_cost"),
            (layer_cost / F.sum(cost)).alias("cost_share"),
        )

    layers = array(
        *(
            aggregate_layer(lower, upper)
            for lower, upper in pairwise([0.0, *sorted(set(limits)), None])
        )
    )
    brand_layers = (
        load(spark, source, "claims")
        .filter(is_positive(cost))
        .groupBy("brand")
        .agg(layers.alias("layers"))
    )
    return brand_layers.select("brand", inline("layers"))
