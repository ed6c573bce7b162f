"""Segment reports for reserving, pricing and risk engineering.

Each report aggregates the claims to one row per segment in a single pass. Portfolio-wide comparisons are
then computed from those aggregates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    row_number,
    try_divide,
    when,
)

from claimscope import policy
from claimscope.functions.columns import ColumnOrName
from claimscope.functions.numeric import sum_or_zero
from claimscope.operators.joins import null_safe_join, global_aggregate
from claimscope.sources.scratch import materialize


def cost_totals(
    claims: DataFrame, by: Sequence[ColumnOrName], cost: str = policy.COST_COLUMN
) -> DataFrame:
    """Aggregate ``claims`` and ``total_cost`` per group and materialize the result for reuse."""
    return materialize(
        claims.groupBy(*by).agg(
            count("*").alias("claims"), F.sum(cost).alias("total_cost")
        )
    )


def pooled_mean() -> Column:
    """Return the mean cost per claim across rows of ``cost_totals``."""
    return try_divide(F.sum("total_cost"), F.sum("claims"))


def with_expected_cost(totals: DataFrame, mix: str = "claim_type") -> DataFrame:
    """Add ``expected_cost`` to ``cost_totals``: the claim count times the portfolio mean for its ``mix`` value."""
    means = materialize(totals.groupBy(mix).agg(pooled_mean().alias("_mean")))
    expected = null_safe_join(totals, means, [mix]).withColumn(
        "expected_cost", col("claims") * col("_mean")
    )
    return expected.drop("_mean")


def segment_relativities(
    claims: DataFrame, by: Sequence[str] = ("brand", "region"), mix: str = "claim_type"
) -> DataFrame:
    """Return each segment's mean cost relative to the portfolio mean, both unadjusted and adjusted for claim mix."""
    totals = cost_totals(claims, [*by, mix])
    segments = (
        with_expected_cost(totals, mix)
        .groupBy(*by)
        .agg(
            F.sum("claims").alias("claims"),
            pooled_mean().alias("mean_cost"),
            try_divide(F.sum("total_cost"), F.sum("expected_cost")).alias(
                "mix_adjusted_relativity"
            ),
        )
    )
    relativity = try_divide("mean_cost", global_aggregate(totals, pooled_mean())).alias(
        "relativity"
    )
    return segments.select(
        *by, "claims", "mean_cost", relativity, "mix_adjusted_relativity"
    )


def find_risk_hotspots(
    claims: DataFrame, by: Sequence[str], k: int = 20, min_claims: int = 30
) -> DataFrame:
    """Return the top ``k`` groups by mean cost among those with at least ``min_claims`` claims."""
    totals = cost_totals(claims, by)
    order_by = [desc("mean_cost"), *by]
    top_groups = (
        totals.filter(col("claims") >= min_claims)
        .withColumn("mean_cost", col("total_cost") / col("claims"))
        .orderBy(*order_by)
        .limit(k)
    )
    # An unpartitioned window is safe here because the input is already limited to k rows.
    return top_groups.select(
        row_number().over(Window.orderBy(*order_by)).alias("hotspot_rank"),
        *by,
        "claims",
        "mean_cost",
        "total_cost",
        try_divide("mean_cost", global_aggregate(totals, pooled_mean())).alias(
            "relativity"
        ),
    )


def reserve_adequacy(
    scored: DataFrame,
    by: Sequence[str] = ("brand", "region"),
    reserve: str = "initial_reserve",
    prediction: str = "prediction",
) -> DataFrame:
    """Compare reserves with predicted cost. ``excess`` and ``shortfall`` are separate because netting hides both."""
    surplus = col(reserve) - col(prediction)
    return scored.groupBy(*by).agg(
        count("*").alias("claims"),
        F.sum(reserve).alias("total_reserve"),
        F.sum(prediction).alias("total_predicted"),
        sum_or_zero(when(surplus > 0, surplus)).alias("excess"),
        sum_or_zero(when(surplus < 0, -surplus)).alias("shortfall"),
        count_if(surplus < 0).alias("under_reserved"),
    )
