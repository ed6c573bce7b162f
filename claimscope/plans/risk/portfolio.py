"""Portfolio totals and severity percentiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, count_if, grouping, when

from claimscope import policy
from claimscope.functions.numeric import finite_or_null, is_positive, sum_or_zero
from claimscope.operators.joins import null_safe_join
from claimscope.operators.percentiles import order_statistics, percentile_position
from claimscope.sources.scratch import materialize
from claimscope.sources.tables import load


def portfolio_totals(spark: SparkSession, source: str) -> DataFrame:
    """Compute claim, reserve, cost and litigation totals over a cube of brand, region and claim type.

    ``grouped_by`` lists the row's grouping columns, or is 'all' for the grand total. It distinguishes
    subtotals from null categories.
    """
    measures = {
        "claims": count("*"),
        "open_claims": count_if(col(policy.COST_COLUMN).isNull()),
        "litigated_claims": count_if(col("is_litigated") == 1),
        "total_reserve": sum_or_zero(finite_or_null("initial_reserve")),
        "total_cost": sum_or_zero(finite_or_null(policy.COST_COLUMN)),
    }
    base_totals = (
        load(spark, source, "claims")
        .groupBy(*policy.CATEGORICAL_FEATURES)
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )
    # Cube the pre-aggregated totals to avoid expanding every claim into eight rows.
    grouping_label = concat_ws(
        ",", *(when(grouping(name) == 0, name) for name in policy.CATEGORICAL_FEATURES)
    )
    grouped_by = (
        when(grouping_label == "", "all").otherwise(grouping_label).alias("grouped_by")
    )
    cube = base_totals.cube(*policy.CATEGORICAL_FEATURES).agg(
        grouped_by, *(F.sum(name).alias(name) for name in measures)
    )
    return cube.select("grouped_by", *policy.CATEGORICAL_FEATURES, *measures)


def severity_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """Compute exact p50, p90 and p99 costs and shock loss statistics for each claim type.

    Shock losses are paid claims above the 99th percentile. Their share of total cost indicates the exposure
    that excess-of-loss cover would address.
    """
    cost = col(policy.COST_COLUMN)
    paid_claims = (
        load(spark, source, "claims")
        .filter(is_positive(cost))
        .select("claim_type", cost)
    )
    positions = {
        f"p{percent}": percentile_position(percent) for percent in (50, 90, 99)
    }
    percentiles = materialize(
        order_statistics(paid_claims, policy.COST_COLUMN, positions, by=["claim_type"])
    )
    is_shock = cost > col("p99")
    totals = (
        null_safe_join(paid_claims, percentiles, ["claim_type"])
        .groupBy("claim_type", *positions)
        .agg(
            count("*").alias("claims"),
            F.max(cost).alias("max_cost"),
            count_if(is_shock).alias("shock_claims"),
            (sum_or_zero(when(is_shock, cost)) / F.sum(cost)).alias("shock_cost_share"),
        )
    )
    return totals.select(
        "claim_type",
        "claims",
        *positions,
        "max_cost",
        "shock_claims",
        "shock_cost_share",
    )
