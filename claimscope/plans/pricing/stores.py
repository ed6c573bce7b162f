"""Claim cost allocation and experience rating for stores.

Claims are aggregated by store before joining to the stores table. This avoids join skew from the head-office
account, which holds a large share of the portfolio.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count_if, lit, try_divide, when

from claimscope import policy
from claimscope.functions.numeric import is_positive, sum_or_zero
from claimscope.operators.joins import global_aggregate
from claimscope.operators.portfolio import cost_totals, with_expected_cost
from claimscope.sources.scratch import materialize
from claimscope.sources.tables import load


def allocate_cost_to_stores(spark: SparkSession, source: str) -> DataFrame:
    """Allocate total portfolio cost to sites by segment, with a flat-rate baseline for comparison.

    A site is a store with a non-null brand and region, which together define its segment. ``segment_charge``
    splits each segment's cost evenly across its sites, and the cost of unmatched claims across all sites.
    Both ``segment_charge`` and ``flat_charge`` sum to the total cost.
    """
    segment_cols = ["brand", "region"]
    paid_claims = load(spark, source, "claims").filter(is_positive(policy.COST_COLUMN))
    store_costs = paid_claims.groupBy("store_id").agg(
        F.sum(policy.COST_COLUMN).alias("own_cost")
    )
    stores = (
        load(spark, source, "stores")
        .select("store_id", *segment_cols)
        .dropna(subset=segment_cols)
    )
    accounts = materialize(
        stores.join(store_costs, "store_id", "full").fillna({"own_cost": 0.0})
    )

    is_site = col("brand").isNotNull()
    site_count = count_if(is_site)
    flat_charge = global_aggregate(accounts, try_divide(F.sum("own_cost"), site_count))
    unassigned_share = global_aggregate(
        accounts, try_divide(sum_or_zero(when(~is_site, col("own_cost"))), site_count)
    )
    sites = accounts.filter(is_site)
    segment_means = materialize(
        sites.groupBy(*segment_cols).agg(avg("own_cost").alias("segment_mean"))
    )
    return sites.join(segment_means, segment_cols).select(
        "store_id",
        "own_cost",
        flat_charge.alias("flat_charge"),
        (col("segment_mean") + unassigned_share).alias("segment_charge"),
    )


def store_experience_rating(
    spark: SparkSession, source: str, half_credible_at: int = 50
) -> DataFrame:
    """Compute each store's experience modifier from actual versus expected cost for its mix of claim types.

    Small samples are unreliable, so ``modifier`` is shrunk toward 1 using the ``credibility`` weight, which
    is 0.5 at ``half_credible_at`` claims. Stores without claims get a modifier of exactly 1.
    """
    paid_claims = load(spark, source, "claims").filter(is_positive(policy.COST_COLUMN))
    experience = (
        with_expected_cost(cost_totals(paid_claims, ["store_id", "claim_type"]))
        .groupBy("store_id")
        .agg(
            F.sum("claims").alias("claims"),
            F.sum("total_cost").alias("actual_cost"),
            F.sum("expected_cost").alias("expected_cost"),
        )
    )
    stores = (
        load(spark, source, "stores")
        .select("store_id")
        .join(experience, "store_id", "left")
    )
    stores = stores.fillna(0, ["claims", "actual_cost", "expected_cost"])
    credibility = col("claims") / (col("claims") + half_credible_at)
    modifier = 1 + credibility * (try_divide("actual_cost", "expected_cost") - 1)
    return stores.withColumns(
        {"credibility": credibility, "modifier": coalesce(modifier, lit(1.0))}
    )
