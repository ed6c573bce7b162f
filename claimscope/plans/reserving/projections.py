"""Three methods for projecting the ultimate cost of open claims (claims with a null cost)."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    try_divide,
    when,
)

from claimscope import policy
from claimscope.functions.numeric import (
    finite_or_null,
    is_finite,
    is_positive,
    sum_or_zero,
)
from claimscope.models.cells import TrainingSet, aggregate_cells, get_trainable_claims
from claimscope.models.severity import fit_gbt
from claimscope.operators.joins import null_safe_join, global_aggregate
from claimscope.operators.percentiles import order_statistics, percentile_position
from claimscope.operators.rules import develop_cost
from claimscope.plans.scored import CHALLENGER_SCORE, load_scored_claims
from claimscope.sources.scratch import materialize
from claimscope.sources.stored import Warehouse
from claimscope.sources.tables import load

log = logging.getLogger(__name__)

# Percentages of similar settled claims that a reserve with a risk margin would have covered.
CONFIDENCE_LEVELS = (75, 90)


def develop_open_claims(spark: SparkSession, source: str) -> DataFrame:
    """Project each open claim's cost by applying its claim type's development factor to its reserve.

    The factor is total cost divided by total reserve over settled claims. Types with no settled claims fall back
    to the portfolio factor, as recorded in ``basis``. Only claims with a positive reserve are included.
    """
    claims = load(spark, source, "claims").filter(is_positive("initial_reserve"))
    settled_by_type = claims.filter(is_finite(policy.COST_COLUMN)).groupBy("claim_type")
    type_totals = materialize(
        settled_by_type.agg(
            F.sum(policy.COST_COLUMN).alias("paid"),
            F.sum("initial_reserve").alias("reserved"),
        )
    )
    portfolio_factor = global_aggregate(
        type_totals, try_divide(F.sum("paid"), F.sum("reserved"))
    )

    open_claims = null_safe_join(
        claims.filter(col(policy.COST_COLUMN).isNull()),
        type_totals,
        ["claim_type"],
        "left",
    ).withColumns(
        {
            "basis": when(col("reserved").isNotNull(), "type").otherwise("portfolio"),
            "development_factor": coalesce(
                try_divide("paid", "reserved"), portfolio_factor
            ),
        }
    )
    projected = develop_cost(open_claims, output="projected_cost")
    return projected.select("claim_id", "basis", "development_factor", "projected_cost")


def reserve_risk_margin(
    spark: SparkSession, source: str, min_settled: int = 30
) -> DataFrame:
    """Compute reserves for open claims that would have covered 75% and 90% of similar settled claims.

    The margin is the exact percentile of the ratio of cost to challenger score among settled claims of the same
    type. Types with fewer than ``min_settled`` settled claims fall back to the portfolio margin.
    """
    scored = load_scored_claims(spark, source).filter(is_positive(CHALLENGER_SCORE))
    claims = materialize(
        scored.select("claim_id", "claim_type", policy.COST_COLUMN, CHALLENGER_SCORE)
    )
    ratio = (col(policy.COST_COLUMN) / col(CHALLENGER_SCORE)).alias("ratio")
    settled = claims.filter(is_finite(policy.COST_COLUMN)).select("claim_type", ratio)
    settled = settled.withColumn("basis", explode(array(lit("type"), lit("portfolio"))))
    settled = settled.withColumn(
        "claim_type", when(col("basis") == "type", col("claim_type"))
    )
    positions = {
        f"margin_{level}": percentile_position(level) for level in CONFIDENCE_LEVELS
    }
    margins = materialize(
        order_statistics(settled, "ratio", positions, by=["basis", "claim_type"])
    )

    type_margins = margins.filter(
        (col("basis") == "type") & (col("group_size") >= min_settled)
    )
    portfolio_margins = margins.filter(col("basis") == "portfolio")
    open_claims = null_safe_join(
        claims.filter(col(policy.COST_COLUMN).isNull()),
        type_margins,
        ["claim_type"],
        "left",
    )
    return open_claims.select(
        "claim_id",
        coalesce("basis", lit("portfolio")).alias("basis"),
        *(
            (
                col(CHALLENGER_SCORE)
                * coalesce(
                    margin_col, global_aggregate(portfolio_margins, F.max(margin_col))
                )
            ).alias(f"reserve_{level}")
            for level, margin_col in zip(CONFIDENCE_LEVELS, positions)
        ),
    )


def recommend_reserves(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Recommend a reserve for each open claim using gradient-boosted trees fitted on all trainable claims.

    A negative ``reserve_change`` releases capital. Overwrites ``reserve_recommendations`` and
    ``reserve_recommendation_totals``. Releases and increases are summed separately, since netting would hide them.
    Claims with a null store age cannot be scored and are excluded.
    """
    warehouse = Warehouse.at(spark, output_dir)
    claims = load(spark, source, "claims")
    model = fit_gbt(TrainingSet.of(aggregate_cells(get_trainable_claims(claims))))
    scored = model.score(
        claims.filter(
            col(policy.COST_COLUMN).isNull() & col("store_age_years").isNotNull()
        )
    )
    reserve = greatest("prediction", lit(0.0))
    recommendations = scored.select(
        "claim_id",
        "initial_reserve",
        reserve.alias("recommended_reserve"),
        (reserve - finite_or_null("initial_reserve")).alias("reserve_change"),
    )
    saved_recommendations = warehouse.table("reserve_recommendations").replace(
        recommendations
    )

    change = col("reserve_change")
    totals = saved_recommendations.agg(
        count("*").alias("claims"),
        sum_or_zero(when(change < 0, -change)).alias("total_release"),
        sum_or_zero(when(change > 0, change)).alias("total_increase"),
    )
    totals = warehouse.table("reserve_recommendation_totals").replace(totals).first()
    log.info("%d open claims: release %.2f, add %.2f", *totals)
    return saved_recommendations
