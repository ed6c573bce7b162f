"""Movements in incurred cost across claim revisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, struct, trunc, when

from claimscope import policy
from claimscope.functions.columns import first_match
from claimscope.functions.numeric import finite_or_null, sum_or_zero
from claimscope.operators.ordered import running_max, with_running_aggregates
from claimscope.operators.revisions import VERSION_COLUMNS
from claimscope.sources.scratch import materialize
from claimscope.sources.tables import load


def incurred_movements(spark: SparkSession, source: str) -> DataFrame:
    """Break down monthly changes in incurred cost by added, withdrawn, settled, reopened and revalued claims.

    A claim's incurred amount is its cost if available, otherwise its reserve, and zero while withdrawn.
    Each revision is compared with the claim's previous state, in effective-time order. If ``increase``
    consistently exceeds ``decrease`` for settlements, initial reserves are too low.
    """
    revisions = load(spark, source, "claim_revisions")
    base_claims = load(spark, source, "claims").join(
        revisions.select("claim_id").distinct(), "claim_id", "semi"
    )
    # Base records have a null changed_at, so they sort before all their revisions.
    states = base_claims.withColumn("is_deleted", lit(False)).unionByName(
        revisions, allowMissingColumns=True
    )
    amount = coalesce(
        finite_or_null(policy.COST_COLUMN), finite_or_null("initial_reserve"), lit(0.0)
    )
    states = states.select(
        "claim_id",
        *VERSION_COLUMNS,
        (~col("is_deleted")).alias("is_live"),
        col(policy.COST_COLUMN).isNull().alias("is_open"),
        when(col("is_deleted"), 0.0).otherwise(amount).alias("incurred"),
    )
    previous_state = {
        "before": running_max(
            struct(*VERSION_COLUMNS, "is_live", "is_open", "incurred")
        )
    }
    transitions = with_running_aggregates(
        materialize(states.distinct()),
        VERSION_COLUMNS,
        previous_state,
        ["claim_id"],
        include_current=False,
    )

    was_live = col("before.is_live").eqNullSafe(True)
    is_live = col("is_live")
    movement = first_match(
        [
            (~is_live, "withdrawn"),
            (~was_live, "added"),
            (col("before.is_open") & ~col("is_open"), "settled"),
            (~col("before.is_open") & col("is_open"), "reopened"),
        ],
        default="revalued",
    )
    change = col("incurred") - coalesce("before.incurred", lit(0.0))
    month = trunc(col("changed_at").cast("date"), "month")
    return (
        transitions.filter(col("changed_at").isNotNull())
        .groupBy(month.alias("month"), movement.alias("movement"))
        .agg(
            count("*").alias("revisions"),
            sum_or_zero(when(change > 0, change)).alias("increase"),
            sum_or_zero(when(change < 0, -change)).alias("decrease"),
        )
    )
