"""Triage of claims for early review by a senior adjuster."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from claimscope import policy
from claimscope.functions.numeric import is_finite, sum_or_zero
from claimscope.operators import lift
from claimscope.plans.scored import (
    CHALLENGER_SCORE,
    MODEL_SCORE_COLUMNS,
    load_evaluation_claims,
    load_scored_claims,
)
from claimscope.sources.scratch import materialize
from claimscope.sources.tables import load

CUTOFFS = (5000, 10000, 20000, 40000)


def flag_high_exposure(spark: SparkSession, source: str) -> DataFrame:
    """Flag newly reported claims whose challenger score reaches the top decile of settled claims.

    The flag is null for unscored claims, and for all claims if fewer than ten are settled.
    """
    settled = materialize(
        load_scored_claims(spark, source, policy.COST_COLUMN, CHALLENGER_SCORE).select(
            CHALLENGER_SCORE
        )
    )
    cutoff = lift.top_decile_cutoff(settled, CHALLENGER_SCORE)
    scores = load(spark, source, "claim_scores").filter(is_finite(CHALLENGER_SCORE))
    reported_ids = load(spark, source, "claim_notices").select("claim_id").distinct()
    scored = reported_ids.join(
        scores.select("claim_id", col(CHALLENGER_SCORE).alias("score")),
        "claim_id",
        "left",
    )
    return lift.flag_high_exposure(scored, cutoff, "score")


def triage_cutoffs(
    spark: SparkSession, source: str, cutoffs: Sequence[int] = CUTOFFS
) -> DataFrame:
    """Evaluate the workload and coverage of flagging claims that score at or above each cutoff.

    ``flagged_share`` measures workload, to be weighed against the share of total cost and litigation that the
    flagged claims capture. All models and cutoffs are evaluated in a single pass.
    """
    cost = col(policy.COST_COLUMN)
    is_litigated = col("is_litigated") == 1

    def build_metrics(model: str, score_col: str, cutoff: int) -> Column:
        is_flagged = col(score_col) >= cutoff
        flagged_count = count_if(is_flagged)
        true_positives = count_if(is_flagged & is_litigated)
        return struct(
            lit(model).alias("model"),
            lit(cutoff).alias("cutoff"),
            flagged_count.alias("flagged"),
            try_divide(flagged_count, count("*")).alias("flagged_share"),
            try_divide(sum_or_zero(when(is_flagged, cost)), F.sum(cost)).alias(
                "cost_share"
            ),
            try_divide(true_positives, flagged_count).alias("litigation_precision"),
            try_divide(true_positives, count_if(is_litigated)).alias(
                "litigation_recall"
            ),
        )

    metrics = [
        build_metrics(model, score_col, cutoff)
        for model, score_col in MODEL_SCORE_COLUMNS.items()
        for cutoff in cutoffs
    ]
    return (
        load_evaluation_claims(spark, source)
        .agg(array(*metrics).alias("outcomes"))
        .select(inline("outcomes"))
    )
