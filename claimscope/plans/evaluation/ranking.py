"""Metrics for how well logged scores rank claims by cost.

Deciles are exact, equal-frequency bins. Ties are broken by claim ID, so equal scores can span deciles.
Remainder rows go to the lowest deciles.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, explode, lit, when

from claimscope import policy
from claimscope.functions.numeric import finite_or_null, is_finite
from claimscope.operators import lift
from claimscope.operators.comparison import unpivot_predictions
from claimscope.plans.scored import (
    CHALLENGER_SCORE,
    INCUMBENT_SCORE,
    MODEL_SCORE_COLUMNS,
    load_evaluation_claims,
)
from claimscope.sources.scratch import materialize
from claimscope.sources.stored import Warehouse
from claimscope.sources.tables import load, create_small_dataframe


def assign_deciles(spark: SparkSession, source: str) -> DataFrame:
    """Assign a global rank and risk decile to every claim with a finite challenger score.

    Rank 1 and decile 1 are the lowest risk.
    """
    scores = load(spark, source, "claim_scores").filter(is_finite(CHALLENGER_SCORE))
    ranked = lift.assign_deciles(
        scores.select("claim_id", col(CHALLENGER_SCORE).alias("score")), "score"
    )
    return ranked.select("claim_id", "score", col("rank").alias("risk_rank"), "decile")


def lift_table(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Compute lift chart data for each model, overwrite ``lift_table`` and return the result.

    Actual cost should rise steeply from decile to decile, and predicted cost should stay close to it.
    """
    claims = materialize(
        load_evaluation_claims(spark, source).select(
            "claim_id", policy.COST_COLUMN, *MODEL_SCORE_COLUMNS.values()
        )
    )
    deciles = lift.lift_table(
        unpivot_predictions(claims, MODEL_SCORE_COLUMNS), by=["model"]
    )
    stored = (
        Warehouse.at(spark, output_dir)
        .table("lift_table")
        .replace(lift.sort_by_decile(deciles, "model"))
    )
    return lift.sort_by_decile(stored, "model")


def lift_ratio(spark: SparkSession, source: str) -> DataFrame:
    """Compute the ratio of actual cost in the challenger's top risk decile to that in its bottom decile.

    The ratio is reported overall and per brand, which controls for differences between brands. Each group
    requires at least ten claims.
    """
    claims = materialize(
        load_evaluation_claims(spark, source).select(
            "claim_id", "brand", policy.COST_COLUMN, CHALLENGER_SCORE
        )
    )
    claims = claims.withColumn("scope", explode(array(lit("all"), lit("brand"))))
    claims = claims.withColumn("brand", when(col("scope") == "brand", col("brand")))
    group_cols = ["scope", "brand"]
    return lift.lift_ratio(
        lift.lift_table(claims, score=CHALLENGER_SCORE, by=group_cols), group_cols
    )


def double_lift_chart(spark: SparkSession, source: str) -> DataFrame:
    """Report which model is closer to actual cost in each decile of the challenger-to-incumbent score ratio.

    The models disagree most in the first and last deciles, so those are the most informative.
    Only claims where both scores are positive are included.
    """
    claims = load_evaluation_claims(spark, source).filter(
        (col(INCUMBENT_SCORE) > 0) & (col(CHALLENGER_SCORE) > 0)
    )
    ratio = (col(CHALLENGER_SCORE) / col(INCUMBENT_SCORE)).alias("ratio")
    claims = materialize(
        claims.select(
            "claim_id", ratio, policy.COST_COLUMN, INCUMBENT_SCORE, CHALLENGER_SCORE
        )
    )
    means = (
        lift.assign_deciles(claims, "ratio")
        .groupBy("decile")
        .agg(
            F.count("*").alias("claims"),
            *(
                avg(score_col).alias(f"avg_{model}")
                for model, score_col in MODEL_SCORE_COLUMNS.items()
            ),
            avg(policy.COST_COLUMN).alias("avg_actual_cost"),
        )
    )
    incumbent_error, challenger_error = (
        F.abs(col(f"avg_{model}") - col("avg_actual_cost"))
        for model in MODEL_SCORE_COLUMNS
    )
    return means.withColumn(
        "closer_model",
        when(challenger_error < incumbent_error, "challenger").otherwise("incumbent"),
    )


def decile_migration(spark: SparkSession, source: str) -> DataFrame:
    """Summarize how claims would move between risk deciles if the challenger replaced the incumbent.

    ``share`` is the fraction of an incumbent decile in each transition. If claims that move up cost more
    than those that stay, the disruption to claim handling is justified.
    """
    claims = load_evaluation_claims(spark, source).select(
        "claim_id", policy.COST_COLUMN, *MODEL_SCORE_COLUMNS.values()
    )
    for model, score_col in MODEL_SCORE_COLUMNS.items():
        passthrough_cols = [name for name in claims.columns if name != score_col]
        ranked = lift.assign_deciles(materialize(claims), score_col)
        claims = ranked.select(
            *passthrough_cols, col("decile").alias(f"{model}_decile")
        )
    transitions = claims.groupBy("incumbent_decile", "challenger_decile").agg(
        F.count("*").alias("claims"), avg(policy.COST_COLUMN).alias("avg_actual_cost")
    )
    share = col("claims") / F.sum("claims").over(Window.partitionBy("incumbent_decile"))
    return transitions.select(
        "incumbent_decile",
        "challenger_decile",
        "claims",
        share.alias("share"),
        "avg_actual_cost",
    )


def gini_index(spark: SparkSession, source: str) -> DataFrame:
    """Compute each model's Gini index, which measures how well it separates high-cost from low-cost claims.

    ``normalized_gini`` is 1 for a perfect ranking and about 0 for a random one. Only the order of the scores
    matters. Only claims with a positive cost are included.
    """
    claims = load_evaluation_claims(spark, source).filter(col(policy.COST_COLUMN) > 0)
    claims = claims.select(
        policy.COST_COLUMN,
        *MODEL_SCORE_COLUMNS.values(),
        col(policy.COST_COLUMN).alias("hindsight"),
    )
    predictions = unpivot_predictions(
        claims, {**MODEL_SCORE_COLUMNS, "hindsight": "hindsight"}
    )
    gini_rows = lift.gini(
        predictions, "prediction", policy.COST_COLUMN, by=["model"]
    ).collect()
    perfect_gini = next(
        (row.gini for row in gini_rows if row.model == "hindsight"), None
    )
    rows = [
        (
            row.model,
            row.claims,
            row.gini,
            max(-1.0, min(1.0, row.gini / perfect_gini)) if perfect_gini else None,
        )
        for row in gini_rows
        if row.model in MODEL_SCORE_COLUMNS
    ]
    return create_small_dataframe(
        spark, rows, "model string, claims bigint, gini double, normalized_gini double"
    )


def approx_decile_cuts(
    spark: SparkSession, source: str, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate each model's nine decile boundaries, for binning new claims without ranking them.

    Each boundary is an observed score with a relative rank error of at most ``rank_error``. Only quantile
    summaries are shuffled, and they are merged by tree aggregation.
    """
    scores = load(spark, source, "claim_scores").select(
        *(
            finite_or_null(score_col).alias(model)
            for model, score_col in MODEL_SCORE_COLUMNS.items()
        )
    )
    counts = scores.agg(*(F.count(model) for model in MODEL_SCORE_COLUMNS)).first()
    probabilities = [boundary / lift.DECILES for boundary in range(1, lift.DECILES)]
    quantiles = scores.approxQuantile(
        list(MODEL_SCORE_COLUMNS), probabilities, rank_error
    )
    rows = [
        (model, boundary, count, quantile)
        for model, count, model_quantiles in zip(MODEL_SCORE_COLUMNS, counts, quantiles)
        for boundary, quantile in enumerate(sorted(model_quantiles), 1)
    ]
    return create_small_dataframe(
        spark, rows, "model string, boundary int, scored_claims bigint, cut double"
    )
