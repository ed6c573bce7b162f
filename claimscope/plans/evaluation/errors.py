"""Prediction error metrics for logged scores against final costs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    desc,
    explode,
    grouping,
    inline,
    lit,
    percentile,
    sequence,
    sqrt,
    struct,
    trunc,
    try_divide,
    when,
)

from claimscope import policy
from claimscope.functions.metrics import absolute_error, rmse, squared_error
from claimscope.operators.comparison import bootstrap_means, compare_models
from claimscope.operators.joins import null_safe_join
from claimscope.operators.keys import top_per_group
from claimscope.plans.scored import (
    CHALLENGER_SCORE,
    MODEL_SCORE_COLUMNS,
    load_evaluation_claims,
    load_scored_claims,
)

TRAILING_MONTHS = 12


def compare_logged_models(spark: SparkSession, source: str) -> DataFrame:
    """Compare the incumbent and challenger by RMSE and MAE on the same claims, and report the winner.

    The challenger wins only with a strictly lower RMSE.
    """
    return compare_models(load_evaluation_claims(spark, source), MODEL_SCORE_COLUMNS)


def _error_columns() -> dict[str, Column]:
    """Return per-claim squared and absolute error expressions for each model."""
    return {
        f"{model}_{error_type}": error_fn(policy.COST_COLUMN, score_col)
        for model, score_col in MODEL_SCORE_COLUMNS.items()
        for error_type, error_fn in (
            ("squared", squared_error),
            ("absolute", absolute_error),
        )
    }


def errors_by_segment(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate each model's errors by brand and region, with subtotals, to show where it underperforms.

    ``level`` is 'segment', 'brand' or 'all', and distinguishes subtotals from rows with a null brand or region.
    """
    measures = {
        "claims": lit(1),
        "actual_total": col(policy.COST_COLUMN),
        **_error_columns(),
    }
    measures |= {
        score_col: col(score_col) for score_col in MODEL_SCORE_COLUMNS.values()
    }
    segments = (
        load_evaluation_claims(spark, source)
        .groupBy("brand", "region")
        .agg(*(F.sum(measure).alias(name) for name, measure in measures.items()))
    )
    # Roll up the pre-aggregated segments to avoid duplicating every claim for each grouping level.
    level = (
        when(grouping("brand") == 1, "all")
        .when(grouping("region") == 1, "brand")
        .otherwise("segment")
    )
    rolled_up = segments.rollup("brand", "region").agg(
        level.alias("level"), *(F.sum(name).alias(name) for name in measures)
    )
    model_metrics = [
        struct(
            lit(model).alias("model"),
            sqrt(col(f"{model}_squared") / col("claims")).alias("rmse"),
            (col(f"{model}_absolute") / col("claims")).alias("mae"),
            col(score_col).alias("predicted_total"),
        )
        for model, score_col in MODEL_SCORE_COLUMNS.items()
    ]
    return rolled_up.select("*", inline(array(*model_metrics))).select(
        "model",
        "level",
        "brand",
        "region",
        "claims",
        "rmse",
        "mae",
        "actual_total",
        "predicted_total",
    )


def monthly_backtest(spark: SparkSession, source: str) -> DataFrame:
    """Compute the challenger's error by incident month to detect model drift.

    ``trailing_ratio`` is actual over predicted cost in a trailing window of twelve calendar months, which
    smooths out seasonality. A ratio rising above 1 means that costs are growing faster than predictions.
    """
    claims = load_scored_claims(
        spark, source, policy.COST_COLUMN, CHALLENGER_SCORE
    ).filter(col("incident_date").isNotNull())
    measures = {
        "claims": count("*"),
        "actual_total": F.sum(policy.COST_COLUMN),
        "predicted_total": F.sum(CHALLENGER_SCORE),
        "rmse": rmse(policy.COST_COLUMN, CHALLENGER_SCORE),
    }
    monthly_metrics = claims.groupBy(
        trunc("incident_date", "month").alias("month")
    ).agg(*(measure.alias(name) for name, measure in measures.items()))
    # Explode each month into the trailing windows that include it: its own and the next eleven.
    exploded = monthly_metrics.withColumn(
        "lag", explode(sequence(lit(0), lit(TRAILING_MONTHS - 1)))
    )
    trailing_predicted = F.sum("predicted_total")
    return (
        exploded.groupBy(add_months("month", "lag").alias("incident_month"))
        .agg(
            *(F.max(when(col("lag") == 0, col(name))).alias(name) for name in measures),
            when(
                trailing_predicted > 0,
                try_divide(F.sum("actual_total"), trailing_predicted),
            ).alias("trailing_ratio"),
        )
        .filter(col("claims").isNotNull())
    )


def worst_misses(spark: SparkSession, source: str, per_brand: int = 20) -> DataFrame:
    """Return the claims that the challenger underestimated most for each brand.

    ``error_share`` is the claim's fraction of the brand's total squared error. A few shock losses often account
    for most of it, and reviewing their claim files shows what the model is missing.
    """
    residual = col(policy.COST_COLUMN) - col(CHALLENGER_SCORE)
    claims = load_scored_claims(
        spark, source, policy.COST_COLUMN, CHALLENGER_SCORE
    ).select("claim_id", "brand", policy.COST_COLUMN, CHALLENGER_SCORE)
    underestimated = claims.withColumn("miss", residual).filter(col("miss") > 0)
    top_residuals = top_per_group(
        underestimated, ["brand"], [desc("miss"), "claim_id"], per_brand, "miss_rank"
    )
    totals = claims.groupBy("brand").agg(
        F.sum(residual * residual).alias("squared_total")
    )
    error_share = try_divide(residual * residual, "squared_total").alias("error_share")
    return null_safe_join(top_residuals, totals, ["brand"]).select(
        "claim_id",
        "brand",
        "miss_rank",
        policy.COST_COLUMN,
        CHALLENGER_SCORE,
        "miss",
        error_share,
    )


def bootstrap_model_gap(
    spark: SparkSession, source: str, resamples: int = 200
) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for the challenger's RMSE and MAE improvement over the incumbent.

    Costs are long-tailed, so a few claims can dominate a comparison. ``challenger_better`` is true only if the
    entire interval is above zero. Both models use the same resamples, which are reproducible across runs.
    """
    means = bootstrap_means(
        load_evaluation_claims(spark, source), "claim_id", _error_columns(), resamples
    )
    gaps = means.withColumns(
        {
            "rmse": sqrt("incumbent_squared") - sqrt("challenger_squared"),
            "mae": col("incumbent_absolute") - col("challenger_absolute"),
        }
    ).unpivot(["resample", "rows"], ["rmse", "mae"], "metric", "gap")
    is_original = col("resample") == 0
    resampled_gap = when(~is_original, col("gap"))
    intervals = gaps.groupBy("metric").agg(
        F.max(when(is_original, col("rows"))).cast("bigint").alias("claims"),
        F.max(when(is_original, col("gap"))).alias("gap"),
        percentile(resampled_gap, 0.025).alias("gap_low"),
        percentile(resampled_gap, 0.975).alias("gap_high"),
    )
    return intervals.withColumn("challenger_better", col("gap_low") > 0)
