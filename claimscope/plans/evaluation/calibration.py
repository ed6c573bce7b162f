"""Calibration of challenger scores to unbiased cost estimates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from claimscope import policy
from claimscope.operators.isotonic import calibrate, fit_isotonic
from claimscope.operators.portfolio import cost_totals
from claimscope.plans.scored import CHALLENGER_SCORE, load_scored_claims
from claimscope.sources.stored import Warehouse

CALIBRATION_TABLE = "score_calibration"


def calibrate_scores(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Calibrate challenger scores against settled costs using isotonic regression.

    A model can rank well and still predict too low for reserving. Calibration preserves score order and makes
    the estimates sum to the actual cost. Overwrites ``score_calibration`` with the fitted step function, which
    ``operators.isotonic.calibrate`` applies to new scores, and returns the calibration for each distinct score.
    """
    claims = load_scored_claims(spark, source, policy.COST_COLUMN, CHALLENGER_SCORE)
    totals = cost_totals(claims, [col(CHALLENGER_SCORE).alias("score")])
    steps = (
        Warehouse.at(spark, output_dir)
        .table(CALIBRATION_TABLE)
        .replace(fit_isotonic(totals))
    )
    scores = totals.select(
        "score", "claims", (col("total_cost") / col("claims")).alias("mean_cost")
    )
    return calibrate(scores, steps, key="score")
