"""Loaders for claims joined with cost predictions from the two external models."""

from pyspark.sql import DataFrame, SparkSession

from claimscope import policy
from claimscope.functions.columns import all_of
from claimscope.functions.numeric import is_finite
from claimscope.sources.tables import load

INCUMBENT_SCORE = "incumbent_score"
CHALLENGER_SCORE = "challenger_score"

# The incumbent is listed first so that it wins ties.
MODEL_SCORE_COLUMNS = {"incumbent": INCUMBENT_SCORE, "challenger": CHALLENGER_SCORE}


def load_scored_claims(
    spark: SparkSession, source: str, *finite_cols: str
) -> DataFrame:
    """Inner-join claims to their scores, keeping rows where all ``finite_cols`` are finite.

    The join key is unique on both sides, so there is no skew. The filters are pushed down to both scans.
    """
    joined = load(spark, source, "claims").join(
        load(spark, source, "claim_scores"), "claim_id"
    )
    return joined.filter(all_of(is_finite(name) for name in finite_cols))


def load_evaluation_claims(spark: SparkSession, source: str) -> DataFrame:
    """Load settled claims with a finite cost and finite scores from both models, regardless of sign."""
    return load_scored_claims(
        spark, source, policy.COST_COLUMN, INCUMBENT_SCORE, CHALLENGER_SCORE
    )
