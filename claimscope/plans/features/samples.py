"""Deterministic splits and samples of the claims table, independent of row order and file layout."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, lit

from claimscope import policy
from claimscope.functions.draws import hash_bucket, assign_bucket_label
from claimscope.models.holdout import SPLIT_COLUMN, with_split
from claimscope.operators.sampling import split_counts, stratified_sample
from claimscope.sources.tables import load

COHORT_SHARES = {"control": 0.5, "pilot": 0.4, "audit": 0.1}


def assign_cohorts(
    spark: SparkSession, source: str, shares: Mapping[str, float] = COHORT_SHARES
) -> DataFrame:
    """Assign claims to control, pilot and audit cohorts by hashing ``store_id``.

    Safety measures are tested at store level, so all of a store's claims get the same cohort and ``shares``
    are proportions of stores. Claims with a null ``store_id`` get a null cohort.
    """
    bucketed = load(spark, source, "claims").select(
        "claim_id", "store_id", hash_bucket("store_id").alias("bucket")
    )
    return bucketed.withColumn("cohort", assign_bucket_label("bucket", shares))


def train_test_split(spark: SparkSession, source: str) -> DataFrame:
    """Return each claim's train/test assignment and the row count of its subset.

    This is the 80/20 split that all training jobs use. Assignments are stable as new claims are added.
    """
    claims = with_split(load(spark, source, "claims").select("claim_id"))
    counts = split_counts(claims, SPLIT_COLUMN)
    subset_sizes = create_map(
        *(
            lit(item)
            for name in policy.HOLDOUT_SHARES
            for item in (name, counts.get(name, 0))
        )
    )
    return claims.withColumn(
        "subset_claims", subset_sizes[col(SPLIT_COLUMN)].cast("bigint")
    )


def stratified_audit_sample(
    spark: SparkSession, source: str, per_stratum: int = 25, seed: str = "audit"
) -> DataFrame:
    """Return a deterministic sample for a claim file audit, stratified by brand and claim type.

    Small strata are included in full. The weights sum to the total claim count, so findings can be
    extrapolated to all claims.
    """
    claims = load(spark, source, "claims").select("claim_id", "brand", "claim_type")
    sample = stratified_sample(
        claims, ["brand", "claim_type"], "claim_id", per_stratum, seed
    )
    return sample.withColumnRenamed("stratum_rows", "stratum_claims")
