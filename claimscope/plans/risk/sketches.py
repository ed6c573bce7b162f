"""Approximate dashboard metrics from sketches that are built per partition and then merged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    explode,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    split,
    year,
)

from claimscope import policy
from claimscope.functions.numeric import is_positive
from claimscope.sources.tables import load

# 2 ** 14 registers give distinct counts a standard error of 0.8%. Low cardinalities are nearly exact.
HLL_LOG_REGISTERS = 14

# Number of intermediate tasks that merge the per-partition frequent-items sketches before the final merge.
MERGE_TASKS = 256


def approx_store_severity(
    spark: SparkSession, source: str, rank_error: float = 0.005
) -> DataFrame:
    """Estimate the median and 95th percentile of paid claim cost for each store.

    Each estimate is an observed cost for that store, with a relative rank error of at most ``rank_error``.
    """
    paid_claims = load(spark, source, "claims").filter(
        col("store_id").isNotNull() & is_positive(policy.COST_COLUMN)
    )
    estimates = percentile_approx(policy.COST_COLUMN, [0.5, 0.95], int(1 / rank_error))
    store_stats = paid_claims.groupBy("store_id").agg(
        count("*").alias("claims"), estimates.alias("estimates")
    )
    return store_stats.select(
        "store_id",
        "claims",
        get("estimates", 0).alias("p50"),
        get("estimates", 1).alias("p95"),
    )


def approx_stores_affected(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the distinct store count for each claim type with HyperLogLog, per year and across all years.

    Distinguishes widespread hazards from those recurring at the same sites. The all-years row has a null
    ``incident_year`` and is the union of the yearly sketches, so each store is counted once.
    """
    claims = load(spark, source, "claims").filter(
        col("store_id").isNotNull() & col("incident_date").isNotNull()
    )
    yearly_sketches = claims.groupBy(
        "claim_type", year("incident_date").alias("year")
    ).agg(
        count("*").alias("claims"),
        hll_sketch_agg("store_id", HLL_LOG_REGISTERS).alias("stores"),
    )
    period_sketches = yearly_sketches.withColumn(
        "incident_year", explode(array("year", lit(None)))
    )
    return period_sketches.groupBy("claim_type", "incident_year").agg(
        F.sum("claims").alias("claims"),
        hll_sketch_estimate(hll_union_agg("stores")).alias("stores_affected"),
    )


def approx_frequent_hazards(
    spark: SparkSession, source: str, min_share: float = 0.002
) -> DataFrame:
    """Find the (store, claim type) pairs that each account for more than ``min_share`` of all claims.

    There are no false negatives, and no pair below half that share is returned. Counts come from a fixed-size
    frequent-items sketch, which avoids shuffling the many rare pairs. They are overestimated by at most
    ``min_share / 4`` of the total claim count.
    """
    # The sketch overcounts by at most 3.5 / slots of all rows, and has 4 / 3 slots for each tracked item.
    max_items_tracked = int(12 / min_share)
    claims = load(spark, source, "claims").filter(
        col("store_id").isNotNull() & col("claim_type").isNotNull()
    )
    pairs = claims.select(
        concat_ws(":", "store_id", "claim_type").alias("pair"),
        (spark_partition_id() % MERGE_TASKS).alias("task"),
    )
    partial_sketches = pairs.groupBy("task").agg(
        count("*").alias("claims"),
        expr(f"approx_top_k_accumulate(pair, {max_items_tracked})").alias("sketch"),
    )
    # Group by a constant: a global aggregate would also run the combiner on empty partitions, where it fails.
    merged_sketch = partial_sketches.groupBy(lit("all")).agg(
        F.sum("claims").alias("total_claims"),
        expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
    )
    top_pairs = merged_sketch.select(
        "total_claims",
        inline(expr(f"approx_top_k_estimate(sketch, {int(2 / min_share)})")),
    )
    key_parts = split("item", ":", 2)
    return top_pairs.filter(col("count") > min_share * col("total_claims")).select(
        key_parts[0].cast("bigint").alias("store_id"),
        key_parts[1].alias("claim_type"),
        col("count").alias("estimated_claims"),
        "total_claims",
    )
