"""Data quality checks for the claims table, run before downstream processing."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collate,
    count,
    inline,
    lit,
    regexp_replace,
    struct,
    trim,
    when,
)

from claimscope import policy
from claimscope.functions.columns import any_of, true_condition_names
from claimscope.functions.dates import in_book_period
from claimscope.functions.numeric import is_finite
from claimscope.operators.features import count_categories
from claimscope.operators.sampling import preview
from claimscope.sources.scratch import materialize
from claimscope.sources.stored import Warehouse
from claimscope.sources.tables import load

# A claim that fails one of these cannot be used to fit a cost model.
BLOCKING_CHECKS = ("cost_missing", "cost_not_positive", "age_missing")


def preview_claims(spark: SparkSession, source: str, rows: int = 10) -> DataFrame:
    """Return the claims with the lowest IDs as a deterministic preview of the table."""
    return preview(load(spark, source, "claims"), rows, order_by=["claim_id"])


def validate_claims(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    as_of: date = policy.VALUATION_DATE,
) -> DataFrame:
    """Count failures for each data quality check and quarantine claims that fail a blocking check.

    Overwrites ``quarantined_claims``, where ``reasons`` lists every check a claim failed, and ``valid_claims``
    with the remaining claims. Returns one row per check, plus one for 'any', with the lowest failing claim ID
    as a starting point for debugging.
    """
    warehouse = Warehouse.at(spark, output_dir)
    claims = load(spark, source, "claims")
    stores = load(spark, source, "stores")
    checks = _row_checks(as_of)
    check_names = [*checks, "unknown_store"]
    flagged = claims.withColumns(checks)
    is_blocked = any_of(col(name) for name in BLOCKING_CHECKS)

    reasons = true_condition_names({name: col(name) for name in check_names}).alias(
        "reasons"
    )
    quarantined = _flag_unknown_stores(flagged.filter(is_blocked), stores).select(
        *claims.columns, reasons
    )
    warehouse.table("quarantined_claims").replace(quarantined)
    warehouse.table("valid_claims").replace(
        flagged.filter(~is_blocked).select(claims.columns)
    )

    # Aggregate before the store lookup to avoid join skew from high-volume stores.
    counts = flagged.groupBy("store_id", *checks).agg(
        count("*").alias("claims"), F.min("claim_id").alias("first")
    )
    counts = _flag_unknown_stores(counts, stores).withColumn(
        "any", any_of(col(name) for name in check_names)
    )
    report = array(*(_summarize_check(name) for name in [*check_names, "any"]))
    return counts.agg(report.alias("report")).select(inline("report"))


def _row_checks(as_of: date) -> dict[str, Column]:
    """Build the row-level checks. Each expression is true on failure and never null."""
    cost = col(policy.COST_COLUMN)
    age = col("store_age_years")
    incident_date = col("incident_date")
    return {
        "cost_missing": ~is_finite(cost),
        "cost_not_positive": is_finite(cost) & (cost <= 0),
        "age_missing": age.isNull(),
        "age_negative": age.isNotNull() & (age < 0),
        "date_missing": incident_date.isNull(),
        "date_out_of_range": incident_date.isNotNull()
        & ~in_book_period(incident_date, as_of),
        "category_missing": any_of(
            col(name).isNull() | (col(name) == "")
            for name in policy.CATEGORICAL_FEATURES
        ),
    }


def _flag_unknown_stores(df: DataFrame, stores: DataFrame) -> DataFrame:
    joined = df.join(
        stores.select("store_id", lit(True).alias("listed")), "store_id", "left"
    )
    return joined.withColumn(
        "unknown_store", col("store_id").isNotNull() & col("listed").isNull()
    )


def _summarize_check(check_name: str) -> Column:
    return struct(
        lit(check_name).alias("check_name"),
        coalesce(F.sum(when(col(check_name), col("claims"))), lit(0)).alias(
            "failed_claims"
        ),
        coalesce(F.sum("claims"), lit(0)).alias("checked_claims"),
        F.min(when(col(check_name), col("first"))).alias("first_claim_id"),
        lit(check_name in BLOCKING_CHECKS).alias("blocks_training"),
    )


def spelling_variants(spark: SparkSession, source: str) -> DataFrame:
    """Find brands, regions and claim types that are spelling variants of a more frequent value.

    Categories are entered manually and matched exactly, so each variant gets its own feature slot and misses
    the rules and rating terms of its ``usual_spelling``. Values are variants if they differ only in case,
    whitespace or Unicode normalization form. The result lists corrections to make at the source.
    """
    counts = materialize(
        count_categories(load(spark, source, "claims"), policy.CATEGORICAL_FEATURES)
    )
    normalized = trim(regexp_replace("category", r"(?U)\s+", " "))
    spellings = counts.withColumn("word", collate(normalized, "UNICODE_CI"))
    most_common = F.min(struct(-col("claims"), "category", "claims"))
    canonical = spellings.groupBy("feature", "word").agg(
        most_common["category"].alias("usual_spelling"),
        most_common["claims"].alias("usual_claims"),
    )
    variants = spellings.join(canonical, ["feature", "word"]).filter(
        col("category") != col("usual_spelling")
    )
    return variants.drop("word")
