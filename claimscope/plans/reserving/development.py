"""Claim development triangles, chain-ladder projections and time to settlement."""

import logging
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    greatest,
    lead,
    lit,
    product,
    quarter,
    sequence,
    trunc,
    try_divide,
    when,
    year,
)

from claimscope import policy
from claimscope.functions.numeric import finite_or_null, is_finite, sum_or_zero
from claimscope.operators.joins import null_safe_join
from claimscope.sources.scratch import materialize
from claimscope.sources.stored import Warehouse
from claimscope.sources.tables import load

log = logging.getLogger(__name__)

_COHORT_KEY = ["claim_type", "incident_quarter"]
_ULTIMATE_COLUMNS = {"reported_claims": "ultimate_claims", "incurred": "ultimate_cost"}


def development_triangles(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    valuation_date: date = policy.VALUATION_DATE,
) -> DataFrame:
    """Overwrite ``development_triangles`` with cumulative development by claim type and incident quarter.

    Each row holds the reported and settled claim counts and the paid and incurred amounts at the end of its
    zero-based ``development_quarter``. Incurred is payments plus the initial reserves of open claims. A claim
    counts as settled only if it has a finite cost and a settlement date on or after its report date.
    """
    triangles = _build_development_triangles(spark, source, valuation_date)
    return (
        Warehouse.at(spark, output_dir)
        .table("development_triangles")
        .replace(triangles)
    )


def reserve_unreported_claims(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    valuation_date: date = policy.VALUATION_DATE,
) -> DataFrame:
    """Project ultimate and unreported (IBNR) claim counts and cost per cohort with the chain-ladder method.

    Assumes a claim type's recent incident quarters develop as its older ones did. An age-to-age factor defaults
    to 1 unless the totals at both ages are positive. Overwrites ``development_reserve`` with the total reserve
    (ultimate cost minus payments) and its unreported portion.
    """
    triangles = materialize(_build_development_triangles(spark, source, valuation_date))
    cohort_window = Window.partitionBy(*_COHORT_KEY).orderBy("development_quarter")
    age_pairs = triangles.withColumns(
        {f"next_{name}": lead(name).over(cohort_window) for name in _ULTIMATE_COLUMNS}
    )

    def age_to_age_factor(name: str) -> Column:
        current_total = F.sum(name)
        next_total = F.sum(f"next_{name}")
        return (
            when((current_total > 0) & (next_total > 0), next_total / current_total)
            .otherwise(1.0)
            .alias(name)
        )

    factor_keys = ["claim_type", "development_quarter"]
    factors = (
        age_pairs.filter("next_incurred IS NOT NULL")
        .groupBy(*factor_keys)
        .agg(*map(age_to_age_factor, _ULTIMATE_COLUMNS))
    )
    to_ultimate_window = Window.partitionBy("claim_type").orderBy(
        desc("development_quarter")
    )
    cumulative_factors = factors.select(
        *factor_keys,
        *(
            product(name).over(to_ultimate_window).alias(f"{name}_growth")
            for name in _ULTIMATE_COLUMNS
        ),
    )

    latest_diagonal = null_safe_join(
        age_pairs.filter("next_incurred IS NULL"),
        cumulative_factors,
        factor_keys,
        "left",
    )
    ultimates = [
        (col(name) * coalesce(f"{name}_growth", lit(1.0))).alias(alias)
        for name, alias in _ULTIMATE_COLUMNS.items()
    ]
    unreported_count = greatest(
        col("ultimate_claims") - col("reported_claims"), lit(0.0)
    )
    unreported_cost = try_divide(
        unreported_count * col("ultimate_cost"), "ultimate_claims"
    )
    projected = latest_diagonal.select(
        *_COHORT_KEY, "reported_claims", "paid", "incurred", *ultimates
    )
    projected = projected.withColumns(
        {"unreported_claims": unreported_count, "unreported_cost": unreported_cost}
    )
    projected = materialize(projected)

    totals = projected.agg(
        sum_or_zero(col("ultimate_cost") - col("paid")).alias("total_reserve"),
        sum_or_zero("unreported_cost").alias("unreported_reserve"),
    )
    totals = (
        Warehouse.at(spark, output_dir)
        .table("development_reserve")
        .replace(totals)
        .first()
    )
    log.info(
        "The reserve is %.2f, of which %.2f is for claims not yet reported", *totals
    )
    return projected


def time_to_settlement(
    spark: SparkSession, source: str, valuation_date: date = policy.VALUATION_DATE
) -> DataFrame:
    """Estimate the share of claims still open by days since report, for each claim type.

    Uses the Kaplan-Meier estimator. Claims open at the valuation date are right-censored, since dropping them
    would understate durations for slow-settling types. Claims with a cost but no valid settlement date are
    excluded because they are closed with an unknown duration.
    """
    has_cost = col(policy.COST_COLUMN).isNotNull()
    settled_on = col("settled_on")
    claims = _load_claims_with_dates(spark, source).filter(
        _in_book_period("reported_on", valuation_date)
    )
    claims = claims.filter(~has_cost | (settled_on >= col("reported_on")))
    is_settled = has_cost & (settled_on <= valuation_date)
    duration = datediff(
        when(is_settled, settled_on).otherwise(valuation_date), "reported_on"
    )
    duration_counts = claims.groupBy("claim_type", duration.alias("duration_days")).agg(
        count("*").alias("leaving"), count_if(is_settled).alias("settled_claims")
    )
    # Window partitions stay small: each claim type has at most one row per day of the book period.
    type_window = Window.partitionBy("claim_type")
    duration_counts = duration_counts.withColumn(
        "at_risk", F.sum("leaving").over(type_window.orderBy(desc("duration_days")))
    )
    open_share = product(1 - col("settled_claims") / col("at_risk")).over(
        type_window.orderBy("duration_days")
    )
    return duration_counts.filter("settled_claims > 0").select(
        "claim_type",
        "duration_days",
        "at_risk",
        "settled_claims",
        open_share.alias("open_share"),
    )


def _load_claims_with_dates(spark: SparkSession, source: str) -> DataFrame:
    return load(spark, source, "claims").join(
        load(spark, source, "claim_dates"), "claim_id"
    )


def _in_book_period(date_col: str, valuation_date: date) -> Column:
    return col(date_col).between(
        valuation_date - timedelta(days=policy.BOOK_DAYS - 1), valuation_date
    )


def _quarters_between(start: Column, end: Column) -> Column:
    return 4 * (year(end) - year(start)) + quarter(end) - quarter(start)


def _build_development_triangles(
    spark: SparkSession, source: str, valuation_date: date
) -> DataFrame:
    """Build the triangles, pre-aggregating by report and settlement quarter to avoid exploding claim-level rows."""
    incident_date, reported_on, settled_on = map(
        col, ("incident_date", "reported_on", "settled_on")
    )
    claims = _load_claims_with_dates(spark, source).filter(
        _in_book_period("incident_date", valuation_date)
    )
    has_valid_settlement = is_finite(policy.COST_COLUMN) & (settled_on >= reported_on)
    grouped = claims.filter(reported_on.between(incident_date, valuation_date)).groupBy(
        "claim_type",
        trunc(incident_date, "quarter").alias("incident_quarter"),
        _quarters_between(incident_date, reported_on).alias("reported_in"),
        when(has_valid_settlement, _quarters_between(incident_date, settled_on)).alias(
            "settled_in"
        ),
    )
    grouped = grouped.agg(
        count("*").alias("claims"),
        F.sum(finite_or_null(policy.COST_COLUMN)).alias("cost"),
        F.sum(finite_or_null("initial_reserve")).alias("reserve"),
    )

    completed_quarters = _quarters_between(
        col("incident_quarter"), lit(valuation_date + timedelta(days=1))
    )
    exploded = grouped.filter(completed_quarters > 0).withColumn(
        "development_quarter", explode(sequence(lit(0), completed_quarters - 1))
    )
    is_reported, is_settled = (
        col(name) <= col("development_quarter")
        for name in ("reported_in", "settled_in")
    )
    return exploded.groupBy(*_COHORT_KEY, "development_quarter").agg(
        F.sum(when(is_reported, col("claims")).otherwise(0)).alias("reported_claims"),
        F.sum(when(is_settled, col("claims")).otherwise(0)).alias("settled_claims"),
        sum_or_zero(when(is_settled, col("cost"))).alias("paid"),
        sum_or_zero(
            when(is_settled, col("cost")).when(is_reported, col("reserve"))
        ).alias("incurred"),
    )
