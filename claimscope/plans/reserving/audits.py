"""Audits of the portfolio's current reserves and litigation flags."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, datediff, when

from claimscope import policy
from claimscope.functions.columns import first_match
from claimscope.functions.dates import valuation_date
from claimscope.functions.numeric import finite_or_null, sum_or_zero
from claimscope.operators import portfolio
from claimscope.operators.rules import flag_litigation, reserve_tier
from claimscope.plans.scored import CHALLENGER_SCORE, load_scored_claims
from claimscope.sources.tables import load

# Maps each age band to its exclusive upper bound in days.
AGE_BANDS = {"future": 0, "0-89": 90, "90-364": 365, "365-1799": 1800}
OLDEST_BAND = "1800+"


def reserve_tier_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count the initial reserves below, within and above the standard band for each claim type.

    ``mean_position`` is the mean relative position of in-band reserves, from 0 (lower bound) to 1 (upper bound).
    """
    claims = load(spark, source, "claims").select(
        "claim_type",
        reserve_tier().alias("band"),
        finite_or_null("initial_reserve").alias("reserve"),
    )
    reserve = col("reserve")
    base = col("band.base")
    span = col("band.span")
    in_band = (reserve >= base) & (reserve < base + span)
    return claims.groupBy("claim_type", col("band.name").alias("tier")).agg(
        count("*").alias("claims"),
        count_if(reserve.isNull()).alias("no_reserve"),
        count_if(reserve < base).alias("below_band"),
        count_if(in_band).alias("in_band"),
        count_if(reserve >= base + span).alias("above_band"),
        avg(when(in_band, (reserve - base) / span)).alias("mean_position"),
    )


def reserve_adequacy(spark: SparkSession, source: str) -> DataFrame:
    """Compare initial reserves with the challenger model's predicted cost, by brand and region.

    ``excess`` is the surplus on over-reserved claims and ``shortfall`` is the deficit on under-reserved
    claims. Includes both open and settled claims.
    """
    claims = load_scored_claims(spark, source, "initial_reserve", CHALLENGER_SCORE)
    return portfolio.reserve_adequacy(claims, prediction=CHALLENGER_SCORE)


def litigation_flag_audit(
    spark: SparkSession, source: str, threshold: float = policy.LITIGATION_THRESHOLD
) -> DataFrame:
    """Cross-tabulate the cost-threshold litigation flag against the legal team's recorded flag, by brand.

    ``rule_flag`` is null for claims without a finite cost. ``brand_share`` sums to 1 within each brand.
    """
    claims = load(spark, source, "claims").withColumn(
        "cost", finite_or_null(policy.COST_COLUMN)
    )
    flagged = flag_litigation(claims, "cost", threshold, "rule_flag").withColumnRenamed(
        "is_litigated", "recorded_flag"
    )
    flag_cols = ["rule_flag", "recorded_flag"]
    flag_stats = flagged.groupBy("brand", *flag_cols).agg(
        count("*").alias("claims"), avg("cost").alias("mean_cost")
    )
    brand_share = col("claims") / F.sum("claims").over(Window.partitionBy("brand"))
    return flag_stats.select(
        "brand", *flag_cols, "claims", brand_share.alias("brand_share"), "mean_cost"
    )


def open_claim_ageing(
    spark: SparkSession, source: str, as_of: date | None = policy.VALUATION_DATE
) -> DataFrame:
    """Aggregate open claims and their reserves by brand and age band at ``as_of`` (today if None).

    Old open claims are either disputed or forgotten, and they tie up capital in both cases.
    """
    age_days = datediff(valuation_date(as_of), "incident_date")
    band_rules = [
        (age_days.isNull(), "unknown"),
        *((age_days < limit, name) for name, limit in AGE_BANDS.items()),
    ]
    open_claims = load(spark, source, "claims").filter(col(policy.COST_COLUMN).isNull())
    return open_claims.groupBy(
        "brand", first_match(band_rules, OLDEST_BAND).alias("age_band")
    ).agg(
        count("*").alias("open_claims"),
        sum_or_zero(finite_or_null("initial_reserve")).alias("total_reserve"),
        F.min("incident_date").alias("oldest_incident"),
    )
