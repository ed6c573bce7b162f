"""Hazard analyses for risk engineers: hotspots, equipment, seasonality and store claim history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    lag,
    lit,
    try_divide,
    unix_date,
)

from claimscope import policy
from claimscope.functions.dates import book_start_date, in_book_period
from claimscope.functions.numeric import (
    floor_to_multiple,
    is_positive,
    positive_or_null,
)
from claimscope.operators import portfolio
from claimscope.operators.features import calendar_features
from claimscope.operators.joins import global_aggregate
from claimscope.sources.scratch import materialize
from claimscope.sources.tables import load


def _load_paid_claims_with_age_band(spark: SparkSession, source: str) -> DataFrame:
    paid_claims = load(spark, source, "claims").filter(is_positive(policy.COST_COLUMN))
    return paid_claims.withColumn(
        "age_band", floor_to_multiple("store_age_years", policy.AGE_BAND_YEARS)
    )


def risk_hotspots(
    spark: SparkSession, source: str, top: int = 20, min_claims: int = 30
) -> DataFrame:
    """Rank combinations of store age band, claim type and region by mean claim cost.

    Store ages are bucketed into five-year bands. ``min_claims`` prevents a single shock loss from creating a
    hotspot. ``relativity`` is the group's mean cost relative to the mean of all paid claims.
    """
    claims = _load_paid_claims_with_age_band(spark, source)
    return portfolio.find_risk_hotspots(
        claims, ["age_band", "claim_type", "region"], top, min_claims
    )


def fryer_equipment_risk(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate fryer claim costs by region, fryer model and store age band.

    Helps prioritize equipment replacement. Region and fryer model come from the stores table.
    ``claiming_stores`` shows whether a high cost is widespread or comes from one site.
    """
    claims = _load_paid_claims_with_age_band(spark, source).filter(
        col("claim_type").like(policy.FRYER_TIER.pattern)
    )
    store_totals = claims.groupBy("store_id", "age_band").agg(
        count("*").alias("claims"),
        F.sum(policy.COST_COLUMN).alias("total_cost"),
        count_if(col("is_litigated") == 1).alias("litigated"),
        count_if(col("is_litigated").isin(0, 1)).alias("recorded"),
    )
    group_cols = ["region", "fryer_model", "age_band"]
    group_stats = materialize(
        store_totals.join(load(spark, source, "stores"), "store_id")
        .groupBy(*group_cols)
        .agg(
            F.sum("claims").alias("claims"),
            count("*").alias("claiming_stores"),
            F.sum("total_cost").alias("total_cost"),
            try_divide(F.sum("litigated"), F.sum("recorded")).alias("litigated_share"),
        )
    )
    mean_cost = col("total_cost") / col("claims")
    relativity = try_divide(
        mean_cost, global_aggregate(group_stats, portfolio.pooled_mean())
    ).alias("relativity")
    return group_stats.select(
        *group_cols,
        "claims",
        "claiming_stores",
        mean_cost.alias("mean_cost"),
        relativity,
        "litigated_share",
    )


def seasonal_severity(
    spark: SparkSession, source: str, as_of: date = policy.VALUATION_DATE
) -> DataFrame:
    """Compare winter with non-winter claims and weekend with weekday claims, by region, over the book period.

    The ``claims_per_day`` denominator includes days without claims, so seasons are comparable. ``ice_share``
    is the fraction of ice-related claims, which shows their contribution to a winter peak.
    """
    calendar_cols = ["is_winter", "is_weekend"]
    calendar = spark.range(policy.BOOK_DAYS, numPartitions=1).select(
        date_add(lit(book_start_date(as_of)), col("id").cast("int")).alias(
            "incident_date"
        )
    )
    day_counts = (
        calendar_features(calendar)
        .groupBy(*calendar_cols)
        .agg(count("*").alias("days"))
    )
    claims = calendar_features(
        load(spark, source, "claims").filter(in_book_period("incident_date", as_of))
    )
    group_stats = claims.groupBy("region", *calendar_cols).agg(
        count("*").alias("claims"),
        avg(positive_or_null(policy.COST_COLUMN)).alias("mean_cost"),
        (count_if(col("claim_type").like(policy.ICE_TIER.pattern)) / count("*")).alias(
            "ice_share"
        ),
    )
    claims_per_day = (col("claims") / col("days")).alias("claims_per_day")
    return group_stats.join(day_counts, calendar_cols).select(
        "region", *calendar_cols, "claims", claims_per_day, "mean_cost", "ice_share"
    )


def store_claim_history(spark: SparkSession, source: str, days: int = 365) -> DataFrame:
    """For each claim, compute its store's claim count and cost over the prior ``days`` days to spot repeat hazards.

    Same-day claims are excluded. ``days_since_last`` has no lookback limit. The windows run over daily
    aggregates rather than individual claims, so even the busiest store's partition has at most one row per day.
    """
    store_day_keys = ["store_id", "incident_date"]
    claims = load(spark, source, "claims").filter(
        col("store_id").isNotNull() & col("incident_date").isNotNull()
    )
    daily_totals = claims.groupBy(*store_day_keys).agg(
        count("*").alias("claims"),
        F.sum(positive_or_null(policy.COST_COLUMN)).alias("cost"),
    )
    store_window = Window.partitionBy("store_id").orderBy("day")
    lookback_window = store_window.rangeBetween(-days, -1)
    history = daily_totals.withColumn("day", unix_date("incident_date")).select(
        *store_day_keys,
        coalesce(F.sum("claims").over(lookback_window), lit(0)).alias("prior_claims"),
        coalesce(F.sum("cost").over(lookback_window), lit(0.0)).alias("prior_cost"),
        (col("day") - lag("day").over(store_window)).alias("days_since_last"),
    )
    return claims.join(history, store_day_keys).select(
        "claim_id", "prior_claims", "prior_cost", "days_since_last"
    )
