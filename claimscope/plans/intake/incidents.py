"""Transformation of raw incident records into claims."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, month

from claimscope import policy
from claimscope.functions.columns import any_of, true_condition_names
from claimscope.functions.dates import subtract_days
from claimscope.functions.numeric import is_fraction, is_positive
from claimscope.operators.rules import (
    apply_rules,
    assign_reserve,
    classify_claims,
    develop_cost,
    flag_litigation,
)
from claimscope.sources.schemas import SCHEMAS
from claimscope.sources.stored import Warehouse
from claimscope.sources.tables import load


def build_claims_table(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Build and store the claims table from raw incidents.

    Deduplicates incidents, then derives the incident date, claim type, initial reserve, final cost and
    litigation flag using the standard rules. Overwrites ``claims`` with the result, and ``rejected_incidents``
    with incidents whose date or cost inputs are invalid, along with their ``reasons``.
    """
    return write_claims_table(source, Warehouse.at(spark, output_dir))


def write_claims_table(source: str, warehouse: Warehouse) -> DataFrame:
    """Write the claims table to the given warehouse. See ``build_claims_table``."""
    incidents = load(warehouse.spark, source, "incidents")
    error_conditions = _incident_error_conditions()
    is_rejected = any_of(error_conditions.values())

    rejected = (
        incidents.filter(is_rejected)
        .distinct()
        .withColumn("reasons", true_condition_names(error_conditions))
    )
    warehouse.table("rejected_incidents").replace(rejected)

    claims = (
        incidents.filter(~is_rejected)
        .distinct()
        .withColumn("incident_date", subtract_days("reported_on", "days_before"))
        .transform(classify_claims)
        .transform(assign_reserve)
        .transform(develop_cost)
        .transform(flag_litigation)
    )
    return warehouse.table("claims").replace(claims.select(*SCHEMAS["claims"]))


def _incident_error_conditions() -> dict[str, Column]:
    days_before = col("days_before")
    return {
        "no_report_date": col("reported_on").isNull(),
        "bad_days_before": days_before.isNull()
        | ~days_before.between(0, policy.BOOK_DAYS - 1),
        "bad_reserve_position": ~is_fraction("reserve_position"),
        "bad_development_factor": ~is_positive("development_factor"),
    }


def classify_by_rule_book(spark: SparkSession, source: str) -> DataFrame:
    """Assign each incident a claim type and initial reserve from the first matching rule in ``claim_rules``.

    This lets the claims department update its rules without a code change. An incident whose date cannot be
    derived matches only rules with no month condition.
    """
    incidents = load(spark, source, "incidents").select(
        "claim_id",
        "brand",
        "region",
        "store_age_years",
        month(subtract_days("reported_on", "days_before")).alias("incident_month"),
        "reserve_position",
    )
    classified = apply_rules(incidents.distinct(), load(spark, source, "claim_rules"))
    return classified.select("claim_id", "rule_id", "claim_type", "initial_reserve")
