"""Business rules that derive a claim's type, reserve and cost from an incident."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    explode,
    expr,
    isnan,
    lit,
    struct,
    when,
)

from claimscope import policy
from claimscope.functions.columns import ColumnOrName, as_column, first_match
from claimscope.functions.numeric import is_fraction
from claimscope.operators.joins import null_safe_join
from claimscope.policy import ReserveTier
from claimscope.sources.scratch import materialize

# Maps each incident column to the array column it is matched against in the rule table.
_RULE_LIST_COLUMNS = {
    "brand": "brands",
    "region": "regions",
    "incident_month": "incident_months",
}


def classify_claims(
    frame: DataFrame,
    rules: Sequence[tuple[Column | str, str]] = policy.CLAIM_TYPE_RULES,
    default: str = policy.DEFAULT_CLAIM_TYPE,
) -> DataFrame:
    """Set ``claim_type`` from the first matching (condition, type) rule. Conditions may be SQL strings."""
    cases = [
        (expr(condition) if isinstance(condition, str) else condition, label)
        for condition, label in rules
    ]
    return frame.withColumn("claim_type", first_match(cases, default))


def reserve_tier(
    claim_type: ColumnOrName = "claim_type",
    tiers: Sequence[ReserveTier] = policy.RESERVE_TIERS,
    default: ReserveTier = policy.STANDARD_TIER,
) -> Column:
    """Return the ``name``, ``base`` and ``span`` of the first tier whose pattern matches the claim type."""

    def to_struct(tier: ReserveTier) -> Column:
        return struct(
            *(
                lit(getattr(tier, field)).alias(field)
                for field in ("name", "base", "span")
            )
        )

    cases = [
        (as_column(claim_type).like(tier.pattern), to_struct(tier)) for tier in tiers
    ]
    return first_match(cases, to_struct(default))


def _reserve_in_band(base: Column, span: Column, position: ColumnOrName) -> Column:
    return when(is_fraction(position), base + span * as_column(position))


def assign_reserve(
    frame: DataFrame,
    tiers: Sequence[ReserveTier] = policy.RESERVE_TIERS,
    default: ReserveTier = policy.STANDARD_TIER,
    position: ColumnOrName = "reserve_position",
) -> DataFrame:
    """Interpolate ``initial_reserve`` at ``position`` in the claim type's band; null for a position outside [0, 1)."""
    tier = reserve_tier("claim_type", tiers, default)
    return frame.withColumn(
        "initial_reserve", _reserve_in_band(tier["base"], tier["span"], position)
    )


def develop_cost(
    frame: DataFrame,
    reserve: ColumnOrName = "initial_reserve",
    factor: ColumnOrName | float = "development_factor",
    output: str = policy.COST_COLUMN,
) -> DataFrame:
    """Set the final cost to the reserve times a development factor, which may be a column or a constant."""
    return frame.withColumn(output, as_column(reserve) * as_column(factor))


def flag_litigation(
    frame: DataFrame,
    cost: ColumnOrName = policy.COST_COLUMN,
    threshold: float = policy.LITIGATION_THRESHOLD,
    output: str = "is_litigated",
) -> DataFrame:
    """Set the litigation flag to 1 if the cost exceeds the threshold, else 0; null for a null or NaN cost."""
    cost = as_column(cost)
    return frame.withColumn(output, when(~isnan(cost), (cost > threshold).cast("int")))


def apply_rules(incidents: DataFrame, rules: DataFrame) -> DataFrame:
    """Set ``rule_id``, ``claim_type`` and ``initial_reserve`` from the first matching row of a rule table.

    A rule lists the ``brands``, ``regions`` and ``incident_months`` it covers and a ``min_store_age``; null
    matches any value. The lowest ``priority`` wins, with ties broken by the lowest ``rule_id``. Unmatched
    incidents get the default type and the standard band.

    Instead of being evaluated one by one, rules are exploded into the join keys they cover, with null as the
    wildcard. Each distinct incident profile then looks up its exact key and the seven wildcard variants of it.
    """
    join_keys = [f"_{name}" for name in _RULE_LIST_COLUMNS]
    profile_cols = [*_RULE_LIST_COLUMNS, "store_age_years"]
    profiles = incidents.select(*profile_cols).distinct()
    for key, (name, list_col) in zip(join_keys, _RULE_LIST_COLUMNS.items()):
        rule_values = coalesce(
            array_distinct(array_compact(list_col)), array(lit(None))
        )
        rules = rules.withColumn(key, explode(rule_values))
        profiles = profiles.withColumn(
            key, explode(array_distinct(array(name, lit(None))))
        )

    rule_struct = struct(
        "priority", "rule_id", "claim_type", "reserve_base", "reserve_span"
    )
    candidates = rules.groupBy(*join_keys, "min_store_age").agg(
        F.min(rule_struct).alias("_rule")
    )
    best_rules = (
        null_safe_join(profiles, candidates, join_keys)
        .filter(
            col("min_store_age").isNull()
            | (col("store_age_years") >= col("min_store_age"))
        )
        .groupBy(*profile_cols)
        .agg(F.min("_rule").alias("_rule"))
    )
    base = coalesce("_rule.reserve_base", lit(policy.STANDARD_TIER.base))
    span = coalesce("_rule.reserve_span", lit(policy.STANDARD_TIER.span))
    outputs = {
        "rule_id": col("_rule.rule_id"),
        "claim_type": coalesce("_rule.claim_type", lit(policy.DEFAULT_CLAIM_TYPE)),
        "initial_reserve": _reserve_in_band(base, span, "reserve_position"),
    }
    return (
        null_safe_join(incidents, materialize(best_rules), profile_cols, "left")
        .withColumns(outputs)
        .drop("_rule")
    )
