"""Test claim types, reserves, costs and litigation flags with default and custom rules."""

import math
from datetime import date

from pyspark.sql.functions import col, lit

from claimscope.operators.rules import (
    assign_reserve,
    classify_claims,
    develop_cost,
    flag_litigation,
)
from claimscope.policy import ReserveTier
from claimscope.sources.tables import create_small_dataframe
from tests.support import collect_sorted_rows


def test_first_matching_rule_determines_claim_type(spark):
    cases = [
        ("Brewmarrow", "Norvath", date(2025, 1, 5), "Hot Drink Scald"),
        ("Cluckwhistle", "Norvath", date(2025, 1, 5), "Fryer Oil Burn"),
        ("brewmarrow", "Eskerholt", date(2025, 3, 31), "Fall on Ice"),
        (None, "Eskerholt", date(2025, 4, 1), "Other Liability"),
        (None, "Norvath", None, "Other Liability"),
    ]
    incidents_df = create_small_dataframe(
        spark, cases, "brand string, region string, incident_date date, expected string"
    )
    assert all(
        row.claim_type == row.expected
        for row in classify_claims(incidents_df).collect()
    )


def test_rules_accept_sql_strings_or_columns(spark):
    stores_df = create_small_dataframe(spark, [(30,), (10,), (1,), (None,)], "age int")
    classified_df = classify_claims(
        stores_df, [("age > 20", "old"), (col("age") > 5, "worn")], default="new"
    )
    assert dict(classified_df.collect()) == {
        30: "old",
        10: "worn",
        1: "new",
        None: "new",
    }
    assert {
        row.claim_type
        for row in classify_claims(stores_df, [], default="any").collect()
    } == {"any"}


def test_reserve_falls_within_first_matching_tier(spark):
    cases = [
        ("Fryer Spill on Ice", 0.5, 27500.0),
        ("Fall on Ice", 0.0, 2000.0),
        ("Service", 0.5, 3000.0),
        (None, 0.5, 3000.0),
        ("Fall on Ice", 1.0, None),
        ("Fall on Ice", math.nan, None),
    ]
    claims_df = create_small_dataframe(
        spark, cases, "claim_type string, reserve_position double, expected double"
    )
    assert all(
        row.initial_reserve == row.expected
        for row in assign_reserve(claims_df).collect()
    )

    custom_reserves_df = assign_reserve(
        claims_df, [ReserveTier("service", "Serv%", 10.0, 100.0)], position=lit(0.25)
    )
    assert (
        custom_reserves_df.filter("claim_type = 'Service'").first().initial_reserve
        == 35.0
    )


def test_litigation_is_flagged_strictly_above_threshold(spark):
    reserves_df = create_small_dataframe(
        spark,
        enumerate([10000.0, 10000.01, None, math.nan]),
        "at int, initial_reserve double",
    )
    flagged_df = flag_litigation(develop_cost(reserves_df, factor=2.0))
    assert collect_sorted_rows(flagged_df, "at", "is_litigated") == [
        (0, 0),
        (1, 1),
        (2, None),
        (3, None),
    ]
