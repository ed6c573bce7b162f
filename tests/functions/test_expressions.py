"""Test column expressions on edge cases and boundary values."""

import math
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, current_date, expr, lit

from claimscope.functions import dates, draws, metrics, numeric
from claimscope.functions.columns import first_match, true_condition_names
from claimscope.sources.tables import create_small_dataframe
from tests import brute_force


def evaluate(spark, expression, values, data_type):
    """Evaluate the expression with ``values`` as column ``x`` and return the results in input order."""
    df = create_small_dataframe(spark, enumerate(values), f"at int, x {data_type}")
    return [
        row[1]
        for row in sorted(df.select("at", expression).collect(), key=lambda row: row.at)
    ]


def test_numeric_predicates_never_return_null_and_reject_nan(spark):
    values = [None, math.nan, math.inf, -math.inf, -1.0, 0.0, 0.5, 1.0]
    assert (
        evaluate(spark, numeric.is_finite("x"), values, "double")
        == [False] * 4 + [True] * 4
    )
    assert (
        evaluate(spark, numeric.is_positive("x"), values, "double")
        == [False] * 6 + [True] * 2
    )
    assert evaluate(spark, numeric.is_fraction("x"), values, "double") == [
        False
    ] * 5 + [True, True, False]


def test_integer_divide_is_exact_beyond_double_precision(spark):
    assert evaluate(
        spark, numeric.integer_divide("x", 10), [2**62 + 7], "bigint"
    ) == [(2**62 + 7) // 10]


def test_floor_to_multiple_rounds_down_and_nulls_negative_values(spark):
    assert evaluate(
        spark, numeric.floor_to_multiple("x", 5), [None, -1, 0, 4, 5, 19], "int"
    ) == [None, None, 0, 0, 5, 15]


def test_calendar_flags_over_a_leap_year(spark):
    days = [None, *(date(2024, 1, 1) + timedelta(offset) for offset in range(366))]
    expected = [brute_force.add_calendar_flags({"incident_date": day}) for day in days]
    weekend = expr(dates.weekend_flag_sql("x"))
    winter = expr(dates.winter_flag_sql("x"))
    assert evaluate(spark, weekend, days, "date") == [
        day["is_weekend"] for day in expected
    ]
    assert evaluate(spark, winter, days, "date") == [
        day["is_winter"] for day in expected
    ]


def test_week_starts_on_monday(spark):
    sunday = date(2026, 1, 4)
    monday = date(2026, 1, 5)
    assert evaluate(spark, dates.week_start("x"), [sunday, monday], "date") == [
        date(2025, 12, 29),
        monday,
    ]


def test_subtract_days_returns_null_for_out_of_range_offsets(spark):
    end = date(2025, 12, 31)
    shifted_dates = evaluate(
        spark,
        dates.subtract_days(lit(end), "x"),
        [None, -1, 0, 1799, 1800, 2**31 - 1],
        "int",
    )
    assert shifted_dates == [None, None, end, dates.book_start_date(end), None, None]


def test_valuation_date_defaults_to_current_date(spark):
    assert (
        spark.range(1).select(dates.valuation_date(None) == current_date()).first()[0]
    )


def test_hash_bucket_matches_md5_reference(spark):
    keys = [-5, 0, 1, 2**62, *range(5_000_000_000, 5_000_000_050)]
    assert evaluate(spark, draws.hash_bucket("x"), [None, *keys], "bigint") == [
        None,
        *map(brute_force.bucket, keys),
    ]


def test_bucket_label_counts_match_shares_exactly(spark):
    label = draws.assign_bucket_label("x", {"a": 40, "none": 0, "b": 42, "c": 18})
    assert Counter(evaluate(spark, label, range(draws.NUM_BUCKETS), "int")) == {
        "a": 4000,
        "b": 4200,
        "c": 1800,
    }


@pytest.mark.parametrize("shares", [{"a": 0}, {"a": 2, "b": -1}, {"a": math.nan}])
def test_assign_bucket_label_rejects_invalid_shares(spark, shares):
    with pytest.raises(ValueError, match="Shares"):
        draws.assign_bucket_label("x", shares)


def test_conditions_match_in_order_and_treat_null_as_false(spark):
    cases = [(col("x") > 1, "large"), (col("x") > 0, "small")]
    assert evaluate(spark, first_match(cases, "other"), [2, 1, 0, None], "int") == [
        "large",
        "small",
        "other",
        "other",
    ]
    matched_names = true_condition_names({name: condition for condition, name in cases})
    assert evaluate(spark, matched_names, [2, 1, None], "int") == [
        ["large", "small"],
        ["small"],
        [],
    ]


def test_rmse_and_mae(spark):
    scored = create_small_dataframe(
        spark, [(10.0, 13.0), (10.0, 6.0)], "cost double, prediction double"
    )
    errors = scored.agg(
        metrics.rmse("cost", "prediction"), metrics.mae("cost", "prediction")
    ).first()
    assert tuple(errors) == pytest.approx((math.sqrt(12.5), 3.5))
