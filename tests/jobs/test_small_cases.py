"""Tests on small inputs with hand-calculated expected results."""

import math
from datetime import date, datetime, timedelta

import pytest

from claimscope.jobs import JOBS
from claimscope.plans.intake.quality import spelling_variants
from claimscope.plans.pricing.losses import cost_by_layer, severity_trend
from claimscope.plans.reserving.movements import incurred_movements
from tests.support import assert_same_rows, collect_sorted_rows, write_rows


def test_spelling_variants_ignore_case_whitespace_and_unicode_form_but_not_accents(
    spark, tmp_path, many_slices
):
    canonical = "Crêpe Solvane"
    variants = ["crêpe solvane", "Crêpe Solvane", " Crêpe  Solvane\t"]
    brands = [canonical] * 3 + variants + ["Crepe Solvane", "", " ", None]
    claims = [
        {"claim_id": i, "brand": brand, "region": variants[0]}
        for i, brand in enumerate(brands)
    ]
    expected = [("brand", variant, 1, canonical, 3) for variant in variants] + [
        ("brand", " ", 1, "", 1)
    ]
    assert_same_rows(
        spelling_variants(spark, write_rows(tmp_path, "claims", claims)).collect(),
        expected,
    )


def test_severity_trend_recovers_constant_growth_rate_and_is_null_for_single_date(
    spark, tmp_path
):
    end = date(2025, 12, 31)
    claims = [
        {
            "claim_type": kind,
            "incident_date": end - timedelta(days * step),
            "total_claim_cost": 1.1 ** (-days / 365.25),
        }
        for kind, step in [("rising", 1), ("one day", 0)]
        for days in range(0, 1800, 10)
    ]
    source = write_rows(tmp_path, "claims", claims)
    trends = {
        row.claim_type: row[3:] for row in severity_trend(spark, source).collect()
    }
    assert trends == {
        "rising": pytest.approx((0.1, 0.1, 0.1)),
        "one day": (None, None, None),
    }


def test_allocates_claim_cost_to_lowest_layer_first(spark, tmp_path):
    source = write_rows(
        tmp_path,
        "claims",
        [{"total_claim_cost": cost} for cost in (50.0, 100.0, 850.0, -5.0, None)],
    )
    expected = [
        (0.0, 100.0, 3, 250.0, 0.25),
        (100.0, 500.0, 1, 400.0, 0.4),
        (500.0, None, 1, 350.0, 0.35),
    ]
    assert_same_rows(
        cost_by_layer(spark, source, limits=[500, 100]).drop("brand").collect(),
        expected,
    )


def test_incurred_movements_are_relative_to_previous_revision(spark, tmp_path):
    def make_revision(revision_id, month, cost=None, is_deleted=False):
        change = {
            "revision_id": revision_id,
            "changed_at": datetime(2026, month, 1),
            "is_deleted": is_deleted,
        }
        return {
            "claim_id": 1,
            "initial_reserve": 100.0,
            "total_claim_cost": cost,
        } | change

    write_rows(
        tmp_path,
        "claims",
        [
            {"claim_id": 1, "initial_reserve": 80.0},
            {"claim_id": 2, "initial_reserve": 7.0},
        ],
    )
    history = [
        make_revision(1, 5, 30.0),
        make_revision(2, 4, is_deleted=True),
        make_revision(3, 3),
        make_revision(4, 2),
    ]
    history += [make_revision(5, 2, 250.0)] * 2
    movements = incurred_movements(
        spark, write_rows(tmp_path, "claim_revisions", history)
    )
    assert sorted((row.month.month, *row[1:]) for row in movements.collect()) == [
        (2, "revalued", 1, 20.0, 0.0),
        (2, "settled", 1, 150.0, 0.0),
        (3, "reopened", 1, 0.0, 150.0),
        (4, "withdrawn", 1, 0.0, 100.0),
        (5, "added", 1, 30.0, 0.0),
    ]


def test_applies_first_matching_rule_and_nulls_match_no_condition(spark, tmp_path):
    rules = [
        {"rule_id": 9, "priority": 0, "brands": [], "claim_type": "never"},
        {
            "rule_id": 3,
            "priority": 1,
            "brands": [None, "a"],
            "claim_type": "second of a tie",
        },
        {
            "rule_id": 2,
            "priority": 1,
            "incident_months": [2],
            "claim_type": "first of a tie",
        },
        {"rule_id": 1, "priority": 2, "min_store_age": 5, "claim_type": "old store"},
    ]
    write_rows(
        tmp_path,
        "claim_rules",
        [rule | {"reserve_base": 100.0, "reserve_span": 10.0} for rule in rules],
    )
    defaults = {
        "reported_on": date(2025, 3, 1),
        "days_before": 1,
        "reserve_position": 0.5,
    }
    incidents = [
        {"brand": "a"},
        {"brand": "a", "days_before": 0},
        {
            "brand": "a ",
            "days_before": 1827,
            "store_age_years": 5,
            "reserve_position": 1.0,
        },
        {"days_before": None, "store_age_years": 4},
    ]
    source = write_rows(
        tmp_path,
        "incidents",
        [defaults | row | {"claim_id": i} for i, row in enumerate(incidents)] * 2,
    )
    assert collect_sorted_rows(JOBS["classify_by_rule_book"](spark, source)) == [
        (0, 2, "first of a tie", 105.0),
        (1, 3, "second of a tie", 105.0),
        (2, 1, "old store", None),
        (3, None, "Other Liability", 3000.0),
    ]


def test_per_type_risk_margin_requires_thirty_settled_claims(spark, tmp_path):
    costs = (
        [("thirty", float(cost)) for cost in range(1, 31)]
        + [(None, 100.0)] * 29
        + [("thirty", None), (None, None)]
    )
    claims = [
        {"claim_id": i, "claim_type": kind, "total_claim_cost": cost}
        for i, (kind, cost) in enumerate(costs)
    ]
    write_rows(tmp_path, "claims", claims)
    scores = [
        {"claim_id": i, "challenger_score": 1.0 if i < 59 else 2.0} for i in range(61)
    ]
    margins = JOBS["reserve_risk_margin"](
        spark, write_rows(tmp_path, "claim_scores", scores)
    )
    assert collect_sorted_rows(margins) == [
        (59, "type", 2 * 23.0, 2 * 27.0),
        (60, "portfolio", 200.0, 200.0),
    ]


def test_retains_champion_on_tied_null_or_nan_rmse(spark, tmp_path):
    rmse_values = [None, 5.0, 5.0, math.nan, 4.0]
    defaults = {"model_name": "m", "status": "FINISHED"}
    runs = [
        defaults
        | {
            "run_id": 10 - i,
            "started_at": datetime(2025, 1, i + 1),
            "metrics": {"rmse": rmse},
        }
        for i, rmse in enumerate(rmse_values)
    ]
    runs.append(runs[-1] | {"run_id": 20, "status": "FAILED", "metrics": {"rmse": 1.0}})
    history = JOBS["registry_history"](spark, write_rows(tmp_path, "model_runs", runs))
    assert collect_sorted_rows(
        history, "model_version", "is_promoted", "champion_run_id", "champion_rmse"
    ) == [
        (1, False, None, None),
        (2, True, 9, 5.0),
        (3, False, 9, 5.0),
        (4, False, 9, 5.0),
        (5, True, 6, 4.0),
    ]


def test_version_history_skips_noop_revisions_and_closes_version_on_delete(
    spark, tmp_path
):
    write_rows(
        tmp_path,
        "claims",
        [{"claim_id": 1, "total_claim_cost": math.nan}, {"claim_id": 2}],
    )
    days = [datetime(2026, 1, day) for day in range(1, 5)]
    changes = [
        (days[0], math.nan, False),
        (days[1], 9.0, False),
        (days[1], 7.0, False),
        (days[2], 7.0, True),
    ]
    revisions = [
        {
            "revision_id": i,
            "claim_id": 1,
            "changed_at": day,
            "total_claim_cost": cost,
            "is_deleted": is_deleted,
        }
        for i, (day, cost, is_deleted) in enumerate([*changes, (days[3], 7.0, False)])
    ]
    history = JOBS["claim_version_history"](
        spark, write_rows(tmp_path, "claim_revisions", revisions * 2)
    )
    assert collect_sorted_rows(
        history, "claim_id", "version_no", "revision_id", "valid_from", "valid_to"
    ) == [
        (1, 1, None, None, days[1]),
        (1, 2, 2, days[1], days[2]),
        (1, 3, 4, days[3], None),
        (2, 1, None, None, None),
    ]


def test_chain_ladder_and_settlement_times_for_three_claims(spark, tmp_path, warehouse):
    q3_start = date(2025, 7, 1)
    q4_start = date(2025, 10, 1)
    claims = [
        (q3_start, q3_start, q4_start, 30.0),
        (q3_start, q4_start, None, None),
        (q4_start, q4_start, None, None),
    ]
    claim_rows = [
        {
            "claim_id": i,
            "incident_date": day,
            "initial_reserve": 10.0,
            "total_claim_cost": cost,
        }
        for i, (day, _, _, cost) in enumerate(claims)
    ]
    write_rows(tmp_path, "claims", claim_rows)
    dates = [
        {"claim_id": i, "reported_on": claim[1], "settled_on": claim[2]}
        for i, claim in enumerate(claims)
    ]
    source = write_rows(tmp_path, "claim_dates", dates)
    assert collect_sorted_rows(
        JOBS["reserve_unreported_claims"](spark, source, warehouse.root).drop(
            "claim_type"
        )
    ) == [
        (q4_start, 1, 0.0, 10.0, 2.0, 40.0, 1.0, 20.0),
        (q3_start, 2, 30.0, 40.0, 2.0, 40.0, 0.0, 0.0),
    ]
    assert collect_sorted_rows(warehouse.table("development_reserve").read()) == [
        (50.0, 20.0)
    ]
    assert collect_sorted_rows(JOBS["time_to_settlement"](spark, source)) == [
        (None, 92, 1, 1, 0.0)
    ]


def test_assigns_first_matching_status_to_each_export_line(spark, tmp_path, warehouse):
    # Synthetic export lines, most of them deliberately malformed.
    cases = [
        (None, "blank"),
        ("", "blank"),
        (" ", "field_count"),
        ("claim_id|brand", "header"),
        ("CLAIM_ID||||||||", "bad_value"),
        ("1|||||||||", "field_count"),
        ("||||||||", "bad_value"),
        (f"{'9' * 19}||||||||", "bad_value"),
        ("\u0661||||||||", "bad_value"),
        ("2|||1000|||||", "bad_value"),
        ("2||||2025-02-29||||", "bad_value"),
        ("2||||1899-12-31||||", "bad_value"),
        ("2||||||1.234||", "bad_value"),
        ("2|||||||1e3|", "bad_value"),
        ("2||||||||1\n", "bad_value"),
        ("7|||||||10|", "superseded"),
        ("007| Grill ||-1|2024-02-29|Slip|-0.5|20.25|1", "loaded"),
        ("7||||||||2", "bad_value"),
        (f"{'9' * 18}||||||||", "loaded"),
    ]
    lines = [
        {"line_id": i, "file_name": "north.txt", "line_text": text}
        for i, (text, _) in enumerate(cases)
    ]
    source = write_rows(tmp_path, "claim_exports", lines)
    for _ in range(2):
        rows = sorted(
            JOBS["ingest_claim_exports"](spark, source, warehouse.root).collect()
        )
        assert [row.status for row in rows] == [status for _, status in cases]
    assert rows[15][2:] == (7, None, None, None, None, None, None, 10.0, None)
    assert rows[16][2:] == (
        7,
        " Grill ",
        None,
        -1,
        date(2024, 2, 29),
        "Slip",
        -0.5,
        20.25,
        1,
    )
    assert {value for row in rows[:15] for value in row[2:]} == {None}
    assert sorted(
        collect_sorted_rows(warehouse.table("exported_claims").read(), "claim_id")
    ) == [(7,), (10**18 - 1,)]
    quarantined = collect_sorted_rows(
        warehouse.table("quarantined_lines").read(), "line_text", "reason"
    )
    assert_same_rows(
        quarantined, [line for line in cases if line[1] not in ("loaded", "superseded")]
    )
