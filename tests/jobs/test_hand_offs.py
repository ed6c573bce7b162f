"""Test job outputs used by downstream consumers: catalog tables, exported models and a frequency rating plan."""

import json
import math
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from claimscope import policy
from claimscope.jobs import JOBS
from claimscope.models.registry import ModelRegistry
from tests import brute_force
from tests.brute_force import is_finite
from tests.support import assert_same_rows, read_rows, collect_sorted_rows, write_rows


def test_catalog_tables_expose_each_complete_load_to_sql(
    spark, planted_book, warehouse
):
    claims = read_rows(planted_book, "claims")
    expected = []
    revised = brute_force.replay_revisions(
        claims, read_rows(planted_book, "claim_revisions")
    )
    for load_no, snapshot in enumerate([claims, revised], 1):
        with_age = [claim for claim in snapshot if claim["store_age_years"] is not None]
        _, test = brute_force.split(brute_force.filter_trainable(snapshot))
        for stage, rows in {
            "claims": snapshot,
            "features": with_age,
            "lift": test,
        }.items():
            cost = sum(
                row[policy.COST_COLUMN]
                for row in rows
                if is_finite(row[policy.COST_COLUMN])
            )
            expected.append(
                (load_no, stage, 10 if stage == "lift" else len(rows), len(rows), cost)
            )
    assert_same_rows(
        JOBS["hand_off_named_tables"](spark, planted_book, warehouse.root).collect(),
        expected,
    )
    assert spark.table(f"{warehouse.database}.claims").count() == expected[3][2]


def test_feature_rows_are_counted_once_per_load(
    spark, usable, warehouse, tmp_path, monkeypatch
):
    claims = usable[:300] + usable[:20]
    claims_with_nulls = [
        claims[0] | {name: None}
        for name in ("claim_id", policy.COST_COLUMN, "store_age_years")
    ]
    write_rows(tmp_path, "claims", claims + claims_with_nulls)
    df_class, reads_vectors = type(spark.range(0)), []

    def spy_on(action):
        def wrapper(df):
            reads_vectors.append(
                any("/claim_vectors/" in path for path in df.inputFiles())
            )
            return action(df)

        return wrapper

    for name in ("count", "collect"):
        monkeypatch.setattr(df_class, name, spy_on(getattr(df_class, name)))
    totals = JOBS["hand_off_named_tables"](
        spark, write_rows(tmp_path, "claim_revisions", []), warehouse.root
    )
    assert sum(reads_vectors) == 2

    assert (
        collect_sorted_rows(
            totals.filter("stage = 'features'"), "table_rows", "claims_covered"
        )
        == [(322, 300)] * 2
    )
    train, test = brute_force.split(claims)
    summary = warehouse.table("bakeoff_summary").read()
    assert (
        collect_sorted_rows(summary, "unusable_claims", "train_claims", "test_claims")
        == [(2, len(train), len(test))] * 2
    )


def test_exported_models_score_notices_from_sparse_vectors(
    spark, planted_book, warehouse, usable
):
    train, _ = brute_force.split(usable)
    slots = brute_force.slots(train)
    notices = {
        row["notice_id"]: row for row in read_rows(planted_book, "claim_notices")
    }
    notices = [
        brute_force.add_calendar_flags(row)
        for _, row in sorted(notices.items())
        if row["store_age_years"] is not None
    ]
    design = brute_force.build_design_matrix(notices, slots)
    coefficients = brute_force.fit_gamma_log(
        brute_force.build_design_matrix(train, slots), brute_force.costs(train), 0.3
    )

    rows = sorted(
        JOBS["export_portable_models"](spark, planted_book, warehouse.root).collect()
    )
    assert [
        (row.notice_id, row.slot_count, row.slot_indices, row.slot_values)
        for row in rows
    ] == [
        (
            notice["notice_id"],
            len(slots),
            np.flatnonzero(vector).tolist(),
            vector[vector != 0].tolist(),
        )
        for notice, vector in zip(notices, design)
    ]
    assert [row.glm_prediction for row in rows] == pytest.approx(
        brute_force.predict_gamma(coefficients, design)
    )
    assert all(is_finite(row.gbt_prediction) for row in rows)
    metadata = json.loads(
        Path(
            ModelRegistry(warehouse).folder_of("portable_gbt", 1), "model.json"
        ).read_text()
    )
    assert list(metadata["signature"]["inputs"]) == sorted(
        [*policy.CATEGORICAL_FEATURES, "incident_date", "store_age_years"]
    )


@pytest.mark.parametrize("source", ["awkward_book", "small_book"])
def test_store_year_pricing_matches_regularized_poisson_fit(
    spark, request, source, warehouse
):
    source = request.getfixturevalue(source)
    stores = {
        row["store_id"]: (row["brand"], row["region"])
        for row in read_rows(source, "stores")
    }
    exposures = sorted(
        read_rows(source, "store_exposure"), key=lambda row: row["exposure_id"]
    )
    sales = {(row["store_id"], row["exposure_year"]): row["sales"] for row in exposures}
    sales = {
        key: amount
        for key, amount in sales.items()
        if is_finite(amount) and amount > 0 and key[0] in stores
    }
    claims = [
        (
            (row["store_id"], row["incident_date"] and row["incident_date"].year),
            row[policy.COST_COLUMN],
        )
        for row in read_rows(source, "claims")
    ]
    counts = Counter(key for key, _ in claims)
    costs = [(key, cost) for key, cost in claims if key in sales and is_finite(cost)]

    rows = JOBS["price_store_years"](spark, source, warehouse.root).collect()
    assert sorted(row[:4] for row in rows) == sorted(
        (*key, amount, counts[key]) for key, amount in sales.items()
    )
    coefficients = {
        row[:2]: row.coefficient
        for row in warehouse.table("frequency_coefficients").read().collect()
    }
    gradient = Counter()
    for row in rows:
        segment = zip(("brand", "region"), stores[row.store_id])
        active_terms = [
            ("intercept", None),
            *((name, value) for name, value in segment if value is not None),
        ]
        assert row.expected_claims == pytest.approx(
            row.sales / 1e6 * math.exp(sum(coefficients[term] for term in active_terms))
        )
        gradient.update(
            dict.fromkeys(active_terms, (row.claims - row.expected_claims) / len(rows))
        )
        segment_costs = [
            cost for key, cost in costs if stores[key[0]] == stores[row.store_id]
        ]
        assert row.severity == pytest.approx(
            np.mean(segment_costs or [cost for _, cost in costs])
        )
        assert row.pure_premium == pytest.approx(row.expected_claims * row.severity)
    penalty_gradient = {
        term: 0.3 * value * (term[0] != "intercept")
        for term, value in coefficients.items()
    }
    assert gradient == pytest.approx(penalty_gradient, abs=1e-7)

    unpriced_costs = [cost for key, cost in claims if key not in sales]
    report = collect_sorted_rows(warehouse.table("frequency_fit").read().drop("steps"))
    assert_same_rows(
        report, [(True, len(unpriced_costs), sum(filter(is_finite, unpriced_costs)))]
    )


def test_store_year_pricing_returns_no_rows_for_empty_input(spark, empty_book):
    assert JOBS["price_store_years"](spark, empty_book).isEmpty()
