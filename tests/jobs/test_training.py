"""Test the training jobs on synthetic claims, using per-claim reference calculations and holdout accuracy."""

from collections import defaultdict

import numpy as np
import pytest

from claimscope.models.registry import ModelRegistry
from claimscope.plans.reserving.projections import recommend_reserves
from claimscope.plans.training import bakeoff, glm, litigation, trees, validation
from tests import brute_force
from tests.brute_force import (
    costs,
    build_design_matrix,
    fit_gamma_log,
    predict_gamma,
    mae,
    rmse,
    slots,
    split,
)
from tests.planted import FRYER_CLAIM_TYPE, expected_cost
from tests.support import (
    assert_same_rows,
    predict_claims,
    read_rows,
    collect_sorted_rows,
)


def oracle_rmse(claims):
    """Return the RMSE of the ground-truth cost function used to generate the claims."""
    return rmse(costs(claims), np.array([expected_cost(claim) for claim in claims]))


def test_bakeoff_reports_lift_for_best_model(
    spark, planted_book, warehouse, models, usable
):
    lift = bakeoff.model_bakeoff_lift(spark, planted_book, warehouse.root).collect()
    train, test = split(usable)
    cost = costs(test)
    predicted = {
        model_type: predict_claims(spark, model, test)
        for model_type, model in models.items()
    }
    errors = [
        metric(cost, predicted[model_type])
        for model_type in ("glm", "gbt")
        for metric in (rmse, mae)
    ]
    order = np.lexsort(([claim["claim_id"] for claim in test], predicted["gbt"]))
    expected = [
        (
            decile,
            len(indices),
            predicted["gbt"][indices].mean(),
            cost[indices].mean(),
            "gbt",
            *errors,
        )
        for decile, indices in enumerate(np.array_split(order, 10), 1)
    ]
    assert_same_rows(lift, expected)
    assert [row.decile for row in lift] == list(range(1, 11))
    assert lift[-1].avg_actual_cost > 8 * lift[0].avg_actual_cost

    row_counts = (
        len(read_rows(planted_book, "claims")) - len(usable),
        len(train),
        len(test),
    )
    summary = warehouse.table("bakeoff_summary").read().drop("rmse", "mae")
    assert collect_sorted_rows(summary) == [
        ("gbt", True, *row_counts),
        ("glm", False, *row_counts),
    ]


def test_holdout_predictions_cover_exactly_the_test_claims(
    spark, planted_book, models, usable
):
    _, test = split(usable)
    predicted = [
        predict_claims(spark, model, test).tolist() for model in models.values()
    ]
    expected = zip(
        [claim["claim_id"] for claim in test], costs(test).tolist(), *predicted
    )
    assert_same_rows(
        bakeoff.holdout_predictions(spark, planted_book).collect(), expected
    )


def test_segment_metrics_match_reference(spark, planted_book, models, usable):
    _, test = split(usable)
    segments = defaultdict(list)
    for claim, *predicted in zip(
        test, *(predict_claims(spark, model, test) for model in models.values())
    ):
        age = claim["store_age_years"]
        segments[claim["claim_type"], age // 5 * 5 if age >= 0 else None].append(
            [costs([claim])[0], *predicted]
        )
    expected = []
    for segment, rows in segments.items():
        cost, glm_pred, gbt_pred = np.transpose(rows)
        sse_reduction = np.sum((cost - glm_pred) ** 2 - (cost - gbt_pred) ** 2)
        expected.append(
            (
                *segment,
                len(rows),
                *np.mean(rows, axis=0),
                rmse(cost, glm_pred),
                rmse(cost, gbt_pred),
                sse_reduction,
            )
        )
    assert_same_rows(
        bakeoff.bakeoff_by_segment(spark, planted_book).collect(), expected
    )


@pytest.mark.parametrize("source", ["planted_book", "awkward_book", "book"])
def test_gamma_coefficients_solve_penalised_score_equations(spark, request, source):
    source = request.getfixturevalue(source)
    terms = {
        (row.feature, row.category): row
        for row in glm.fit_gamma_glm(spark, source).collect()
    }
    train, _ = split(brute_force.filter_trainable(read_rows(source, "claims")))
    feature_slots = [("intercept", None), *slots(train)]
    assert terms.keys() == set(feature_slots)

    features = np.column_stack(
        [np.ones(len(train)), build_design_matrix(train, feature_slots[1:])]
    )
    beta = np.array([terms[slot].coefficient for slot in feature_slots])
    score = features.T @ (costs(train) / np.exp(features @ beta) - 1) / len(train)
    assert score == pytest.approx([0.0, *(0.3 * beta[1:])], abs=1e-6)
    assert [terms[slot].nonzero_claims for slot in feature_slots] == np.count_nonzero(
        features, axis=0
    ).tolist()


def test_penalty_path_matches_reference_fits(spark, planted_book, usable):
    train, test = split(usable)
    feature_slots = slots(train)
    cost = costs(test)
    expected = []
    for penalty in glm.PENALTIES:
        beta = fit_gamma_log(
            build_design_matrix(train, feature_slots), costs(train), penalty
        )
        mu = predict_gamma(beta, build_design_matrix(test, feature_slots))
        expected.append(
            (
                penalty,
                rmse(cost, mu),
                mae(cost, mu),
                mu.sum() / cost.sum(),
                np.linalg.norm(beta[1:]),
            )
        )
    assert_same_rows(
        glm.glm_penalty_path(spark, planted_book).collect(), expected, tolerance=1e-7
    )


def test_per_brand_models_match_reference_fits(spark, planted_book, warehouse, usable):
    expected = []
    for brand in ("Brewmarrow", "Grillvane", "Cluckwhistle", "brewmarrow "):
        train, test = split([claim for claim in usable if claim["brand"] == brand])
        feature_slots = slots(train, ["region", "claim_type"])
        beta = fit_gamma_log(
            build_design_matrix(train, feature_slots), costs(train), 0.3
        )
        mu = predict_gamma(beta, build_design_matrix(test, feature_slots))
        expected.append(
            (
                brand,
                len(train),
                len(test),
                beta[0],
                rmse(costs(test), mu),
                mae(costs(test), mu),
            )
        )
    assert_same_rows(
        glm.glm_per_brand(spark, planted_book, warehouse.root).collect(),
        expected,
        tolerance=1e-7,
    )
    assert (
        warehouse.table("brand_coefficients")
        .read()
        .filter("feature = 'intercept'")
        .count()
        == 4
    )


def test_learning_curve_ends_at_full_model_rmse(spark, planted_book, models, usable):
    curve = sorted(trees.gbt_learning_curve(spark, planted_book).collect())
    train, test = split(usable)
    errors = [
        rmse(costs(claims), predict_claims(spark, models["gbt"], claims))
        for claims in (train, test)
    ]
    assert curve[-1][:4] == pytest.approx(
        (20, *errors, rmse(costs(test), costs(train).mean()))
    )
    assert all(
        later.train_rmse < earlier.train_rmse
        for earlier, later in zip(curve, curve[1:])
    )
    assert [row for row in curve if row.is_best] == [
        min(curve, key=lambda row: row.test_rmse)
    ]


def test_tuning_registers_model_with_lowest_validation_rmse(
    spark, planted_book, warehouse, usable
):
    grid = trees.tune_gbt(
        spark, planted_book, warehouse.root, depths=(1, 4), tree_counts=(2, 5)
    ).collect()
    (best,) = [row for row in grid if row.is_best]
    assert (
        best == min(grid, key=lambda row: row.validation_rmse) and best.max_depth == 4
    )
    assert [row for row in grid if row.test_rmse is not None] == [best]

    registry = ModelRegistry(warehouse)
    model = registry.load("claims_predictor", 1).model
    assert (model.max_depth, model.max_iter, registry.runs().count()) == (
        4,
        best.max_iter,
        4,
    )
    logged = {
        (run.validation_rmse, run.metrics.rmse) for run in registry.runs().collect()
    }
    assert logged == {(row.validation_rmse, row.test_rmse) for row in grid}
    for reported_rmse, buckets in [
        (best.validation_rmse, range(6000, 8000)),
        (best.test_rmse, range(8000, 10000)),
    ]:
        claims = [
            claim
            for claim in usable
            if brute_force.bucket(claim["claim_id"]) in buckets
        ]
        assert reported_rmse == pytest.approx(
            rmse(costs(claims), predict_claims(spark, model, claims))
        )


def test_feature_importance_ranks_true_predictors_first(spark, planted_book):
    ranked = sorted(
        trees.gbt_feature_importance(spark, planted_book).collect(),
        key=lambda row: row.importance_rank,
    )
    assert [row.feature for row in ranked[:2]] == ["claim_type", "store_age_years"]
    assert sum(row.importance for row in ranked) == pytest.approx(1)
    assert len(ranked) == 6 and all(0 <= row.importance < 0.02 for row in ranked[2:])


def test_store_age_effects_match_ground_truth(spark, planted_book, usable):
    effects = trees.store_age_effects(spark, planted_book).collect()
    assert len(effects) == 4 * 5
    for row in effects:
        claim_type_costs = costs(
            claim for claim in usable if claim["claim_type"] == row.claim_type
        )
        assert (row.claims, row.mean_cost) == pytest.approx(
            (len(claim_type_costs), claim_type_costs.mean())
        )
        expected = expected_cost(
            {"claim_type": row.claim_type, "store_age_years": row.store_age}
        )
        assert row.mean_prediction == pytest.approx(expected, rel=0.15)


def test_cross_validation_excludes_test_fold_from_training(spark, planted_book, usable):
    results = validation.cross_validate_models(spark, planted_book, folds=3).collect()
    assert sorted(row[:2] for row in results) == [
        (model_type, fold) for model_type in ("gbt", "glm") for fold in range(3)
    ]
    for row in results:
        test = [
            claim
            for claim in usable
            if brute_force.bucket(claim["claim_id"], 3) == row.fold
        ]
        train = [
            claim
            for claim in usable
            if brute_force.bucket(claim["claim_id"], 3) != row.fold
        ]
        assert (row.test_rows, row.baseline_rmse) == pytest.approx(
            (len(test), rmse(costs(test), costs(train).mean()))
        )
        assert row.is_winner == (row.model == "gbt")
        if row.model == "gbt":
            assert oracle_rmse(test) < row.rmse < 1.15 * oracle_rmse(test)
        else:
            feature_slots = slots(train)
            mu = predict_gamma(
                fit_gamma_log(
                    build_design_matrix(train, feature_slots), costs(train), 0.3
                ),
                build_design_matrix(test, feature_slots),
            )
            assert (row.rmse, row.mae) == pytest.approx(
                (rmse(costs(test), mu), mae(costs(test), mu))
            )


def test_backtest_trains_only_on_earlier_years(spark, planted_book, usable):
    results = validation.out_of_time_backtest(
        spark, planted_book, years=(1970, 2024, 2025, 2030)
    ).collect()
    assert [row.test_year for row in results] == [2024, 2025]
    dated_claims = [claim for claim in usable if claim["incident_date"]]
    for row in results:
        train_costs = costs(
            claim
            for claim in dated_claims
            if claim["incident_date"].year < row.test_year
        )
        test = [
            claim
            for claim in dated_claims
            if claim["incident_date"].year == row.test_year
        ]
        expected = (
            len(train_costs),
            len(test),
            rmse(costs(test), train_costs.mean()),
            costs(test).sum(),
        )
        assert (
            row.train_rows,
            row.test_rows,
            row.baseline_rmse,
            row.actual_total,
        ) == pytest.approx(expected)
        assert row.mae < row.rmse < 1.15 * oracle_rmse(test)
        assert row.predicted_total == pytest.approx(row.actual_total, rel=0.05)


def test_litigation_auc_is_close_to_oracle_auc(spark, planted_book):
    claims = read_rows(planted_book, "claims")
    _, test = split(
        [
            row
            for row in claims
            if row["is_litigated"] in (0, 1) and row["store_age_years"] is not None
        ]
    )
    predicted = dict(
        collect_sorted_rows(
            litigation.predict_litigation(spark, planted_book),
            "claim_id",
            "probability",
        )
    )
    assert predicted.keys() == {claim["claim_id"] for claim in test}
    labels = np.array([claim["is_litigated"] for claim in test])
    probability = np.array([predicted[claim["claim_id"]] for claim in test])
    oracle_auc = brute_force.area_under_roc(
        labels, np.array([expected_cost(claim) for claim in test])
    )
    assert brute_force.area_under_roc(labels, probability) > oracle_auc - 0.03
    assert probability.mean() == pytest.approx(labels.mean(), abs=0.03)


def test_recommended_reserves_match_expected_costs_of_open_claims(
    spark, planted_book, warehouse
):
    recommended = {
        row.claim_id: row
        for row in recommend_reserves(spark, planted_book, warehouse.root).collect()
    }
    claims = read_rows(planted_book, "claims")
    open_claims = [
        row
        for row in claims
        if row["total_claim_cost"] is None and row["store_age_years"] is not None
    ]
    assert recommended.keys() == {claim["claim_id"] for claim in open_claims}
    fryer_claims = [
        claim for claim in open_claims if claim["claim_type"] == FRYER_CLAIM_TYPE
    ]
    total = sum(
        recommended[claim["claim_id"]].recommended_reserve for claim in fryer_claims
    )
    assert total == pytest.approx(sum(map(expected_cost, fryer_claims)), rel=0.03)

    changes = []
    for row in recommended.values():
        if brute_force.is_finite(row.initial_reserve):
            changes.append(row.recommended_reserve - row.initial_reserve)
        assert row.reserve_change == (
            changes[-1] if brute_force.is_finite(row.initial_reserve) else None
        )
    totals = (
        len(open_claims),
        -sum(min(change, 0) for change in changes),
        sum(max(change, 0) for change in changes),
    )
    assert_same_rows(
        warehouse.table("reserve_recommendation_totals").read().collect(), [totals]
    )
