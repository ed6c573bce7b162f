"""Tests for model registration, promotion, scoring and explanation, and for resuming an interrupted pipeline."""

from collections import defaultdict
from itertools import permutations, product

import numpy as np
import pytest

from claimscope import policy
from claimscope.models.registry import ModelRegistry, Run, utc_now
from claimscope.plans.lifecycle import registration, run_log, scoring, stages
from claimscope.sources.stored import StoredTable
from claimscope.sources.tables import create_small_dataframe
from tests import brute_force
from tests.brute_force import costs, mae, rmse, split
from tests.planted import FRYER_CLAIM_TYPE, UNSEEN_BRAND, expected_cost
from tests.support import (
    assert_same_rows,
    predict_claims,
    read_rows,
    collect_sorted_rows,
)

MODEL_NAME = policy.PRODUCTION_MODEL


def test_run_record_matches_registered_model(spark, planted_book, warehouse, usable):
    record = registration.train_and_register_model(
        spark, planted_book, warehouse.root
    ).collect()
    train, test = split(usable)
    actual = costs(test)
    predicted = predict_claims(
        spark, ModelRegistry(warehouse).load(MODEL_NAME, 1).model, test
    )
    errors = (
        rmse(actual, predicted),
        mae(actual, predicted),
        rmse(actual, costs(train).mean()),
    )
    inputs = ["brand", "claim_type", "incident_date", "region", "store_age_years"]
    assert_same_rows(
        record,
        [
            (
                policy.PRODUCTION_RUN,
                MODEL_NAME,
                1,
                "gbt",
                20,
                5,
                len(train),
                len(test),
                *errors,
                inputs,
            )
        ],
    )
    assert errors[0] < 0.5 * errors[2]
    assert collect_sorted_rows(
        run_log.run_leaderboard(spark, warehouse.root), "model_name", "rmse"
    ) == [(MODEL_NAME, record[0].rmse)]


def test_scores_each_notice_once_and_registered_model_reproduces_scores(
    spark, planted_book, warehouse
):
    scored = scoring.score_new_claims(spark, planted_book, warehouse.root).collect()
    notices = {
        notice["notice_id"]: notice
        for notice in read_rows(planted_book, "claim_notices")
    }
    assert sorted(row.notice_id for row in scored) == sorted(notices)
    ratios = []
    for row in scored:
        notice = notices[row.notice_id]
        assert row.has_unseen == (notice["brand"] == UNSEEN_BRAND)
        assert (row.prediction is None) == (notice["store_age_years"] is None)
        ratios += [row.prediction / expected_cost(notice)] if row.prediction else []
    assert np.median(np.abs(np.array(ratios) - 1)) < 0.05

    by_version = scoring.score_new_claims(
        spark, planted_book, warehouse.root, version=1
    )
    ModelRegistry(warehouse).promote(MODEL_NAME, 1)
    by_name = scoring.score_new_claims(spark, planted_book, warehouse.root)
    assert collect_sorted_rows(by_version) == collect_sorted_rows(by_name)
    assert_same_rows(by_name.collect(), scored, tolerance=0)
    assert ModelRegistry(warehouse).runs().count() == 1


def test_promotes_candidate_only_if_strictly_better(
    spark, planted_book, warehouse, usable, monkeypatch
):
    registry = ModelRegistry(warehouse)
    original_promote = ModelRegistry.promote

    def fail_on_candidate_promotion(self, name, version):
        if version > 1:
            raise InterruptedError
        original_promote(self, name, version)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ModelRegistry, "promote", fail_on_candidate_promotion)
        registration.retrain_and_promote(spark, planted_book, warehouse.root)
    assert registry.champion(MODEL_NAME) == 1

    result = registration.retrain_and_promote(
        spark, planted_book, warehouse.root
    ).collect()
    revised = brute_force.replay_revisions(
        read_rows(planted_book, "claims"), read_rows(planted_book, "claim_revisions")
    )
    revised_train, test = split(brute_force.filter_trainable(revised))
    expected = []
    for name, version, train in [
        ("current", 1, split(usable)[0]),
        ("candidate", 3, revised_train),
    ]:
        error = rmse(
            costs(test),
            predict_claims(spark, registry.load(MODEL_NAME, version).model, test),
        )
        expected.append(
            (
                name,
                len(train),
                len(test),
                error,
                rmse(costs(test), costs(train).mean()),
                version == 3,
            )
        )
    assert_same_rows(result, expected)
    assert registry.champion(MODEL_NAME) == 3


def test_retains_champion_on_tie(spark, planted_book, warehouse, models, monkeypatch):
    registry = ModelRegistry(warehouse)
    model = models["glm"]
    registry.promote(
        MODEL_NAME,
        registry.register(MODEL_NAME, model, Run.of("first", utc_now(), model)),
    )
    monkeypatch.setattr(registration, "fit_gbt", lambda training: model)
    result = registration.retrain_and_promote(spark, planted_book, warehouse.root)
    assert collect_sorted_rows(result, "model", "is_champion") == [
        ("candidate", False),
        ("current", True),
    ]
    assert (registry.champion(MODEL_NAME), registry.runs().count()) == (1, 2)


def test_flagged_claim_contributions_match_shapley_values(
    spark, planted_book, models, usable
):
    model, features = models["gbt"], policy.PREDICTORS
    explanations = defaultdict(dict)
    for row in scoring.explain_claim_predictions(spark, planted_book).collect():
        explanations[row.notice_id][row.feature] = row

    test_predictions = np.sort(predict_claims(spark, model, split(usable)[1]))
    cutoff = test_predictions[-(len(test_predictions) // 10)]
    notices = sorted(
        read_rows(planted_book, "claim_notices"),
        key=lambda row: (row["received_at"], row["notice_id"]),
    )
    latest = list({notice["claim_id"]: notice for notice in notices}.values())
    flagged = [
        notice
        for notice, cost in zip(latest, predict_claims(spark, model, latest))
        if cost >= cutoff
    ]
    assert explanations.keys() == {notice["notice_id"] for notice in flagged}
    for rows in explanations.values():
        top_feature = rows["claim_type"]
        assert (top_feature.contribution_rank, top_feature.feature_value) == (
            1,
            FRYER_CLAIM_TYPE,
        )
        reconstructed = top_feature.typical_prediction + sum(
            row.contribution for row in rows.values()
        )
        assert reconstructed == pytest.approx(top_feature.prediction)

    rows = explanations[flagged[0]["notice_id"]]
    baseline_values = [rows[name].typical_value for name in policy.CATEGORICAL_FEATURES]
    baseline_values += [
        int(rows[name].typical_value) for name in policy.NUMERIC_FEATURES
    ]
    claim_values = [
        brute_force.add_calendar_flags(flagged[0])[name] for name in features
    ]
    expected = brute_force_shapley(spark, model, claim_values, baseline_values)
    assert [rows[name].contribution for name in features] == pytest.approx(
        expected, abs=1e-6
    )


def brute_force_shapley(spark, model, claim_values, baseline_values):
    """Return each feature's marginal contribution relative to the baseline, averaged over all feature permutations."""
    schema = "brand string, region string, claim_type string, store_age_years int, is_weekend int, is_winter int"
    coalitions = create_small_dataframe(
        spark, set(product(*zip(claim_values, baseline_values))), schema
    )
    predicted = {
        row[:-1]: row[-1]
        for row in collect_sorted_rows(
            model.predict(coalitions), *policy.PREDICTORS, "prediction"
        )
    }
    contributions = [[] for _ in claim_values]
    for order in permutations(range(len(claim_values))):
        coalition = list(baseline_values)
        for i in order:
            before = predicted[tuple(coalition)]
            coalition[i] = claim_values[i]
            contributions[i].append(predicted[tuple(coalition)] - before)
    return np.mean(contributions, axis=1)


def test_pipeline_resumes_after_failure_at_end_of_each_stage(
    spark, planted_book, warehouse, monkeypatch
):
    original_append = StoredTable.append
    original_replace = StoredTable.replace
    failed_stages = []
    replaced_tables = []

    def fail_once_before_recording_stage(table, df, *args, **kwargs):
        if (
            table.path.endswith("stage_progress")
            and (stage := df.first().stage) not in failed_stages
        ):
            failed_stages.append(stage)
            raise InterruptedError
        original_append(table, df, *args, **kwargs)

    def spy_on_replace(table, *args):
        replaced_tables.append(table.name)
        return original_replace(table, *args)

    monkeypatch.setattr(StoredTable, "append", fail_once_before_recording_stage)
    monkeypatch.setattr(StoredTable, "replace", spy_on_replace)
    for _ in range(4):
        with pytest.raises(InterruptedError):
            stages.run_all_stages(spark, planted_book, warehouse.root)
    report = stages.run_all_stages(spark, planted_book, warehouse.root).collect()

    incidents = {
        row["claim_id"]: row for row in read_rows(planted_book, "incidents")
    }.values()
    accepted = [row for row in incidents if row["days_before"] in range(1800)]
    num_with_age = sum(row["store_age_years"] is not None for row in accepted)
    assert [row[:4] for row in report] == [
        (1, "claims", len(incidents), len(accepted)),
        (2, "features", len(accepted), num_with_age),
        (3, "bakeoff", num_with_age, 10),
        (4, "register", num_with_age, 1),
    ]
    assert report[2].rmse <= report[3].rmse * (1 + 1e-9)
    assert collect_sorted_rows(
        ModelRegistry(warehouse).runs(), "model_version", "metrics.rmse"
    ) == [(1, report[3].rmse)]
    # The first stage runs twice (one failure, one retry) and is skipped once its completion is recorded.
    assert sum(name.endswith(".claims") for name in replaced_tables) == 2
