"""Test that the models meet business accuracy targets on the sample dataset with default settings."""

import numpy as np
import pytest

from claimscope.jobs import JOBS


def test_gbt_wins_and_top_decile_costs_at_least_5x_bottom_decile(spark, book):
    lift = JOBS["model_bakeoff_lift"](spark, book).collect()
    assert (
        lift[0].winner == "gbt"
        and lift[-1].avg_actual_cost >= 5 * lift[0].avg_actual_cost
    )
    predicted = [row.avg_predicted_cost for row in lift]
    assert predicted == sorted(predicted)


def test_all_tuning_candidates_beat_baseline_and_best_by_25_percent(spark, book):
    grid = JOBS["tune_gbt"](spark, book).collect()
    assert [row[:2] for row in grid] == [
        (depth, num_trees) for depth in (3, 5, 7) for num_trees in (10, 20)
    ]
    assert all(
        row.validation_rmse < row.baseline_rmse * (0.75 if row.is_best else 1)
        for row in grid
    )


def test_both_models_beat_baseline_in_every_fold_and_gbt_by_25_percent(spark, book):
    folds = JOBS["cross_validate_models"](spark, book).collect()
    assert sorted(row[:2] for row in folds) == [
        (kind, fold) for kind in ("gbt", "glm") for fold in range(5)
    ]
    assert all(
        row.mae <= row.rmse < row.baseline_rmse * (0.75 if row.model == "gbt" else 1)
        for row in folds
    )


def test_litigation_model_meets_auc_target_and_matches_base_rate(spark, book):
    _, litigated, probability = np.array(
        JOBS["predict_litigation"](spark, book).collect()
    ).T
    negative_scores = np.sort(probability[litigated == 0])
    negatives_below = [
        np.searchsorted(negative_scores, probability[litigated == 1], side)
        for side in ("left", "right")
    ]
    assert np.mean(negatives_below) / len(negative_scores) >= 0.82
    assert probability.mean() == pytest.approx(litigated.mean(), abs=0.02)
