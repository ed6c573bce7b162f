"""Test approximate and iterative jobs against exact results computed in plain Python."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest

from claimscope.plans.evaluation.calibration import calibrate_scores
from claimscope.plans.evaluation.errors import bootstrap_model_gap
from claimscope.plans.evaluation.ranking import approx_decile_cuts
from claimscope.plans.pricing.rating import balanced_rating_factors
from claimscope.plans.risk.sketches import (
    approx_frequent_hazards,
    approx_store_severity,
    approx_stores_affected,
)
from tests import brute_force
from tests.brute_force import CATEGORICAL_FEATURES, is_finite
from tests.support import assert_same_rows, read_rows, collect_sorted_rows, write_rows


@pytest.fixture(scope="module")
def crowded_book(tmp_path_factory):
    """Write enough distinct values to make every sketch lossy, with a third of rows skewed to one store and score."""
    data_dir = tmp_path_factory.mktemp("crowded")
    rng = random.Random(17)
    for part in range(3):
        claims = [
            {
                "claim_id": 3 * i + part,
                "store_id": rng.choice(
                    [1000, int(rng.paretovariate(0.7)), rng.randrange(10**6)]
                ),
                "claim_type": rng.choice(["a", "a", "b:c", ""]),
                "incident_date": date(rng.choice([2024, 2025]), 1, 1),
                "total_claim_cost": rng.lognormvariate(8, 1),
            }
            for i in range(40_000)
        ]
        scores = [
            claim
            | {
                "incumbent_score": rng.choice(
                    [4200.0, rng.random(), 1e4 * rng.random()]
                )
            }
            | {"challenger_score": claim["claim_id"] - 500.0}
            for claim in claims
        ]
        write_rows(data_dir, "claims", claims, f"part-{part}")
        write_rows(data_dir, "claim_scores", scores, f"part-{part}")
    return str(data_dir)


@pytest.fixture(params=["awkward_book", "crowded_book", "empty_book"])
def source(request):
    return request.getfixturevalue(request.param)


def read_paid_claims(source):
    claims = read_rows(source, "claims")
    return [
        claim
        for claim in claims
        if is_finite(claim["total_claim_cost"]) and claim["total_claim_cost"] > 0
    ]


def read_costs_and_scores(source, *score_cols):
    """Return ``[cost, *scores]`` rows in which every value is finite."""
    costs = {
        claim["claim_id"]: claim["total_claim_cost"]
        for claim in read_rows(source, "claims")
    }
    rows = (
        [costs.get(row["claim_id"]), *(row[name] for name in score_cols)]
        for row in read_rows(source, "claim_scores")
    )
    return [row for row in rows if all(map(is_finite, row))]


def assert_quantile(estimate, sorted_values, quantile, rank_error):
    low_rank = bisect_left(sorted_values, estimate)
    high_rank = bisect_right(sorted_values, estimate)
    assert low_rank < high_rank
    assert (
        low_rank <= (quantile + rank_error) * len(sorted_values) + 1
        and high_rank >= (quantile - rank_error) * len(sorted_values) - 1
    )


def test_decile_cuts_are_observed_scores_within_rank_error(spark, source):
    cuts = collect_sorted_rows(approx_decile_cuts(spark, source))
    for model in ("incumbent", "challenger"):
        scores = sorted(
            filter(
                is_finite,
                (row[f"{model}_score"] for row in read_rows(source, "claim_scores")),
            )
        )
        model_cuts = [row[1:] for row in cuts if row[0] == model]
        assert [row[:2] for row in model_cuts] == [
            (boundary, len(scores)) for boundary in range(1, 10) if scores
        ]
        for boundary, _, cut in model_cuts:
            assert_quantile(cut, scores, boundary / 10, 0.0005)


def test_store_percentiles_are_observed_costs_within_rank_error(spark, source):
    costs = defaultdict(list)
    for claim in read_paid_claims(source):
        costs[claim["store_id"]].append(claim["total_claim_cost"])
    stores = approx_store_severity(spark, source).collect()
    assert sorted(row.store_id for row in stores) == sorted(costs.keys() - {None})
    for store_id, claim_count, median, p95 in stores:
        assert claim_count == len(costs[store_id]) and median <= p95
        assert_quantile(median, sorted(costs[store_id]), 0.5, 0.005)
        assert_quantile(p95, sorted(costs[store_id]), 0.95, 0.005)


def test_distinct_store_counts_are_within_3_percent(spark, source):
    stores = defaultdict(list)
    for claim in read_rows(source, "claims"):
        if claim["store_id"] is not None and claim["incident_date"]:
            for year in (claim["incident_date"].year, None):
                stores[claim["claim_type"], year].append(claim["store_id"])
    estimates = {
        row[:2]: row[2:] for row in approx_stores_affected(spark, source).collect()
    }
    assert estimates == {
        group: (len(ids), pytest.approx(len(set(ids)), rel=0.03))
        for group, ids in stores.items()
    }


def test_frequent_hazards_include_all_heavy_hitters_and_no_rare_pairs(
    spark, source, many_slices
):
    pairs = [
        (claim["store_id"], claim["claim_type"])
        for claim in read_rows(source, "claims")
    ]
    counts = Counter(pair for pair in pairs if None not in pair)
    total = counts.total()
    heavy_hitters = {
        row[:2]: row for row in approx_frequent_hazards(spark, source).collect()
    }
    assert heavy_hitters.keys() >= {
        pair for pair, count in counts.items() if count > 0.002 * total
    }
    for pair, row in heavy_hitters.items():
        assert counts[pair] >= 0.001 * total and row.total_claims == total
        assert 0 <= row.estimated_claims - counts[pair] <= 0.0005 * total


def test_bootstrap_interval_is_close_to_numpy_reference(
    spark, awkward_book, empty_book
):
    rows = np.array(
        read_costs_and_scores(awkward_book, "incumbent_score", "challenger_score")
    )
    resamples = rows[
        np.random.default_rng(1).integers(len(rows), size=(3000, len(rows)))
    ]
    intervals = {
        row.metric: row for row in bootstrap_model_gap(spark, awkward_book).collect()
    }
    for metric, metric_fn in {"rmse": brute_force.rmse, "mae": brute_force.mae}.items():
        columns = map(np.transpose, [rows, *resamples])
        gap, *gaps = (
            metric_fn(cost, incumbent) - metric_fn(cost, challenger)
            for cost, incumbent, challenger in columns
        )
        low, high = np.percentile(gaps, [2.5, 97.5])
        row = intervals[metric]
        assert (row.claims, row.gap) == pytest.approx((len(rows), gap))
        assert (row.gap_low, row.gap_high) == pytest.approx(
            (low, high), abs=(high - low) / 5
        )
        assert row.challenger_better == (row.gap_low > 0)
    assert_same_rows(
        bootstrap_model_gap(spark, awkward_book).collect(), intervals.values()
    )
    assert bootstrap_model_gap(spark, empty_book).collect() == []


@pytest.mark.parametrize(
    "source", ["awkward_book", "small_book", "empty_book"], indirect=True
)
def test_calibrated_costs_match_isotonic_regression(spark, source, warehouse):
    costs = defaultdict(list)
    for cost, score in read_costs_and_scores(source, "challenger_score"):
        costs[score].append(cost)
    scores = sorted(costs)
    sums = [sum(costs[score]) for score in scores]
    counts = [len(costs[score]) for score in scores]
    fitted = brute_force.isotonic_regression(sums, counts)
    expected = zip(
        scores, counts, [total / count for total, count in zip(sums, counts)], fitted
    )
    assert_same_rows(
        calibrate_scores(spark, source, warehouse.root).collect(), expected
    )
    assert warehouse.table("score_calibration").read().count() == len(
        {round(cost, 6) for cost in fitted}
    )


@pytest.mark.parametrize(
    "source", ["awkward_book", "small_book", "empty_book"], indirect=True
)
def test_stored_rating_factors_reproduce_marginal_cost_totals(spark, source, warehouse):
    cells = {
        row[:3]: row
        for row in balanced_rating_factors(spark, source, warehouse.root).collect()
    }
    factors = {
        name: dict(warehouse.table(f"{name}_factors").read().collect())
        for name in CATEGORICAL_FEATURES
    }
    actual = defaultdict(float)
    fitted = defaultdict(float)
    for claim in read_paid_claims(source):
        cell = cells[tuple(claim[name] for name in CATEGORICAL_FEATURES)]
        assert cell.fitted_cost == pytest.approx(
            np.prod([factors[name][claim[name]] for name in CATEGORICAL_FEATURES])
        )
        for name in CATEGORICAL_FEATURES:
            actual[name, claim[name]] += claim["total_claim_cost"]
            fitted[name, claim[name]] += cell.fitted_cost
    assert fitted == pytest.approx(actual, rel=1e-9)
    assert sum(cell.claims for cell in cells.values()) == len(read_paid_claims(source))
    assert warehouse.table("rating_factor_fit").read().first().converged
