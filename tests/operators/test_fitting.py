"""Test isotonic calibration, balancing factors and model comparison."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, expr

from claimscope.models.balancing import fit_balancing_factors, with_fitted_cost
from claimscope.operators.comparison import bootstrap_means, compare_models
from claimscope.operators.isotonic import calibrate, fit_isotonic
from claimscope.sources.tables import create_small_dataframe
from tests import brute_force
from tests.support import assert_same_rows, collect_sorted_rows

TOTALS_SCHEMA = "score double, claims bigint, total_cost double"


@pytest.mark.parametrize(
    ("shape", "steps_per_task"),
    [
        ("noisy", 1000),
        ("noisy", 8),
        ("falling", 8),
        ("rising", 2),
        ("rising_to_a_drop", 16),
    ],
)
def test_isotonic_fit_matches_brute_force(spark, many_slices, shape, steps_per_task):
    rng = random.Random(11)
    means = {
        "noisy": [i + rng.gauss(0, 15) for i in range(60)],
        "falling": [-float(i) for i in range(60)],
        "rising": [float(i) for i in range(60)],
        "rising_to_a_drop": [*map(float, range(59)), -900.0],
    }[shape]
    rows = [
        (i - 10.0, claim_count := rng.randrange(1, 5), claim_count * mean)
        for i, mean in enumerate(means)
    ]
    totals_df = create_small_dataframe(spark, rows, TOTALS_SCHEMA)
    calibrated_df = calibrate(
        totals_df, fit_isotonic(totals_df, steps_per_task=steps_per_task), key="score"
    )
    scores, weights, sums = zip(*rows)
    assert_same_rows(
        collect_sorted_rows(calibrated_df, "score", "calibrated_cost"),
        zip(scores, brute_force.isotonic_regression(sums, weights)),
    )


def test_unseen_scores_are_calibrated_with_nearest_lower_step(spark):
    steps = fit_isotonic(
        create_small_dataframe(
            spark, [(1.0, 1, 10.0), (2.0, 1, 30.0), (3.0, 1, 20.0)], TOTALS_SCHEMA
        )
    )
    scores_df = create_small_dataframe(
        spark,
        enumerate([-5.0, 1.9, 2.0, 99.0, None, np.nan, np.inf]),
        "key int, score double",
    )
    calibrated_costs = [
        cost
        for _, cost in collect_sorted_rows(
            calibrate(scores_df, steps, "key"), "key", "calibrated_cost"
        )
    ]
    assert calibrated_costs == [10.0, 10.0, 25.0, 25.0, None, None, None]


CELLS = [
    ("a", "x", 10, 900.0),
    ("a", None, 9, 2000.0),
    (None, "x", 8, 400.0),
    (None, None, 7, 1300.0),
]
CELL_SCHEMA = "brand string, region string, claims bigint, total_cost double"


def test_factors_reproduce_every_marginal_total(spark):
    totals_df = create_small_dataframe(spark, CELLS, CELL_SCHEMA)
    fit = fit_balancing_factors(totals_df, ["brand", "region"])
    assert fit.converged
    residuals = defaultdict(float)
    for cell in with_fitted_cost(totals_df, fit.factors).collect():
        for name in ("brand", "region"):
            residuals[name, cell[name]] += (
                cell.claims * cell.fitted_cost - cell.total_cost
            )
    assert list(residuals.values()) == pytest.approx([0.0] * 4, abs=1e-3)


def test_balancing_converges_on_large_skewed_input(spark):
    cardinalities = {"brand": 11, "region": 101, "claim_type": 6_007}
    cells_df = spark.range(120_000).select(
        *(
            (col("id") % count).cast("string").alias(name)
            for name, count in cardinalities.items()
        ),
        (col("id") % 7 + 1).alias("claims"),
        exp(col("id") % 6_007 % 19 + F.abs(F.hash("id") % 100) / 25).alias(
            "total_cost"
        ),
    )
    fit = fit_balancing_factors(cells_df, list(cardinalities))
    assert fit.converged and fit.steps < 40
    fitted_df = with_fitted_cost(cells_df, fit.factors)
    for name in cardinalities:
        relative_errors_df = fitted_df.groupBy(name).agg(
            expr("abs(sum(claims * fitted_cost) / sum(total_cost) - 1) AS gap")
        )
        assert relative_errors_df.agg(F.max("gap")).first()[0] < 1e-8


def test_balancing_reports_non_convergence_at_max_steps(spark):
    fit = fit_balancing_factors(
        create_small_dataframe(spark, CELLS, CELL_SCHEMA),
        ["brand", "region"],
        max_steps=1,
    )
    assert (fit.converged, fit.steps) == (False, 1)


@pytest.mark.parametrize(
    ("old", "new", "winner"),
    [
        ((3.0, 3.0), (-3.0, 3.0), "old"),
        ((3.0, 3.0), (0.0, 5.0), "old"),
        ((0.0, 5.0), (3.0, 3.0), "new"),
    ],
)
def test_lower_rmse_wins_and_ties_go_to_incumbent(spark, old, new, winner):
    scored_df = create_small_dataframe(
        spark, zip((0.0, 0.0), old, new), "total_claim_cost double, a double, b double"
    )
    results = compare_models(scored_df, {"old": "a", "new": "b"}).collect()
    assert [row.model for row in results if row.is_winner] == [winner]


def test_bootstrap_matches_standard_error_and_is_independent_of_partitioning(spark):
    def run_bootstrap(num_partitions):
        df = spark.range(3000, numPartitions=num_partitions)
        return sorted(
            map(
                tuple,
                bootstrap_means(df, "id", {"mean": col("id")}, resamples=400).collect(),
            )
        )

    original, *resamples = run_bootstrap(1)
    assert original == (0, 3000.0, 1499.5)
    _, sizes, means = zip(*resamples)
    assert np.mean(sizes) == pytest.approx(3000, rel=0.005)
    assert np.std(means) == pytest.approx(np.std(range(3000)) / np.sqrt(3000), rel=0.1)
    assert_same_rows(run_bootstrap(5), [original, *resamples])
