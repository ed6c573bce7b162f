"""Test jobs on synthetic data that breaks naive fits and sums: high-cardinality categories and extreme costs."""

from datetime import datetime

import numpy as np
import pytest

from claimscope import policy
from claimscope.jobs import JOBS
from claimscope.models.holdout import Holdout
from claimscope.models.severity import fit_gbt
from claimscope.operators.features import calendar_features
from claimscope.operators.rating import rate_claims
from claimscope.sources.tables import load
from claimscope.streaming.runtime import Pace
from tests import brute_force
from tests.support import read_rows, collect_sorted_rows, write_rows


@pytest.fixture(scope="module")
def hard_books(book, tmp_path_factory):
    claims = read_rows(book, "claims")[:9_000]
    outlier_id = brute_force.split(brute_force.filter_trainable(claims))[0][100][
        "claim_id"
    ]
    datasets = {
        "wide": [
            claim | {"claim_type": f"one-off {i}"} if i < 6_500 else claim
            for i, claim in enumerate(claims)
        ],
        "wild": [
            (
                claim | {policy.COST_COLUMN: 1e13}
                if claim["claim_id"] == outlier_id
                else claim
            )
            for claim in claims
        ],
    }
    return {
        name: write_rows(tmp_path_factory.mktemp(name), "claims", rows)
        for name, rows in datasets.items()
    }


@pytest.mark.parametrize("name", ["wide", "wild"])
def test_gamma_glm_converges_to_zero_gradient(spark, hard_books, name):
    terms = JOBS["fit_gamma_glm"](spark, hard_books[name])
    train_df = Holdout.of_claims(load(spark, hard_books[name], "claims")).claims.filter(
        "subset = 'train'"
    )
    rows = calendar_features(rate_claims(train_df, terms)).collect()
    gradient = {
        term[:2]: -0.3 * term.coefficient * (term.feature != "intercept")
        for term in terms.collect()
    }
    for row in rows:
        features = {
            ("intercept", None): 1,
            **{(column, None): row[column] for column in policy.NUMERIC_FEATURES},
        }
        features |= {
            (column, row[column]): 1
            for column in policy.CATEGORICAL_FEATURES
            if row[column] is not None
        }
        for feature, value in features.items():
            gradient[feature] += (
                value * (row[policy.COST_COLUMN] / row.rated_cost - 1) / len(rows)
            )
    assert np.abs(list(gradient.values())).max() < 1e-6
    assert len(gradient) > 4_096 or name == "wild"


def test_gbt_fits_and_scores_with_high_cardinality(spark, hard_books):
    holdout = Holdout.of_claims(load(spark, hard_books["wide"], "claims"))
    (errors,) = holdout.test_errors(fit_gbt(holdout.training, max_iter=2, max_depth=3))
    assert errors.test_rows > 1_000 and errors.rmse < errors.baseline_rmse


def with_unique_regions(rows):
    return [row | {"region": f"one-off {row['claim_id']}"} for row in rows]


def test_all_stages_run_with_high_cardinality(spark, book, tmp_path, warehouse):
    source = write_rows(
        tmp_path, "incidents", with_unique_regions(read_rows(book, "incidents")[:3_000])
    )
    stages = JOBS["run_all_stages"](spark, source, warehouse.root).collect()
    assert [row.stage for row in stages] == [
        "claims",
        "features",
        "bakeoff",
        "register",
    ]
    assert stages[1].rows_out > 2_000 and all(row.rmse > 0 for row in stages[2:])


def test_notices_are_scored_with_high_cardinality(spark, book, tmp_path):
    claims = with_unique_regions(
        brute_force.filter_trainable(read_rows(book, "claims"))[:3_000]
    )
    write_rows(tmp_path, "claims", claims)
    known_claim = next(
        claim for claim in reversed(claims) if claim["brand"] and claim["claim_type"]
    )
    notices = [
        known_claim | {"notice_id": 1},
        known_claim | {"notice_id": 2, "region": "never met"},
    ]
    scored = sorted(
        JOBS["score_new_claims"](
            spark, write_rows(tmp_path, "claim_notices", notices)
        ).collect()
    )
    assert [row.has_unseen for row in scored] == [False, True]
    assert np.isfinite([row.prediction for row in scored]).all()


@pytest.mark.parametrize("files_per_batch", [None, 1])
def test_totals_are_exact_after_outlier_correction_and_claims_are_read_once(
    spark, tmp_path, warehouse, files_per_batch
):
    def write_revision(revision_id, claim_id, cost):
        revision = {
            "revision_id": revision_id,
            "changed_at": datetime(2026, 1, revision_id),
            "is_deleted": False,
        }
        row = revision | {"claim_id": claim_id, "brand": "a", policy.COST_COLUMN: cost}
        return write_rows(tmp_path, "claim_revisions", [row], f"part-{revision_id}")

    claims = [
        {"claim_id": i, "brand": "a", policy.COST_COLUMN: cost}
        for i, cost in enumerate([1e18, 100.25, 200.5, 5e-324])
    ]
    write_rows(tmp_path, "claims", claims)
    write_revision(1, 0, -1.7e308)
    source = write_revision(2, 0, 10.0)
    job = JOBS["stream_incurred_totals"]
    trigger = Pace(files_per_batch=files_per_batch)
    assert collect_sorted_rows(job(spark, source, warehouse.root, trigger)) == [
        ("a", 4, 0, 310.75, 0.0)
    ]

    # Corrupt the claims file so that any micro-batch that rereads it fails.
    (tmp_path / "claims.parquet" / "part-0.parquet").write_bytes(
        b"spoiled for the test"
    )
    assert collect_sorted_rows(
        job(spark, write_revision(3, 1, 0.25), warehouse.root, trigger)
    ) == [("a", 4, 0, 210.75, 0.0)]
