"""Test that claim version history scans claims once, splits skewed keys across tasks and handles edge cases."""

import math
import random
from datetime import datetime, timedelta

import pytest

from claimscope.jobs import equivalent_sql
from claimscope.plans.intake.history import claim_version_history
from claimscope.sources.stored import StoredTable
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    write_rows,
)

pytestmark = pytest.mark.usefixtures("many_slices")


def day(offset):
    return offset and datetime(2026, 1, 1) + timedelta(days=offset)


def write_claims_and_revisions(data_dir, claims, revisions):
    """Write (claim_id, cost) claims and (claim_id, day offset, is_deleted, cost) revisions in revision ID order."""
    write_rows(
        data_dir,
        "claims",
        [{"claim_id": key, "total_claim_cost": cost} for key, cost in claims],
    )
    rows = [
        {
            "revision_id": i,
            "claim_id": key,
            "changed_at": day(offset),
            "is_deleted": is_deleted,
            "total_claim_cost": cost,
        }
        for i, (key, offset, is_deleted, cost) in enumerate(revisions)
    ]
    return write_rows(data_dir, "claim_revisions", rows * 2)


@pytest.fixture
def final_plan(spark, monkeypatch):
    """Return a function that runs the history job and returns its final physical plan."""

    def get_executed_plan(df):
        df.collect()
        return df._jdf.queryExecution().executedPlan().executedPlan().toString()

    monkeypatch.setattr(StoredTable, "replace", lambda table, df: df)
    return lambda source: get_executed_plan(claim_version_history(spark, source))


def test_claims_and_revisions_are_each_scanned_once(
    spark, tmp_path, monkeypatch, final_plan
):
    source = write_claims_and_revisions(
        tmp_path,
        [(key, 1.0) for key in range(100)],
        [(key, 1, False, 2.0) for key in range(10)],
    )
    df_class = type(spark.range(0))
    staged_sources = []

    def write_spy(df, original_write=df_class.write.fget):
        staged_sources.extend(
            path.split("/")[-2] for path in df.inputFiles() if source in path
        )
        return original_write(df)

    monkeypatch.setattr(df_class, "write", property(write_spy))
    scans = [line for line in final_plan(source).splitlines() if "FileScan" in line]
    assert staged_sources == ["claim_revisions.parquet"]
    assert sum("brand#" in line for line in scans) == 1


def test_revisions_are_range_partitioned_once(spark, tmp_path, monkeypatch):
    df_class, calls = type(spark.range(0)), []
    repartition = df_class.repartitionByRange
    monkeypatch.setattr(
        df_class,
        "repartitionByRange",
        lambda df, *cols: calls.append(cols) or repartition(df, *cols),
    )
    claim_version_history(
        spark, write_claims_and_revisions(tmp_path, [(1, 1.0)], [(1, 1, False, 2.0)])
    )
    assert calls == [("claim_id", "changed_at")]


def test_skewed_claim_is_split_across_tasks(tmp_path, configure, final_plan):
    size_settings = (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    )
    configure({f"spark.sql.adaptive.{name}": "1k" for name in size_settings})
    revisions = [(7 if i % 10 else i, i, False, float(i)) for i in range(1, 3_000)]
    assert "skew=true" in final_plan(
        write_claims_and_revisions(
            tmp_path, [(key, 1.0) for key in range(3_000)], revisions
        )
    )


def test_short_random_histories_match_sql(spark, tmp_path):
    rng = random.Random(0)
    costs = [None, math.nan, 1.0]
    claims = [(key, rng.choice(costs)) for key in range(-200, 200)]
    revisions = [
        (
            rng.randint(-100, 300),
            rng.randint(1, 6),
            rng.random() < 0.3,
            rng.choice(costs),
        )
        for _ in range(1_200)
    ]
    source = write_claims_and_revisions(tmp_path, claims, revisions)
    assert_matches_sql(
        claim_version_history(spark, source),
        source,
        equivalent_sql(claim_version_history),
    )


def test_handles_null_ids_duplicate_ids_and_null_revision_fields(spark, tmp_path):
    claims = [
        (None, 1.0),
        (1, 1.0),
        (1, 1.0),
        (2, math.nan),
        (2, math.nan),
        (3, 1.0),
        (4, 1.0),
        (5, 1.0),
        (5, 3.0),
    ]
    revisions = [
        (None, 1, False, 2.0),
        (2, 1, False, 2.0),
        (3, None, False, 2.0),
        (4, 1, None, 2.0),
    ]
    revisions += [(5, 1, False, 2.0), (None, 2, True, None)]
    history = claim_version_history(
        spark, write_claims_and_revisions(tmp_path, claims, revisions)
    )
    expected = {
        None: [(1, None, None, None, 1.0), (1, 0, day(1), day(2), 2.0)],
        1: [(1, None, None, None, 1.0)] * 2,
        2: [(1, None, None, day(1), math.nan), (2, 1, day(1), None, 2.0)],
        3: [(1, None, None, None, 1.0), (2, 2, None, None, 2.0)],
        4: [(1, None, None, day(1), 1.0)],
        5: [
            (1, None, None, None, 1.0),
            (2, None, None, day(1), 3.0),
            (3, 4, day(1), None, 2.0),
        ],
    }
    assert_same_rows(
        collect_sorted_rows(
            history,
            "claim_id",
            "version_no",
            "revision_id",
            "valid_from",
            "valid_to",
            "total_claim_cost",
        ),
        [(key, *version) for key, versions in expected.items() for version in versions],
    )
