"""Tests for the physical plan properties that let jobs scale to large datasets."""

import re

import pytest
from pyspark.sql.functions import col, when

from claimscope.jobs import JOBS
from claimscope.operators.rating import rate_claims
from claimscope.sources.tables import load, write_table

pytestmark = pytest.mark.usefixtures("many_slices")


@pytest.fixture
def plan_of(spark, small_book, capsys):
    def explain(job_name):
        JOBS[job_name](spark, small_book).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("compare_logged_models")
    assert "ReadSchema: struct<claim_id:bigint,total_claim_cost:double>" in plan
    assert re.search(r"PushedFilters: .*LessThan\(total_claim_cost,Infinity\)", plan)


@pytest.mark.parametrize(
    "name",
    ["calendar_features", "assign_cohorts", "train_test_split", "preview_claims"],
)
def test_row_level_jobs_do_not_shuffle(plan_of, name):
    assert "Exchange" not in plan_of(name)


@pytest.mark.parametrize(
    "name", ["assign_deciles", "lift_ratio", "registry_history", "store_claim_history"]
)
def test_ordered_jobs_avoid_single_partition_exchange(plan_of, name):
    assert "SinglePartition" not in plan_of(name)


@pytest.mark.parametrize("name", ["worst_misses", "run_leaderboard"])
def test_top_n_jobs_apply_window_group_limit_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit\n.*\nArguments: .*Partial", plan_of(name))


@pytest.mark.parametrize(
    "name",
    [
        "classify_by_rule_book",
        "score_with_rating_terms",
        "allocate_cost_to_stores",
        "reserve_risk_margin",
    ],
)
def test_lookups_avoid_broadcasts_cartesian_products_and_python_udfs(plan_of, name):
    assert not re.search("Broadcast|Cartesian|Python|Pandas|InArrow", plan_of(name))


def test_bucketed_join_of_claims_and_scores_avoids_shuffle(spark, small_book, capsys):
    spark.sql("CREATE DATABASE IF NOT EXISTS bucketed")
    JOBS["publish_claims_table"](spark, small_book, table="bucketed.claims", buckets=4)
    write_table(
        load(spark, small_book, "claim_scores"), "bucketed.claim_scores", buckets=4
    )
    JOBS["reserve_adequacy"](spark, "bucketed").explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "hashpartitioning(claim_id" not in plan


def test_skewed_brand_uses_skew_join_when_rating_terms_cannot_be_broadcast(
    spark, small_book, configure, capsys
):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    claims = load(spark, small_book, "claims").repartition(8)
    claims = claims.withColumn(
        "brand", when(col("claim_id") % 10 > 0, "Brewmarrow").otherwise(col("brand"))
    )
    rated = rate_claims(
        claims, load(spark, small_book, "rating_terms"), categories=["brand"]
    )
    rated.collect()
    rated.explain()
    assert "SortMergeJoin(skew=true)" in capsys.readouterr().out
