"""Test that splits and samples are complete, disjoint and independent of partitioning."""

import hashlib

import pytest
from pyspark.sql.functions import desc

from claimscope.operators.sampling import preview, split, stratified_sample
from claimscope.sources.tables import create_small_dataframe
from tests.support import assert_same_rows, collect_sorted_rows


def keys(df):
    return {row.id for row in df.collect()}


@pytest.mark.parametrize("key", ["id", None])
def test_splits_are_disjoint_complete_and_roughly_proportional(spark, key):
    splits = [
        keys(split_df) for split_df in split(spark.range(5000), (3, 1, 1), key=key)
    ]
    assert sorted(row_id for ids in splits for row_id in ids) == list(range(5000))
    assert [len(ids) for ids in splits] == pytest.approx([3000, 1000, 1000], rel=0.1)


def test_keyed_split_is_stable_after_adding_rows_and_repartitioning(spark):
    _, before_df = split(spark.range(1000, numPartitions=2), key="id")
    _, after_df = split(spark.range(3000).repartition(7), key="id")
    assert keys(before_df) == keys(after_df.filter("id < 1000"))


@pytest.mark.parametrize("oversampling", [16, 0.01])
def test_stratified_sample_is_exact_even_if_initial_threshold_is_too_low(
    spark, oversampling
):
    strata = {"large": range(2000), "": range(2000, 2030), None: range(3000, 3002)}
    rows = [(name, key) for name, members in strata.items() for key in members] + [
        ("large", None)
    ]
    claims_df = create_small_dataframe(spark, rows, "brand string, claim_id int")
    sample_df = stratified_sample(
        claims_df, ["brand"], "claim_id", 5, "seed", oversampling
    )
    expected = [
        (name, key, len(members), len(members) / min(5, len(members)))
        for name, members in strata.items()
        for key in sorted(
            members, key=lambda key: hashlib.md5(f"seed:{key}".encode()).hexdigest()
        )[:5]
    ]
    assert_same_rows(collect_sorted_rows(sample_df), expected)


def test_preview(spark):
    assert preview(spark.range(100), 5).count() == 5
    assert keys(preview(spark.range(100).repartition(4), 3, [desc("id")])) == {
        97,
        98,
        99,
    }
