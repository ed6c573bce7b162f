"""Test that joins and counts over the full claims table shuffle little data and stay exact on edge-case keys."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, expr, spark_partition_id

from claimscope.functions.id_sets import bitmap_agg_sql, bitmap_bucket_sql
from claimscope.operators.joins import null_safe_join_by_hash
from claimscope.operators.revisions import (
    apply_revisions,
    with_default_revision_columns,
)
from claimscope.sources.tables import create_small_dataframe
from tests.support import assert_same_rows, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("many_slices")

EDGE_CASE_IDS = [
    None,
    None,
    -(2**63),
    -65,
    -64,
    -1,
    0,
    0,
    1,
    31,
    32,
    63,
    63,
    64,
    2**32,
    2**63 - 1,
]


def test_bitmaps_count_distinct_ids(spark):
    ids_df = create_small_dataframe(spark, zip(EDGE_CASE_IDS), "id bigint")
    bitmaps_df = ids_df.groupBy(expr(bitmap_bucket_sql("id"))).agg(
        expr(bitmap_agg_sql("id")).alias("mask")
    )
    assert bitmaps_df.agg(F.sum(bit_count("mask"))).first()[0] == len(
        set(EDGE_CASE_IDS) - {None}
    )


@pytest.mark.parametrize("kind", ["bigint", "string"])
def test_revision_replaces_only_claims_with_matching_id(spark, kind):
    def make_claims_df(ids, state):
        return create_small_dataframe(spark, zip(ids), "id bigint").selectExpr(
            f"{kind}(id) AS claim_id", f"'{state}' AS state"
        )

    revised_ids = [None, -64, -1, 5, 31, 63, 2**63 - 1]
    revised_df = apply_revisions(
        make_claims_df(EDGE_CASE_IDS, "old"),
        with_default_revision_columns(make_claims_df(revised_ids, "new")),
    )
    expected = [
        (key, "old") for key in EDGE_CASE_IDS if key is None or key not in revised_ids
    ] + [(key, "new") for key in revised_ids]
    assert_same_rows(
        revised_df.selectExpr("bigint(claim_id)", "state").collect(), expected
    )


def test_adjacent_claim_ids_stay_colocated_after_revisions(spark):
    claims_df = spark.range(6_400).toDF("claim_id")
    revised_df = apply_revisions(
        claims_df, with_default_revision_columns(claims_df.filter("claim_id % 640 = 0"))
    )
    bucket_partition_pairs = collect_sorted_rows(
        revised_df.select(expr(bitmap_bucket_sql("claim_id")), spark_partition_id())
    )
    assert (
        len(bucket_partition_pairs) == 6_400
        and len(set(bucket_partition_pairs)) <= 100 + 10
    )


def test_null_safe_join_handles_hash_collisions(spark):
    # Spark's hash skips nulls, so the first two keys collide.
    keys = [(None, 1.0), (1.0, None), (None, None), (0.0, float("nan"))]
    groups_df = create_small_dataframe(
        spark,
        [(*key, i) for i, key in enumerate(keys)],
        "a double, b double, found int",
    )
    rows = [*keys, (-0.0, float("nan")), (1.0, 1.0)]
    rows = create_small_dataframe(
        spark, [(*key, i) for i, key in enumerate(rows)], "a double, b double, id int"
    )
    joined_df = null_safe_join_by_hash(rows, groups_df, ["a", "b"])
    assert joined_df.columns == ["a", "b", "id", "found"]
    assert collect_sorted_rows(joined_df, "id", "found") == [
        (0, 0),
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 3),
    ]


def test_holdout_predictions_use_sort_merge_join_on_single_bigint_key(holdout, capsys):
    holdout.test_predictions({}).explain()
    assert re.search(
        r"SortMergeJoin \[\w+#\d+L\], \[\w+#\d+L\]", capsys.readouterr().out
    )
