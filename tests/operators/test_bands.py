"""Test band-based ranks and lift tables against Spark's built-in window functions."""

import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, ntile, row_number

from claimscope.operators import bands, lift
from claimscope.sources.scratch import materialize
from claimscope.sources.tables import create_small_dataframe
from tests.support import assert_same_rows

pytestmark = pytest.mark.usefixtures("many_slices")

SCORE_EXPRESSIONS = {
    "all_tied": "4200D",
    "mostly_tied": "CASE WHEN id % 3 > 0 THEN 4200D ELSE pmod(hash(id), 9000) END",
    "extremes": "array(double('-inf'), -1e300, -0D, 0D, 4.9e-324, 1e300, double('nan'), NULL)[pmod(hash(id), 8)]",
}


@pytest.fixture(autouse=True)
def small_bands(monkeypatch):
    """Lower the size thresholds so that thousands of rows exercise the same code paths as billions."""
    monkeypatch.setattr(bands, "ROWS_PER_BAND", 512)
    monkeypatch.setattr(lift, "ROWS_SORTED_PER_TASK", 1_000)


def make_scored_df(spark, num_rows, score_sql, key="id * 7 - 1000"):
    team_sql = (
        "array('big', 'big', 'big', '', NULL, string(id % 400))[pmod(hash(id, 1), 6)]"
    )
    cost_sql = "if(id % 50 = 0, NULL, double(pmod(hash(id, 2), 1000)))"
    columns = (
        f"{team_sql} AS team",
        f"{key} AS claim_id",
        f"double({score_sql}) AS prediction",
        f"{cost_sql} AS total_claim_cost",
    )
    return materialize(spark.range(num_rows).selectExpr(*columns))


def reference_lift(df, by, n=10):
    deciles_df = df.filter("NOT isnan(prediction) AND prediction IS NOT NULL")
    deciles_df = deciles_df.withColumn(
        "decile",
        ntile(n).over(Window.partitionBy(*by).orderBy("prediction", "claim_id")),
    )
    aggregations = (
        count("*"),
        F.min("prediction"),
        F.max("prediction"),
        avg("prediction"),
        avg("total_claim_cost"),
    )
    return deciles_df.groupBy(*by, "decile").agg(*aggregations).collect()


@pytest.mark.parametrize("by", [[], ["team"]], ids=["whole", "grouped"])
@pytest.mark.parametrize("score", SCORE_EXPRESSIONS)
def test_lift_table_matches_ntile(spark, score, by):
    df = make_scored_df(spark, 20_003, SCORE_EXPRESSIONS[score])
    assert_same_rows(lift.lift_table(df, by=by).collect(), reference_lift(df, by))


@pytest.mark.parametrize("rows_sorted", [1_000, 2**20])
def test_supports_string_keys_and_multiple_boundaries_per_band(
    spark, monkeypatch, rows_sorted
):
    monkeypatch.setattr(lift, "ROWS_SORTED_PER_TASK", rows_sorted)
    df = make_scored_df(
        spark, 3_000, SCORE_EXPRESSIONS["mostly_tied"], key="concat('é\"', id)"
    )
    assert_same_rows(lift.lift_table(df, n=100).collect(), reference_lift(df, [], 100))


def test_sorts_only_boundary_bands(spark, monkeypatch):
    sorted_row_counts = []

    def rank_in_bands_spy(*args):
        ranked_df = bands.rank_in_bands(*args)
        sorted_row_counts.append(ranked_df.count())
        return ranked_df

    monkeypatch.setattr(lift, "rank_in_bands", rank_in_bands_spy)
    lift_df = lift.lift_table(
        make_scored_df(spark, 500_003, SCORE_EXPRESSIONS["mostly_tied"])
    )
    assert (
        sorted(row.claims for row in lift_df.collect()) == [50_000] * 7 + [50_001] * 3
    )
    assert 0 < sum(sorted_row_counts) < 0.02 * 500_003


def test_ranks_are_exact_and_only_band_counts_are_materialized(spark, monkeypatch):
    materialized_dfs = []
    monkeypatch.setattr(
        bands,
        "materialize",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )
    scored_df = make_scored_df(spark, 100_000, SCORE_EXPRESSIONS["mostly_tied"])
    ranked_df = lift.assign_deciles(scored_df, "prediction", by=["team"])
    window = Window.partitionBy("team").orderBy("prediction", "claim_id")
    matches_reference = (col("rank") == row_number().over(window)) & (
        col("decile") == ntile(10).over(window)
    )
    assert (
        ranked_df.withColumn("is_right", matches_reference).filter("is_right").count()
        == 100_000
    )
    assert sum(df.count() for df in materialized_dfs) < 1_000


def test_skewed_scores_are_spread_evenly_across_bands(spark):
    banded_df = bands.with_band(
        make_scored_df(spark, 100_000, SCORE_EXPRESSIONS["mostly_tied"]),
        ["prediction", "claim_id"],
    )
    band_sizes = [
        row["count"] for row in banded_df.groupBy(bands.BAND).count().collect()
    ]
    assert len(band_sizes) == 256 and max(band_sizes) < 4 * 100_000 / 256


def test_returns_no_deciles_without_valid_scores(spark):
    df = create_small_dataframe(
        spark,
        [(1, math.nan, 1.0)],
        "claim_id bigint, prediction double, total_claim_cost double",
    )
    assert (
        lift.lift_table(df).isEmpty()
        and lift.assign_deciles(df, "prediction").isEmpty()
    )
