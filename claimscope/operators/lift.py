"""Lift and Gini metrics that measure how well a score separates high-cost claims from routine ones."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    isnan,
    least,
    lit,
    try_divide,
    when,
)

from claimscope import policy
from claimscope.operators.bands import (
    BAND,
    count_bands,
    rank_by_bands,
    rank_in_bands,
    split_bands,
    value_band,
)
from claimscope.operators.ordered import ntile, running_sum, with_running_aggregates
from claimscope.operators.percentiles import value_at_rank

DECILES = 10

# A band that spans a decile boundary is split further if it has more rows than this.
ROWS_SORTED_PER_TASK = 2**20


def assign_deciles(
    df: DataFrame,
    score: str,
    key: str = "claim_id",
    n: int = DECILES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``rank``, ``group_size`` and ``decile``, exactly matching ``ntile(n)`` by ascending score, then key.

    Decile 1 is the lowest risk. Rows with a null or NaN score can't be ranked and are dropped.
    The input is scanned several times and never copied, so materialize it if it is expensive to compute.
    """
    return rank_by_bands(_filter_valid_scores(df, score), [score, key], by).withColumn(
        "decile", ntile(n)
    )


def _filter_valid_scores(df: DataFrame, score: str) -> DataFrame:
    return df.filter(col(score).isNotNull() & ~isnan(score))


def lift_table(
    scored: DataFrame,
    label: str = policy.COST_COLUMN,
    key: str = "claim_id",
    score: str = "prediction",
    n: int = DECILES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the claim count, prediction range, and mean predicted and actual cost for each decile.

    The deciles match ``assign_deciles``. The first pass aggregates rows into narrow score bands, and a band that
    lies within one decile contributes its aggregates directly. The second pass sorts only the bands that span a
    decile boundary, at most ``n - 1`` per group. If any of those is large, as when many claims share a score, they
    are first split by score and key, and only the sub-bands that span a boundary are sorted.
    """
    banded = _filter_valid_scores(scored, score).select(
        *by, key, score, label, value_band(col(score)).alias(BAND)
    )
    aggregates = [
        F.min(score).alias("_lowest"),
        F.max(score).alias("_highest"),
        F.sum(col(score).cast("double")).alias("_predicted"),
        F.sum(col(label).cast("double")).alias("_actual"),
        count(label).alias("_labelled"),
    ]
    first = ntile(n, "_before + 1")
    last = ntile(n, "_before + _rows")
    bands = all_bands = count_bands(banded, by, *aggregates)
    if not bands.filter(
        (first != last) & (col("_rows") > ROWS_SORTED_PER_TASK)
    ).isEmpty():
        banded, bands = split_bands(
            banded, bands.filter(first != last), [score, key], by, *aggregates
        )
        all_bands = all_bands.unionByName(bands.select(all_bands.columns))
    boundary_rows = rank_in_bands(banded, bands.filter(first != last), [score, key], by)
    partials = boundary_rows.groupBy(*by, BAND, ntile(n).alias("decile")).agg(
        count("*").alias("_rows"), *aggregates
    )
    partials = partials.union(
        all_bands.filter(first == last)
        .withColumn("decile", first)
        .select(partials.columns)
    )
    # Clamp the mean to its decile's range so that floating-point error can't make it decrease between deciles.
    mean_score = least(
        greatest(F.sum("_predicted") / F.sum("_rows"), F.min("_lowest")),
        F.max("_highest"),
    )
    return partials.groupBy(*by, "decile").agg(
        F.sum("_rows").alias("claims"),
        F.min("_lowest").alias("min_prediction"),
        F.max("_highest").alias("max_prediction"),
        mean_score.alias("avg_predicted_cost"),
        try_divide(F.sum("_actual"), F.sum("_labelled")).alias("avg_actual_cost"),
    )


def sort_by_decile(lift: DataFrame, *by: str) -> DataFrame:
    """Sort a small lift table in a single task, avoiding the extra sampling pass that ``orderBy`` would run."""
    return lift.coalesce(1).sortWithinPartitions("decile", *by)


def lift_ratio(lift: DataFrame, by: Sequence[str] = (), n: int = DECILES) -> DataFrame:
    """Return the ratio of top-decile to bottom-decile mean cost for each lift table that has all ``n`` deciles.

    ``lift`` is null unless the bottom decile's mean cost is positive.
    """

    def mean_cost(decile: int) -> Column:
        return F.max(when(col("decile") == decile, col("avg_actual_cost")))

    summary = lift.groupBy(*by).agg(
        F.sum("claims").alias("claims"),
        mean_cost(1).alias("bottom_mean_cost"),
        mean_cost(n).alias("top_mean_cost"),
    )
    ratio = when(
        col("bottom_mean_cost") > 0, try_divide("top_mean_cost", "bottom_mean_cost")
    )
    return summary.filter(col("claims") >= n).withColumn("lift", ratio)


def gini(
    scored: DataFrame, score: str, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the Gini coefficient of ``label`` ordered by ``score``. Tied scores get their average rank.

    Only distinct scores are sorted, so even a heavily skewed score contributes a single row.
    """
    score_totals = scored.groupBy(*by, score).agg(
        count("*").alias("_rows"), F.sum(label).alias("_total")
    )
    ranked = with_running_aggregates(
        score_totals, [score], {"_upto": running_sum(col("_rows"))}, by
    )
    mean_rank = col("_upto") - (col("_rows") - 1) / 2
    claim_count = F.sum("_rows")
    weighted_mean_rank = try_divide(F.sum(mean_rank * col("_total")), F.sum("_total"))
    coefficient = when(
        count("*") > 1, (2 * weighted_mean_rank - claim_count - 1) / claim_count
    ).otherwise(0.0)
    return ranked.groupBy(*by).agg(
        claim_count.alias("claims"), coefficient.alias("gini")
    )


def top_decile_cutoff(
    holdout: DataFrame,
    score: str = "prediction",
    n: int = DECILES,
    weight: str | None = None,
) -> float | None:
    """Return the lowest score in the top decile, or None if there are fewer than ``n`` claims."""
    return value_at_rank(holdout, score, lambda size: size - size // n + 1, weight)


def flag_high_exposure(
    scored: DataFrame, cutoff: float | None, score: str = "prediction"
) -> DataFrame:
    """Add ``cutoff`` and ``is_high_exposure``. The flag is null if the score or the cutoff is null."""
    with_cutoff = scored.withColumn("cutoff", lit(cutoff).cast("double"))
    return with_cutoff.withColumn("is_high_exposure", col(score) >= col("cutoff"))
