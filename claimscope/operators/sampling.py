"""Deterministic cohort assignment, splitting and sampling."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit

from claimscope import policy
from claimscope.functions.columns import ColumnOrName
from claimscope.functions.draws import (
    hash_bucket,
    hash_fraction,
    seeded_hash,
    assign_bucket_label,
)
from claimscope.operators.joins import null_safe_join
from claimscope.operators.keys import top_per_group
from claimscope.sources.scratch import materialize

# Initial number of candidate rows per requested row in each stratum of a stratified sample.
OVERSAMPLING = 16


def assign_cohort(
    df: DataFrame,
    key: ColumnOrName,
    shares: Mapping[str, float],
    seed: int | str = policy.SEED,
    output: str = "cohort",
) -> DataFrame:
    """Assign cohort labels in the given proportions. Equal keys get the same label, and null keys get null."""
    return df.withColumn(
        output, assign_bucket_label(hash_bucket(key, seed=seed), shares)
    )


def split(
    df: DataFrame,
    weights: Sequence[float] = tuple(policy.HOLDOUT_SHARES.values()),
    seed: int = policy.SEED,
    key: ColumnOrName | None = None,
) -> list[DataFrame]:
    """Split all rows into disjoint DataFrames, approximately in proportion to ``weights``.

    With a non-null ``key``, assignments are stable across changes in storage layout and table size. Without
    a key, this uses Spark's ``randomSplit``, which is reproducible only if the partitioning is unchanged.
    """
    if key is None:
        return df.randomSplit([float(weight) for weight in weights], seed)
    shares = {str(index): weight for index, weight in enumerate(weights)}
    labelled = assign_cohort(df, key, shares, seed, "_part")
    return [labelled.filter(col("_part") == label).drop("_part") for label in shares]


def split_counts(df: DataFrame, split_col: str = "subset") -> dict[str, int]:
    """Return the row count of each subset in a split."""
    return {
        subset: row_count
        for subset, row_count in df.groupBy(split_col).count().collect()
    }


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    key: str,
    size: int,
    seed: str,
    oversampling: float = OVERSAMPLING,
) -> DataFrame:
    """Sample the ``size`` rows with the lowest seeded key hashes in each stratum, excluding null keys.

    ``stratum_rows`` is the stratum's row count, and ``sample_weight`` is the number of rows each sampled row
    represents. Hashes are uniformly distributed, so only rows below a low threshold need sorting. If any
    stratum has too few candidates, the sample is retried with a higher threshold until all have enough.
    """
    keyed = df.filter(col(key).isNotNull())
    stratum_counts = materialize(
        keyed.groupBy(*strata).agg(count("*").alias("stratum_rows"))
    )
    sample_size = least("stratum_rows", lit(size))
    expected_count = stratum_counts.agg(F.sum(sample_size)).first()[0] or 0
    with_counts = null_safe_join(keyed, stratum_counts, strata)
    while True:
        candidates = with_counts.filter(
            hash_fraction(key, seed) * col("stratum_rows") < float(oversampling * size)
        )
        sample = materialize(
            top_per_group(
                candidates, strata, [seeded_hash(key, seed), key], size, "_place"
            ).drop("_place")
        )
        if sample.count() == expected_count:
            return sample.withColumn("sample_weight", col("stratum_rows") / sample_size)
        oversampling *= OVERSAMPLING


def preview(
    df: DataFrame, n: int = 10, order_by: Sequence[ColumnOrName] | None = None
) -> DataFrame:
    """Return any ``n`` rows, or the first ``n`` by ``order_by`` using a per-partition heap instead of a full sort."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)
