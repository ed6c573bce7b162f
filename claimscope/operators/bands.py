"""Exact ranking without a global sort, using range buckets (bands).

Band boundaries on the full sort key come from a bounded sample and are embedded in the query plan as literals, so band
assignment is deterministic across passes and task retries. The key ends in a unique column, which prevents skew even
when most rows share a score. Per-band row counts give the rank range of each band, so only bands that need row-level
ranks are sorted. An unrepresentative sample causes skew but never affects correctness.

The input is scanned several times, so materialize it first if it is expensive to compute.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    floor,
    from_json,
    get,
    lit,
    log1p,
    pmod,
    row_number,
    signum,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from claimscope.operators.joins import null_safe_join
from claimscope.sources.scratch import materialize

BAND = "_band"

# The cap of 2**14 bands bounds the sample size, the plan literals and the window over each group's bands.
MAX_HALVINGS = 14
ROWS_PER_BAND = 8_192
SAMPLES_PER_BAND = 8

# Log-scale value bands are 0.4% wide. The full double range spans fewer than 400,000 of them.
BANDS_PER_LOG_UNIT = 256


def value_band(value: Column) -> Column:
    """Return the log-scale band of a value. This is cheap and needs no sampling, but cannot split ties."""
    return floor(signum(value) * log1p(F.abs(value)) * BANDS_PER_LOG_UNIT)


def with_band(df: DataFrame, keys: Sequence[str], rows: int | None = None) -> DataFrame:
    """Add ``_band``, which is non-decreasing in ``keys``. Pass the row count as ``rows`` to skip the count."""
    rows = df.count() if rows is None else rows
    boundaries = _sample_band_boundaries(
        df, keys, rows, 2 ** min((rows // ROWS_PER_BAND).bit_length(), MAX_HALVINGS)
    )
    banded_df = df.withColumns({BAND: lit(0), "_key": struct(*keys)})
    step = len(boundaries)
    boundaries_type = ArrayType(banded_df.schema["_key"].dataType)
    while step > 1:
        midpoints = from_json(
            lit(f"[{','.join(boundaries[step // 2 :: step])}]"), boundaries_type
        )
        is_above = when(col("_key") > get(midpoints, BAND), 1).otherwise(0)
        banded_df = banded_df.withColumn(BAND, 2 * col(BAND) + is_above)
        step = step // 2
    # explode blocks predicate pushdown. A filter pushed through the binary search would double in size at each step.
    return banded_df.drop("_key").withColumn(BAND, explode(array(BAND)))


def count_bands(
    banded_df: DataFrame, by: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Aggregate by group and band: ``_rows``, ``_before`` (rows in earlier bands), ``group_size`` and ``agg_exprs``."""
    group_window = Window.partitionBy(*by)
    counts_df = banded_df.groupBy(*by, BAND).agg(count("*").alias("_rows"), *agg_exprs)
    offset = F.sum("_rows").over(group_window.orderBy(BAND)) - col("_rows")
    return materialize(
        counts_df.withColumns(
            {"_before": offset, "group_size": F.sum("_rows").over(group_window)}
        )
    )


def split_bands(
    banded_df: DataFrame,
    counts_df: DataFrame,
    order_by: Sequence[str],
    by: Sequence[str],
    *agg_exprs: Column,
) -> tuple[DataFrame, DataFrame]:
    """Split selected bands from ``count_bands`` evenly by ``order_by``. Return their rows and the sub-band counts."""
    renames = {BAND: "_outer", "_before": "_outer_before", "group_size": "_outer_size"}
    df = null_safe_join(
        banded_df, counts_df.select(*by, *renames), [*by, BAND]
    ).withColumnsRenamed(renames)
    df = with_band(materialize(df), [*by, *order_by])
    composite_band = {
        BAND: col("_outer").cast("decimal(25)") * 2**MAX_HALVINGS + col(BAND)
    }
    group_stats = {
        "_before": col("_outer_before") + col("_before"),
        "group_size": col("_outer_size"),
    }
    return df.withColumns(composite_band), count_bands(
        df, [*by, *renames.values()], *agg_exprs
    ).withColumns(composite_band | group_stats)


def rank_in_bands(
    banded_df: DataFrame,
    counts_df: DataFrame,
    order_by: Sequence[str],
    by: Sequence[str],
) -> DataFrame:
    """Return the rows in selected bands from ``count_bands``, with their group-wide ``rank`` and ``group_size``."""
    joined_df = null_safe_join(
        banded_df, counts_df.select(*by, BAND, "_before", "group_size"), [*by, BAND]
    )
    rank = col("_before") + row_number().over(
        Window.partitionBy(*by, BAND).orderBy(*order_by)
    )
    return joined_df.select(*banded_df.columns, rank.alias("rank"), "group_size")


def rank_by_bands(
    df: DataFrame,
    order_by: Sequence[str],
    by: Sequence[str] = (),
    rows: int | None = None,
) -> DataFrame:
    """Add ``group_size`` and ``rank``, the 1-based row number within each group in ascending ``order_by`` order."""
    banded_df = with_band(df, [*by, *order_by], rows)
    if rows is not None and rows < ROWS_PER_BAND:
        # A single band has no offset, so the band counts can be skipped.
        group_window = Window.partitionBy(*by, BAND)
        rank = row_number().over(group_window.orderBy(*order_by)).cast("long")
        return banded_df.withColumns(
            {"rank": rank, "group_size": count("*").over(group_window)}
        ).drop(BAND)
    return rank_in_bands(banded_df, count_bands(banded_df, by), order_by, by).drop(BAND)


def _sample_band_boundaries(
    df: DataFrame, keys: Sequence[str], rows: int, num_bands: int
) -> list[str]:
    """Return the lower boundary of each band as JSON. Rows are sampled by key hash and sorted in Spark."""
    if num_bands == 1:
        return []
    sample_size = SAMPLES_PER_BAND * num_bands
    sample_df = (
        df.filter(pmod(xxhash64(*keys), lit(rows)) < sample_size)
        .orderBy(*keys)
        .limit(4 * sample_size)
    )
    sample = [row[0] for row in sample_df.select(to_json(struct(*keys))).collect()]
    return (
        [sample[band * len(sample) // num_bands] for band in range(num_bands)]
        if sample
        else []
    )
