"""Exact order statistics for groups of any size, without a full sort.

One pass builds a histogram over narrow value bands. The counts identify the band containing each target
position, and only the values in those bands, a few per thousand, are sorted. If a band holds much of the
table, it is sorted across many tasks like any other large group.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, least, lit, when

from claimscope.functions.columns import any_of
from claimscope.functions.numeric import integer_divide
from claimscope.operators.bands import value_band
from claimscope.operators.joins import null_safe_join
from claimscope.operators.ordered import running_sum, with_running_aggregates
from claimscope.sources.scratch import materialize

# Maps a group's size to a 1-based position within the group.
Position = Callable[[Column], Column]

# ``value_at_rank`` splits the remaining range into this many buckets on each pass after the first.
BUCKETS_PER_PASS = 2**16


def percentile_position(percent: int) -> Position:
    """Return the nearest-rank percentile position, ceil(percent * n / 100), without interpolation."""
    return lambda size: integer_divide(size * percent + 99, 100)


def value_at_rank(
    df: DataFrame, value: str, rank_fn: Callable[[int], int], weight: str | None = None
) -> float | None:
    """Return the value at a 1-based rank in the whole table, or None if the rank is out of range.

    The input is never sorted or written. Each pass builds a histogram of the range containing the rank, until that
    range narrows to a single value. Only the histogram is collected. This usually takes two or three passes, so
    materialize the input if it is expensive to compute. ``value`` must not be null or NaN.
    """
    number = col(value).cast("double")
    aggregates = (
        F.min(number).alias("lowest"),
        F.max(number).alias("highest"),
        F.sum(weight or lit(1)).alias("rows"),
    )
    candidates = df
    bucket = value_band(number)
    target_rank = None
    while True:
        histogram = (
            candidates.groupBy(bucket).agg(*aggregates).toArrow().sort_by("lowest")
        )
        rows_before = np.append(0, np.cumsum(histogram["rows"].to_numpy()))
        target_rank = (
            rank_fn(int(rows_before[-1])) if target_rank is None else target_rank
        )
        if not 1 <= target_rank <= rows_before[-1]:
            return None
        idx = np.searchsorted(rows_before, target_rank) - 1
        lowest = histogram["lowest"][idx].as_py()
        highest = histogram["highest"][idx].as_py()
        if lowest == highest:
            return lowest
        candidates = df.filter(number.between(lowest, highest))
        target_rank = target_rank - rows_before[idx]
        bucket = floor((number - lowest) / (highest - lowest) * BUCKETS_PER_PASS)


def order_statistics(
    df: DataFrame,
    value: str,
    positions: Mapping[str, Position],
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Return one row per group with its ``group_size`` and a column for the value at each named position.

    ``value`` must not be null or NaN. A position past the end gives null. ``weight`` names the row count column
    of pre-aggregated input. The input is scanned twice, so materialize it if it is expensive to compute.
    """
    row_count = F.sum(weight or lit(1)).alias("_rows")
    banded = df.withColumn("_band", value_band(col(value)))
    keys = [*by, "_band"]
    target_bands = materialize(
        _find_bands_for_positions(
            banded.groupBy(*keys).agg(row_count), positions.values(), by
        )
    )

    counts = (
        null_safe_join(banded, target_bands, keys)
        .groupBy(*keys, "_before", "_size", value)
        .agg(row_count)
    )
    running_counts = with_running_aggregates(
        counts, [value], {"_within": running_sum(col("_rows"))}, keys
    )
    max_rank = col("_before") + col("_within")
    return running_counts.groupBy(*by).agg(
        coalesce(F.max("_size"), lit(0)).alias("group_size"),
        *(
            F.min(when(max_rank >= pos(col("_size")), col(value))).alias(name)
            for name, pos in positions.items()
        ),
    )


def _find_bands_for_positions(
    bands: DataFrame, positions: Iterable[Position], by: Sequence[str]
) -> DataFrame:
    """Return the bands containing the positions, with the preceding row count ``_before`` and group size ``_size``.

    A position past the end is clamped to the last band so that no group is dropped.
    """
    window = Window.partitionBy(*by)
    with_counts = bands.withColumns(
        {
            "_before": F.sum("_rows").over(window.orderBy("_band")) - col("_rows"),
            "_size": F.sum("_rows").over(window),
        }
    )
    offsets = (
        least(pos(col("_size")), col("_size")) - col("_before") for pos in positions
    )
    return with_counts.filter(
        any_of(offset.between(1, col("_rows")) for offset in offsets)
    ).drop("_rows")
