"""Exact ranks, running aggregates and as-of joins that never sort a group in a single task.

A window function sends all rows of a group to one task, and an unpartitioned window sends the whole table.
These operators range-partition on both the group *and* the sort columns instead, which gives evenly sized
partitions however skewed the groups are. Each partition is processed independently. It only needs its group's
partial aggregates from the preceding partitions, and a group has at most one of those per shuffle partition.

If many rows can tie, end ``order_by`` with a unique key: rows with identical sort keys share a partition.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    desc_nulls_first,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from claimscope.functions.columns import ColumnOrName
from claimscope.operators.joins import null_safe_join
from claimscope.sources.scratch import materialize

_PARTITION_ID = "_slice"
_ROW_INDEX = "_row"
_GLOBAL_GROUP = "_whole"


class RunningAggregate(NamedTuple):
    """A running aggregate of ``value``, with functions to aggregate rows and to merge two partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    return RunningAggregate(
        value, F.sum, lambda left, right: coalesce(left + right, left, right)
    )


def running_min(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.min, least)


def running_max(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.max, greatest)


def _range_partition(
    df: DataFrame, order_by: Sequence[ColumnOrName], by: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Return the sorted rows with a partition ID and a consecutive index within it, plus the group columns.

    Range boundaries are sampled and differ between runs, so the result is materialized. All later passes
    then see the same partitions, even after an executor is lost.
    """
    sort_keys = [*by, *order_by]
    helper_cols = {
        _PARTITION_ID: spark_partition_id(),
        _ROW_INDEX: monotonically_increasing_id(),
    }
    if not by:
        helper_cols[_GLOBAL_GROUP] = lit(True)
    rows = (
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(helper_cols)
    )
    return materialize(rows), list(by) or [_GLOBAL_GROUP]


def _preceding_partitions_window(
    keys: Sequence[str], direction: Callable[[str], Column] = asc
) -> Window:
    return (
        Window.partitionBy(*keys)
        .orderBy(direction(_PARTITION_ID))
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_rank(
    df: DataFrame, order_by: Sequence[ColumnOrName], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``rank``, the 1-based row number within each group, and ``group_size``."""
    rows, keys = _range_partition(df, order_by, by)
    stats = rows.groupBy(*keys, _PARTITION_ID).agg(
        count("*").alias("_rows"), F.min(_ROW_INDEX).alias("_first")
    )
    rows_before = coalesce(
        F.sum("_rows").over(_preceding_partitions_window(keys)), lit(0)
    )
    offsets = stats.select(
        *keys,
        _PARTITION_ID,
        (rows_before + 1 - col("_first")).alias("_shift"),
        F.sum("_rows").over(Window.partitionBy(*keys)).alias("group_size"),
    )
    # Ungrouped offsets have one row per partition. Grouped ones are unbounded, so materialize to give Spark their size.
    ranked = null_safe_join(
        rows, materialize(offsets) if by else broadcast(offsets), [*keys, _PARTITION_ID]
    )
    return ranked.select(
        *df.columns, (col(_ROW_INDEX) + col("_shift")).alias("rank"), "group_size"
    )


def with_running_aggregates(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    aggregates: Mapping[str, RunningAggregate],
    by: Sequence[str] = (),
    include_current: bool = True,
    keep_slices: bool = False,
) -> DataFrame:
    """Add a column for each named aggregate, computed over the group's rows up to the current one. Nulls are ignored.

    ``keep_slices`` retains the partition ID and row index that ``with_running_aggregates_prepartitioned`` needs.
    """
    rows, keys = _range_partition(df, order_by, by)
    rows = with_running_aggregates_prepartitioned(
        rows, aggregates, keys, include_current
    )
    return rows if keep_slices else rows.drop(_PARTITION_ID, _ROW_INDEX, _GLOBAL_GROUP)


def with_running_aggregates_prepartitioned(
    rows: DataFrame,
    aggregates: Mapping[str, RunningAggregate],
    keys: Sequence[str],
    include_current: bool = True,
    backward: bool = False,
) -> DataFrame:
    """Like ``with_running_aggregates``, but for materialized rows that still have their partition ID and row index.

    The rows may have been filtered since partitioning. With ``backward``, the aggregates run from the group's
    last row instead of its first.
    """
    direction = desc if backward else asc
    partials = rows.groupBy(*keys, _PARTITION_ID).agg(
        *(
            spec.aggregate(spec.value).alias(f"_own_{name}")
            for name, spec in aggregates.items()
        )
    )
    preceding = _preceding_partitions_window(keys, direction)
    prefix_aggs = partials.withColumns(
        {
            f"_carried_{name}": spec.aggregate(col(f"_own_{name}")).over(preceding)
            for name, spec in aggregates.items()
        }
    )
    # Only a group that crosses a partition boundary has a prefix aggregate, so at most one row per partition remains.
    prefix_aggs = prefix_aggs.withColumn(
        "_previous", F.max(_PARTITION_ID).over(preceding)
    ).filter("_previous IS NOT NULL")
    prefix_aggs = broadcast(
        prefix_aggs.select(
            *keys, _PARTITION_ID, *(f"_carried_{name}" for name in aggregates)
        )
    )

    # Repartition by ID, because hashing would send several range partitions to one task and leave others idle.
    repartitioned = rows.repartitionById(max(len(rows.inputFiles()), 1), _PARTITION_ID)
    frame_end = Window.currentRow if include_current else -1
    ordered_window = Window.partitionBy(_PARTITION_ID, *keys).orderBy(
        direction(_ROW_INDEX)
    )
    running_window = ordered_window.rowsBetween(Window.unboundedPreceding, frame_end)
    local_aggs = repartitioned.withColumns(
        {
            f"_own_{name}": spec.aggregate(spec.value).over(running_window)
            for name, spec in aggregates.items()
        }
    )
    return null_safe_join(
        local_aggs, prefix_aggs, [*keys, _PARTITION_ID], "left"
    ).select(
        *rows.columns,
        *(
            spec.merge(col(f"_carried_{name}"), col(f"_own_{name}")).alias(name)
            for name, spec in aggregates.items()
        ),
    )


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    left_on: str,
    right_on: str,
    by: Sequence[str] = (),
    forward: bool = False,
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Join each left row to the last right row at or before it in its group, with nulls if there is no match.

    With ``forward``, match the first right row at or after it instead. Right rows that tie on ``right_on`` are
    ordered by their remaining columns. ``tie_break`` names columns of ``left`` that distribute tied rows across
    tasks. To avoid a range join, both sides are unioned and sorted, and the nearest right row is propagated.
    """
    right_cols = [
        right_on,
        *(name for name in right.columns if name != right_on and name not in by),
    ]
    nearest = (running_min if forward else running_max)(col("_mark"))
    deduped_right = right.groupBy(*by, col(right_on).alias("_at")).agg(
        nearest.aggregate(struct(*right_cols)).alias("_mark")
    )
    combined = left.withColumns(
        {"_at": col(left_on), "_is_row": lit(True)}
    ).unionByName(
        deduped_right.filter("_at IS NOT NULL").withColumn("_is_row", lit(False)),
        allowMissingColumns=True,
    )
    sort_order = desc_nulls_first("_at") if forward else asc_nulls_first("_at")
    filled = with_running_aggregates(
        combined, [sort_order, "_is_row", *tie_break], {"_found": nearest}, by
    )
    return filled.filter("_is_row").select(*left.columns, "_found.*")


def ntile(num_buckets: int, rank: str = "rank") -> Column:
    """Return the 1-based bucket of a rank among ``group_size`` rows. As in SQL, the first buckets get the remainder."""
    base_size = f"(group_size div {num_buckets})"
    remainder = f"(group_size % {num_buckets})"
    large_bucket_index = f"({rank} - 1) div ({base_size} + 1)"
    small_bucket_index = f"({rank} - 1 - {remainder}) div greatest({base_size}, 1)"
    return expr(
        f"int(if({large_bucket_index} < {remainder}, {large_bucket_index}, {small_bucket_index}) + 1)"
    )
