"""Stateful operators that turn incoming rows into incremental changes, so a micro-batch never rescans history.

State is a regular streaming aggregation with one entry per key, so these streams run in ``update`` output mode.
Each micro-batch reads and writes state only for the keys it contains.
"""

from collections.abc import Sequence
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_max,
    col,
    collect_list,
    concat,
    create_map,
    current_timestamp,
    desc,
    explode,
    inline,
    last,
    lit,
    pmod,
    size,
    sort_array,
    stack,
    struct,
    transform,
    when,
    zip_with,
)

from claimscope.functions.numeric import integer_divide

SIGN_COLUMN = "sign"

# Number of consecutive keys deduplicated per UDF call, which avoids one Python call per key.
_KEYS_PER_CALL = 65_536


def collect_previous_and_new_rows(
    df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Collect arrays of previous rows (``earlier``) and new rows (``arrived``) for each key in the micro-batch.

    Rows are tagged with the batch timestamp, which Spark logs before the batch runs and reuses on replay.
    """
    values = struct(*(name for name in df.columns if name not in key_columns)).alias(
        "values"
    )
    tagged = df.select(
        *key_columns,
        struct(values, current_timestamp().alias("batch_time")).alias("entry"),
    )
    state = (
        tagged.groupBy(*key_columns)
        .agg(collect_list("entry").alias("_entries"))
        .withColumn("_now", current_timestamp())
    )
    return state.select(
        *key_columns,
        F.filter("_entries", lambda entry: entry["batch_time"] != col("_now"))[
            "values"
        ].alias("earlier"),
        F.filter("_entries", lambda entry: entry["batch_time"] == col("_now"))[
            "values"
        ].alias("arrived"),
    )


def latest_row_changelog(
    versions: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Emit each key's new latest row with ``sign`` 1 and retract the row it supersedes with ``sign`` -1.

    ``key`` must be an integer column, and neither it nor the ``order_by`` columns may be null. Duplicate and stale
    rows emit nothing. State holds one row per key for each batch containing that key, regardless of the version count.
    """
    reordered = versions.select(key, *order_by, *versions.drop(key, *order_by).columns)
    history = collect_previous_and_new_rows(
        _deduplicate_within_batch(reordered, key, order_by), [key]
    )
    latest = history.select(
        key, array_max("earlier").alias("old"), array_max("arrived").alias("new")
    )
    old, new = col("old"), col("new")
    old_version, new_version = (
        struct(*(row[name].alias(name) for name in order_by)) for row in (old, new)
    )
    is_newer = old.isNull() | (new_version > old_version)
    signed_rows = stack(
        lit(2), when(is_newer, new), lit(1), when(is_newer, old), lit(-1)
    ).alias("_row", SIGN_COLUMN)
    return (
        latest.select(key, signed_rows)
        .filter("_row IS NOT NULL")
        .select(key, "_row.*", SIGN_COLUMN)
    )


def _deduplicate_within_batch(
    versions: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Keep the latest row per key within a micro-batch. Built-in aggregations cannot, as they span all batches.

    Rows are also deduplicated before the shuffle, so a hot key does not overload a single task.
    """

    def keep_latest(table):
        table = table.sort_by([(name, "descending") for name in order_by])
        return table.take(
            pa.array(np.unique(table[key].to_numpy(), return_index=True)[1])
        )

    locally_deduped = versions.mapInArrow(
        lambda batches: map(keep_latest, batches), versions.schema
    )
    blocks = locally_deduped.withColumn(
        "_block", integer_divide(col(key), _KEYS_PER_CALL)
    )
    return (
        blocks.groupBy("_block").applyInArrow(keep_latest, blocks.schema).drop("_block")
    )


def burst_terms(notices: DataFrame) -> DataFrame:
    """Convert notices to additive terms that sum to a store's notice and distinct claim counts over any window.

    A term counts in a window that contains both its ``period`` and its ``until``. Each notice emits a term with its
    timestamp ``at``, and a claim's first appearance in a period emits one with ``claims`` = 1. Each pair of successive
    periods for a claim emits -1, so the claim counts once in a window that contains both. A late notice between two
    such periods retracts their term. Duplicates emit nothing, and the state per store and claim holds only its
    distinct periods, regardless of the number of notices.
    """

    def build_spans(periods: Column) -> Column:
        periods = sort_array(periods)
        starts, ends = (
            concat(periods, F.slice(periods, start_index, size(periods)))
            for start_index in (1, 2)
        )
        spans = zip_with(
            starts,
            ends,
            lambda start, end: struct(start.alias("period"), end.alias("until")),
        )
        return F.filter(spans, lambda span: span["until"].isNotNull())

    def diff_spans(left: str, right: str, sign: int) -> Column:
        return transform(
            array_except(left, right),
            lambda span: span.withField(SIGN_COLUMN, lit(sign)),
        )

    claim_periods = notices.select("store_id", "claim_id", "period").dropDuplicates()
    history = collect_previous_and_new_rows(claim_periods, ["store_id", "claim_id"])
    before = col("earlier.period")
    after = concat("earlier.period", "arrived.period")
    claim_spans = history.select(
        "store_id",
        build_spans(before).alias("before"),
        build_spans(after).alias("after"),
    )
    changes = claim_spans.select(
        "store_id",
        inline(
            concat(diff_spans("after", "before", 1), diff_spans("before", "after", -1))
        ),
    )
    claim_terms = changes.selectExpr(
        "store_id",
        "period",
        "until",
        f"if(period = until, 1L, -1L) * {SIGN_COLUMN} AS claims",
    )
    notice_terms = notices.dropDuplicates(["notice_id"]).selectExpr(
        "store_id", "period", "period AS until", "at"
    )
    all_terms = notice_terms.withColumn("notices", lit(1)).unionByName(
        claim_terms, allowMissingColumns=True
    )
    return all_terms.fillna(0, ["notices", "claims"])


def buffer_events_in_window(
    events: DataFrame, key: str, tolerance: timedelta
) -> DataFrame:
    """Return a micro-batch's events, flagged ``is_new``, along with the buffered events they could match.

    Besides the join key, ``events`` has ``at`` (microseconds), ``is_answer``, ``id`` and ``amount``. ``is_answer``
    marks the right side of a forward as-of join. Duplicates emit nothing. Each key's state is bucketed into periods
    of length ``tolerance``, and a right-side event is stored in its own ``period`` and the previous one. A row
    therefore touches at most two periods, no matter how late it arrives or how much history its key has.
    """
    period_micros = tolerance // timedelta(microseconds=1)
    period_start = col("at") - pmod("at", lit(period_micros))
    periods = when(
        col("is_answer"), array(period_start, period_start - period_micros)
    ).otherwise(array(period_start))
    bucketed = events.dropDuplicates(["is_answer", "id"]).withColumn(
        "period", explode(periods)
    )
    history = collect_previous_and_new_rows(bucketed, [key, "period"])
    flagged_events = explode(
        create_map(lit(False), "earlier", lit(True), "arrived")
    ).alias("is_new", "events")
    return history.select(key, "period", flagged_events).select(
        key, "period", "is_new", inline("events")
    )


def next_match_updates(
    batch_df: DataFrame, key: str, tolerance: timedelta
) -> DataFrame:
    """Return the left-side events in a ``buffer_events_in_window`` batch that are new or have a new earliest match.

    ``answer`` holds the ``at``, ``id`` and ``amount`` of the key's first right-side event at most ``tolerance`` after
    the left-side event, or null if there is none. Timestamp ties are broken by lowest id.
    """
    descending_window = Window.partitionBy(key, "period").orderBy(
        *map(desc, ("at", "is_answer", "id"))
    )
    candidate = when(col("is_answer"), struct("at", "id", "amount", "is_new"))
    next_match = last(candidate, ignorenulls=True).over(
        descending_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    is_within_tolerance = col("answer.at") - col("at") <= tolerance // timedelta(
        microseconds=1
    )
    left_events = batch_df.withColumn("answer", next_match).filter("NOT is_answer")
    left_events = left_events.withColumn(
        "answer", when(is_within_tolerance, col("answer"))
    )
    return left_events.filter("is_new OR answer.is_new").select(
        key, "id", "amount", "answer"
    )
