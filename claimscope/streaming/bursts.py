"""Streaming sessionization to detect bursts: several claims from one store in quick succession.

Time is bucketed into periods as long as the maximum gap within a burst, so notices with the same store and period
always belong to the same burst. Each micro-batch merges its per-period aggregates into the bursts within that gap.
No notice is counted twice, so the cost per batch does not grow with the length of a burst.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    bool_or,
    col,
    collect_list,
    explode,
    expr,
    lit,
    when,
)

from claimscope.functions.dates import from_microseconds, to_microseconds
from claimscope.functions.numeric import integer_divide
from claimscope.operators.joins import global_aggregate
from claimscope.sources.scratch import materialize
from claimscope.sources.stored import Warehouse
from claimscope.streaming.keyed import burst_terms
from claimscope.streaming.runtime import Pace, read_stream, run_foreach_batch

_BURST_KEY = ["store_id", "first_reported_at"]
_TERM_KEY = ["store_id", "period", "until"]


def stream_store_bursts(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
    gap_minutes: int = 60,
) -> DataFrame:
    """Sessionize each store's notices with a maximum gap of ``gap_minutes`` and return sessions with multiple claims.

    Such a burst suggests a single event with several claimants, or an unresolved hazard.
    ``store_bursts`` holds all sessions, since a late notice can extend any of them or merge two into one.
    ``burst_overlaps`` tracks the claims that two sessions share, so they are counted once if the sessions merge.
    """
    warehouse = Warehouse.at(spark, output_dir)
    gap = timedelta(minutes=gap_minutes)
    bursts_table = warehouse.table("store_bursts").create(
        "store_id bigint, first_reported_at timestamp_ntz, last_reported_at timestamp_ntz, "
        "notices bigint, claims bigint, is_deleted boolean"
    )
    overlaps_table = warehouse.table("burst_overlaps").create(
        "store_id bigint, period bigint, until bigint, claims bigint, is_deleted boolean"
    )

    def to_period(timestamp_column: str) -> Column:
        return integer_divide(
            to_microseconds(timestamp_column), gap // timedelta(microseconds=1)
        )

    def update_bursts(batch_df: DataFrame, batch_id: int) -> None:
        arrived = (
            batch_df.filter("period = until")
            .groupBy("store_id", "period")
            .agg(
                from_microseconds(F.min("at")).alias("first_reported_at"),
                from_microseconds(F.max("at")).alias("last_reported_at"),
                *_sums("notices", "claims"),
            )
        )
        arrived = materialize(arrived)
        search_bounds = col("first_reported_at") - lit(gap), col(
            "last_reported_at"
        ) + lit(gap)
        candidate_sessions = _filter_overlapping_rows(
            bursts_table.read(),
            ("first_reported_at", "last_reported_at"),
            arrived,
            search_bounds,
        )
        sessions = materialize(_joined(candidate_sessions, arrived.drop("period"), gap))

        # An overlap can only become contained in a single session if a new notice falls within its range.
        pending_overlaps = _filter_overlapping_rows(
            overlaps_table.read(),
            ("period", "until"),
            arrived,
            (col("period"), col("period")),
        )
        overlaps = (
            batch_df.filter("period < until")
            .select(pending_overlaps.columns)
            .withColumn("is_new", lit(True))
        )
        overlaps = overlaps.unionByName(pending_overlaps, allowMissingColumns=True)
        overlaps = overlaps.groupBy(*_TERM_KEY).agg(
            *_sums("claims"), F.max("is_new").alias("is_new")
        )
        session_bounds = sessions.select(
            col("store_id").alias("store"), "first_reported_at", "last_reported_at"
        )
        is_within_session = (to_period("first_reported_at") <= col("period")) & (
            col("until") <= to_period("last_reported_at")
        )
        overlaps = materialize(
            overlaps.join(
                session_bounds,
                (col("store") == col("store_id")) & is_within_session,
                "left",
            )
        )

        # Upsert bursts first. After a failure between the writes, the retry finds the same sessions and resolves the same overlaps.
        is_resolved = col("store").isNotNull()
        bursts_table.upsert(
            _build_burst_changes(sessions, overlaps.filter(is_resolved)),
            _BURST_KEY,
            batch_id,
        )
        is_deleted = (is_resolved | (col("claims") == 0)).alias("is_deleted")
        overlap_changes = overlaps.filter(col("is_new") | is_resolved).select(
            *_TERM_KEY, "claims", is_deleted
        )
        overlaps_table.upsert(overlap_changes, _TERM_KEY, batch_id)

    notice_stream = read_stream(spark, source, "claim_notices", pace).select(
        "notice_id", "store_id", "claim_id", "reported_at"
    )
    notices = notice_stream.dropna().withColumns(
        {"period": to_period("reported_at"), "at": to_microseconds("reported_at")}
    )
    run_foreach_batch(
        burst_terms(notices), warehouse, "store_bursts", update_bursts, pace, "update"
    )
    return bursts_table.read().filter(col("claims") >= 2)


def _sums(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _filter_overlapping_rows(
    stored_rows: DataFrame,
    interval_columns: tuple[str, str],
    arrived: DataFrame,
    search_bounds: tuple[Column, Column],
) -> DataFrame:
    """Return the stored rows whose interval overlaps the overall ``search_bounds`` of their store's ``arrived`` rows.

    Bounds are per store, so one store's late notice does not pull in other stores' history. The global lower bound
    prunes the scan, and Spark pushes the semi join on ``store_id`` alone below the latest-row-per-key deduplication.
    """
    (start, end), (lower_bound, upper_bound) = map(col, interval_columns), search_bounds
    store_bounds = arrived.groupBy(col("store_id").alias("store"))
    store_bounds = store_bounds.agg(
        F.min(lower_bound).alias("earliest"), F.max(upper_bound).alias("latest")
    )
    overlap_condition = (
        (col("store") == col("store_id"))
        & (end >= col("earliest"))
        & (start <= col("latest"))
    )
    candidate_rows = stored_rows.filter(
        end >= global_aggregate(arrived, F.min(lower_bound))
    ).join(arrived, "store_id", "semi")
    return candidate_rows.join(store_bounds, overlap_condition, "semi")


def _joined(known: DataFrame, arrived: DataFrame, gap: timedelta) -> DataFrame:
    """Return the merged sessions that have new notices, each with the start times of the ``known`` sessions it replaces.

    A store's existing sessions and new periods are bounded by the number of calendar periods, so window partitions are small.
    """
    intervals = arrived.unionByName(
        known.withColumn("replaces", col("first_reported_at")), allowMissingColumns=True
    )
    store_window = Window.partitionBy("store_id").orderBy("first_reported_at")
    session_cutoff = F.max("last_reported_at").over(
        store_window.rowsBetween(Window.unboundedPreceding, -1)
    ) + lit(gap)
    session_start = when(
        session_cutoff.isNull() | (col("first_reported_at") > session_cutoff),
        col("first_reported_at"),
    )
    sessionized = intervals.withColumn("opens", session_start).withColumn(
        "first_reported_at", F.max("opens").over(store_window)
    )
    sessions = sessionized.groupBy(*_BURST_KEY).agg(
        F.max("last_reported_at").alias("last_reported_at"),
        *_sums("notices", "claims"),
        collect_list("replaces").alias("replaces"),
        bool_or(col("replaces").isNull()).alias("has_grown"),
    )
    return sessions.filter("has_grown").drop("has_grown")


def _build_burst_changes(
    sessions: DataFrame, resolved_overlaps: DataFrame
) -> DataFrame:
    """Return the sessions with claim counts corrected for double counting, plus a tombstone for each superseded session."""
    corrections = resolved_overlaps.groupBy(*_BURST_KEY).agg(
        F.sum("claims").alias("overlap")
    )
    corrected_sessions = sessions.join(corrections, _BURST_KEY, "left").withColumn(
        "claims", expr("claims + coalesce(overlap, 0)")
    )
    superseded_start = explode(
        array_remove("replaces", col("first_reported_at"))
    ).alias("first_reported_at")
    tombstones = sessions.select(
        "store_id", superseded_start, lit(True).alias("is_deleted")
    )
    return (
        corrected_sessions.drop("replaces", "overlap")
        .withColumn("is_deleted", lit(False))
        .unionByName(tombstones, True)
    )
