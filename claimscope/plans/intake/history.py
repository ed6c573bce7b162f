"""Claim version history as a type 2 slowly changing dimension (SCD2)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from claimscope.functions.id_sets import (
    bitmap_contains_sql,
    bitmap_agg_sql,
    bitmap_bucket_sql,
)
from claimscope.operators.joins import null_safe_join
from claimscope.operators.keys import latest_per_key
from claimscope.operators.ordered import (
    with_running_aggregates_prepartitioned,
    running_max,
    running_min,
    running_sum,
    with_running_aggregates,
)
from claimscope.sources.schemas import SCHEMAS
from claimscope.sources.scratch import materialize
from claimscope.sources.stored import Warehouse
from claimscope.sources.tables import load

_ATTRIBUTES = [name for name in SCHEMAS["claims"] if name != "claim_id"]


def claim_version_history(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite ``claim_history`` with every claim version and its validity interval.

    For a point-in-time snapshot, such as a past valuation or training set, select rows where ``valid_from`` is
    null or at or before that time, and ``valid_to`` is null or after it. No-op revisions create no version, and
    a deleted claim has no active version until it is restored. Revisions with the same ``changed_at`` are
    deduplicated by keeping the highest ``revision_id``.
    """
    claims = load(spark, source, "claims")
    revisions = load(spark, source, "claim_revisions")
    changes = materialize(_get_state_changes(revisions))
    revised, never_revised = _split_claims_by_change(claims, changes)
    history = _build_version_history(revised, changes).unionByName(
        never_revised.withColumn("version_no", lit(1)), True
    )
    return Warehouse.at(spark, output_dir).table("claim_history").replace(history)


def _get_state_changes(revisions: DataFrame) -> DataFrame:
    """Return each claim's first revision and any later ones that change its ``state`` (null while deleted).

    The previous state comes from a running aggregate, so a skewed claim's revisions are spread across tasks.
    """
    deduplicated = latest_per_key(
        revisions, ["claim_id", "changed_at"], ["revision_id"]
    )
    state = when(~col("is_deleted"), struct(*_ATTRIBUTES))
    events = deduplicated.select(
        "claim_id", "changed_at", "revision_id", state.alias("state")
    )
    aggregates = {"before": running_max(struct("changed_at", "state"))}
    events = with_running_aggregates(
        events,
        ["changed_at"],
        aggregates,
        ["claim_id"],
        include_current=False,
        keep_slices=True,
    )
    events = events.withColumn("is_first", isnull("before"))
    return events.filter("is_first OR state IS DISTINCT FROM before.state").drop(
        "before"
    )


def _split_claims_by_change(claims: DataFrame, changes: DataFrame) -> list[DataFrame]:
    """Split claims into those with and without changes. Within one plan, both reuse the claims scan and shuffle."""
    bucket_sql = bitmap_bucket_sql("claim_id")
    bitmaps = materialize(
        changes.groupBy(expr(f"{bucket_sql} AS run")).agg(
            expr(f"{bitmap_agg_sql('claim_id')} AS mask")
        )
    )
    # Unlike an anti join, a semi join would get a not-null filter on the ID and so need a separate shuffle.
    exists_sql = f"EXISTS (SELECT 1 FROM {{masks}} WHERE {bucket_sql} = run AND {bitmap_contains_sql('claim_id', 'mask')})"
    return [
        claims.sparkSession.sql(
            f"SELECT * FROM {{claims}} WHERE {condition}", claims=claims, masks=bitmaps
        )
        for condition in (exists_sql, f"NOT {exists_sql}")
    ]


def _count_versions(base_claims: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each revised claim's version count (``versions``) and distinct base states (``booked``).

    A claim has one base state unless it is new or has conflicting rows in the claims table. A first revision
    that matches the base state extends that version instead of adding one.
    """
    first_state = F.min(struct("changed_at", "state"))["state"]
    change_summary = changes.groupBy("claim_id").agg(
        first_state.alias("first"), count("state").alias("states")
    )
    base_claims = base_claims.select("claim_id", struct(*_ATTRIBUTES).alias("state"))
    # Each side has about one row per claim, so partial aggregation before the shuffle would only waste memory.
    grouped = (
        change_summary.unionByName(base_claims, allowMissingColumns=True)
        .repartition("claim_id")
        .groupBy("claim_id")
    )
    base_states = sort_array(collect_set("state"))
    duplicate_count = when(array_max(base_states) == F.max("first"), 1).otherwise(0)
    return grouped.agg(
        base_states.alias("booked"),
        (size(base_states) + F.max("states") - duplicate_count).alias("versions"),
    )


def _build_version_history(base_claims: DataFrame, changes: DataFrame) -> DataFrame:
    """Build history for revised claims. Each change emits the version it starts; the first also emits base versions."""
    aggregates = {
        "until": running_min(col("changed_at")),
        "later": running_sum(isnotnull("state").cast("int")),
    }
    periods = with_running_aggregates_prepartitioned(
        changes, aggregates, ["claim_id"], include_current=False, backward=True
    )
    periods = null_safe_join(
        periods.filter("is_first OR state IS NOT NULL"),
        _count_versions(base_claims, changes),
        ["claim_id"],
    )

    last_version = (col("versions") - coalesce("later", lit(0))).cast("int")
    version_numbers = sequence(
        when(col("is_first"), 1).otherwise(last_version), last_version
    )
    versions = periods.filter(last_version > 0).withColumn(
        "version_no", explode(version_numbers)
    )
    return versions.withColumn(
        "held", expr("coalesce(get(booked, version_no - 1), state)")
    ).selectExpr(
        "claim_id",
        "version_no",
        "if(version_no > size(booked), revision_id, NULL) AS revision_id",
        "if(version_no > size(booked), changed_at, NULL) AS valid_from",
        "CASE WHEN version_no < size(booked) THEN NULL WHEN held = state THEN until ELSE changed_at END AS valid_to",
        "held.*",
    )
