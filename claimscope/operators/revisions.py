"""Change data capture (CDC) for a feed of claim revisions with duplicate and out-of-order rows.

Each revision is a full snapshot of the claim, and the latest one wins. A stored table therefore tracks each
row's ``changed_at`` and ``revision_id``, and keeps a withdrawn claim as a tombstone with ``is_deleted`` set.
This prevents a late-arriving older revision from overwriting a newer one or restoring a deleted claim.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import IntegralType

from claimscope.functions.id_sets import (
    bitmap_contains_sql,
    bitmap_agg_sql,
    bitmap_bucket_sql,
)
from claimscope.operators.keys import latest_per_key, filter_newer_than_stored
from claimscope.sources.scratch import materialize

VERSION_COLUMNS = ("changed_at", "revision_id")


def with_default_revision_columns(df: DataFrame) -> DataFrame:
    """Add null version columns and a false ``is_deleted`` flag to rows that have never been revised."""
    fields = zip(VERSION_COLUMNS, ("timestamp_ntz", "bigint"))
    return df.withColumns(
        {name: lit(None).cast(dtype) for name, dtype in fields}
        | {"is_deleted": lit(False)}
    )


def latest_revisions(revisions: DataFrame) -> DataFrame:
    return latest_per_key(revisions, ["claim_id"], VERSION_COLUMNS)


def apply_revisions(claims: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return the current claims after applying each claim's latest revision as an upsert or delete."""
    upserts = drop_tombstones(latest_revisions(revisions)).select(claims.columns)
    return _filter_unrevised_claims(claims, revisions).unionByName(upserts)


def _filter_unrevised_claims(claims: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return the claims with no revision. Adjacent integer IDs stay co-located even if the join shuffles."""
    if not all(
        isinstance(df.schema["claim_id"].dataType, IntegralType)
        for df in (claims, revisions)
    ):
        return claims.join(revisions.select("claim_id").distinct(), "claim_id", "anti")
    bucket = bitmap_bucket_sql("claim_id")
    bitmaps = materialize(
        revisions.groupBy(expr(f"{bucket} AS _run")).agg(
            expr(f"{bitmap_agg_sql('claim_id')} AS _mask")
        )
    )
    unrevised = claims.join(
        bitmaps,
        expr(f"{bucket} = _run AND {bitmap_contains_sql('claim_id', '_mask')}"),
        "anti",
    )
    return unrevised.select("claim_id", *claims.drop("claim_id").columns)


def unapplied_revisions(revisions: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each claim's latest revision, unless ``stored`` already has the same or a newer version."""
    return filter_newer_than_stored(revisions, stored, "claim_id", VERSION_COLUMNS)


def drop_tombstones(stored: DataFrame) -> DataFrame:
    """Filter out soft-deleted rows, which mark withdrawn claims."""
    return stored.filter(~col("is_deleted").eqNullSafe(True))
