"""Merge revisions into the claims table and publish it to the catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from claimscope.operators.revisions import (
    unapplied_revisions,
    with_default_revision_columns,
)
from claimscope.sources.schemas import SCHEMAS
from claimscope.sources.stored import StoredTable, Warehouse
from claimscope.sources.tables import load, publish_table


def merge_claim_revisions(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Merge updates, inserts and deletes into the stored ``claims`` table and return the current claims.

    The table is initialized from the source claims. Later merges write only changed claims, and the previous
    version stays readable until the merge completes. Revisions may be split across batches, out of order or
    duplicated: the latest revision takes precedence and is recorded in ``last_revision_id``.
    """
    table = Warehouse.at(spark, output_dir).table("claims")
    revisions = load(spark, source, "claim_revisions")
    if not table.exists():
        table.replace(with_default_revision_columns(load(spark, source, "claims")))
    table.upsert(
        unapplied_revisions(revisions, ensure_versioned_rows(table)), ["claim_id"]
    )
    return table.read().select(
        *SCHEMAS["claims"], col("revision_id").alias("last_revision_id")
    )


def ensure_versioned_rows(table: StoredTable) -> DataFrame:
    """Return all rows, including soft-deleted ones, rewriting the table once if it lacks revision columns."""
    df = table.read(with_deleted=True)
    return (
        df
        if "revision_id" in df.columns
        else table.replace(with_default_revision_columns(df))
    )


def publish_claims_table(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    table: str = "default.published_claims",
    format: str = "parquet",
    buckets: int | None = None,
) -> DataFrame:
    """Publish claims to a catalog table for SQL users and dashboards, and return the published rows.

    The catalog entry switches only after the write completes, so an interrupted run leaves the previous data intact.
    Any installed ``format`` is supported. Set ``buckets`` to bucket the table for joins on ``claim_id``.
    """
    publish_dir = Warehouse.at(spark, output_dir).folder("published")
    return publish_table(
        load(spark, source, "claims"),
        table,
        publish_dir,
        format=format,
        buckets=buckets,
    )
