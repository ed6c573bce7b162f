"""Build and refresh the feature table, which stores one feature vector per claim."""

import operator
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from claimscope.execution import run_concurrently
from claimscope.models.feature_table import FeatureTable, to_dense_features
from claimscope.operators.features import (
    with_calendar_flags,
    fit_features,
    select_modeling_columns,
)
from claimscope.operators.revisions import (
    VERSION_COLUMNS,
    unapplied_revisions,
    with_default_revision_columns,
)
from claimscope.plans.intake.book import ensure_versioned_rows
from claimscope.sources.stored import DELETED_COLUMN, Warehouse
from claimscope.sources.tables import load


def build_feature_table(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Encode claims and write the feature table with key, cost, litigation flag and ``features`` columns.

    Each vector contains one-hot encoded brand, region and claim type, then store age and the weekend and winter flags.
    Overwrites ``claim_vectors`` (sparse vectors for MLlib), ``claim_vocabulary`` (slot names) and
    ``rejected_claims`` (claims with a null store age). Returns the stored rows with vectors as dense arrays,
    matching the ``claim_features`` view.
    """
    return to_dense_features(
        write_feature_table(
            load(spark, source, "claims"), Warehouse.at(spark, output_dir)
        )
    )


def write_feature_table(
    claims: DataFrame, warehouse: Warehouse, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Write the feature table for the given claims and return the stored vectors. See ``build_feature_table``."""
    has_age = col("store_age_years").isNotNull()
    valid_claims = with_calendar_flags(claims.filter(has_age))
    rejected = (
        claims.filter(~has_age)
        .drop(*extra_cols)
        .withColumn("reason", lit("no_store_age"))
    )
    jobs = [
        lambda: fit_features(valid_claims),
        lambda: warehouse.table("rejected_claims").replace(rejected),
    ]
    encoding, _ = run_concurrently(warehouse.spark, operator.call, jobs)
    return FeatureTable(warehouse).replace(
        select_modeling_columns(encoding.vectors(valid_claims), keep=extra_cols),
        encoding,
    )


def refresh_feature_table(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert claim revisions into the feature table, preserving the vector layout.

    Trained models rely on the layout, so the stored encoding is reused and unseen categories encode as zeros.
    Only revised claims are written. Claims that are withdrawn or whose store age becomes null are soft-deleted.
    If the feature table does not exist, it is first built from the unrevised claims.
    """
    warehouse = Warehouse.at(spark, output_dir)
    table = FeatureTable(warehouse)
    metadata_cols = [*VERSION_COLUMNS, DELETED_COLUMN]
    revisions = load(spark, source, "claim_revisions")
    if not table.vectors.exists():
        write_feature_table(
            with_default_revision_columns(load(spark, source, "claims")),
            warehouse,
            metadata_cols,
        )

    changed = unapplied_revisions(revisions, ensure_versioned_rows(table.vectors))
    encoded = table.encoding().vectors(with_calendar_flags(changed))
    encoded = encoded.withColumn(
        DELETED_COLUMN, col(DELETED_COLUMN) | col("store_age_years").isNull()
    )
    table.vectors.upsert(
        select_modeling_columns(encoded, keep=metadata_cols), ["claim_id"]
    )

    current = table.vectors.read().withColumn(
        "is_revised", col("revision_id").isNotNull()
    )
    return to_dense_features(select_modeling_columns(current, keep=["is_revised"]))
