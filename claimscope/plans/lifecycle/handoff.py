"""Pipeline stages that exchange data only through named catalog tables."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from claimscope import policy
from claimscope.execution import run_concurrently
from claimscope.functions.id_sets import bitmap_agg_sql, bitmap_bucket_sql
from claimscope.functions.numeric import finite_or_null_sql
from claimscope.models.feature_table import FeatureTable
from claimscope.models.holdout import Holdout
from claimscope.operators.revisions import apply_revisions
from claimscope.plans.features.tables import write_feature_table
from claimscope.plans.training.bakeoff import LIFT_TABLE, run_bakeoff
from claimscope.sources.stored import Warehouse
from claimscope.sources.tables import load, create_small_dataframe

# Count distinct claims with bitmaps, since count(DISTINCT) would shuffle one row per claim.
_CLAIM_TOTALS_SQL = (
    "SELECT sum(table_rows), sum(bit_count(mask)), sum(cost) FROM ("
    f"SELECT count(*) AS table_rows, {bitmap_agg_sql('claim_id')} AS mask, sum({finite_or_null_sql(policy.COST_COLUMN)}) AS cost "
    f"FROM {{}} GROUP BY {bitmap_bucket_sql('claim_id')})"
)

# Maps each stage to its table and the query for its row count, claim count and total cost.
_STAGE_QUERIES = {
    "claims": ("claims", _CLAIM_TOTALS_SQL),
    "features": ("claim_features", _CLAIM_TOTALS_SQL),
    "lift": (
        LIFT_TABLE,
        "SELECT count(*), sum(claims), sum(claims * avg_actual_cost) FROM {}",
    ),
}


class _StageTotals(NamedTuple):
    stage: str
    table_rows: int
    claims_covered: int
    total_cost: float


def hand_off_named_tables(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Load the claims, feature and lift catalog tables, then reload them with claim revisions applied.

    ``claims``, ``claim_features`` and ``bakeoff_lift`` are each overwritten atomically, so readers see either
    the old or the new contents, even if the job is interrupted. Returns reconciliation totals for each stage
    after each load, queried by table name with Spark SQL.
    """
    warehouse = Warehouse.at(spark, output_dir)
    claims = load(spark, source, "claims")
    features = FeatureTable(warehouse)
    rows = []
    for load_no, snapshot in enumerate(
        [claims, apply_revisions(claims, load(spark, source, "claim_revisions"))], 1
    ):
        warehouse.table("claims").replace(snapshot)
        write_feature_table(spark.table(f"{warehouse.database}.claims"), warehouse)
        claim_totals, feature_totals = run_concurrently(
            spark,
            lambda stage: _query_stage_totals(warehouse, stage),
            ["claims", "features"],
        )
        holdout = Holdout.of_features(
            spark.table(features.vectors.name), features.encoding()
        )
        run_bakeoff(
            holdout, holdout.fit_standard_models(), feature_totals.table_rows, warehouse
        )
        rows += [
            (load_no, *totals)
            for totals in (
                claim_totals,
                feature_totals,
                _query_stage_totals(warehouse, "lift"),
            )
        ]
    return create_small_dataframe(
        spark,
        rows,
        "load_no int, stage string, table_rows bigint, claims_covered bigint, total_cost double",
    )


def _query_stage_totals(warehouse: Warehouse, stage: str) -> _StageTotals:
    """Query a stage's catalog table for its row count, claim count and total cost."""
    table, sql = _STAGE_QUERIES[stage]
    row_count, claim_count, total_cost = warehouse.spark.sql(
        sql.format(f"{warehouse.database}.{table}")
    ).first()
    return _StageTotals(stage, row_count or 0, claim_count or 0, total_cost or 0.0)
