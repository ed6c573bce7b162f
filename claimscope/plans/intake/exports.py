"""Ingestion of claim export files from branch offices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from claimscope.operators.keys import latest_per_key
from claimscope.sources.exports import FIELD_PATTERNS, parse_export_lines
from claimscope.sources.stored import Warehouse
from claimscope.sources.tables import load


def ingest_claim_exports(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Parse exported text lines into typed claims and return the ingestion status of every line.

    Only new lines are parsed and appended to ``export_lines``, so reloading a file is idempotent. Two tables
    are derived from it: ``exported_claims``, with the latest valid line per claim, and ``quarantined_lines``,
    with the file name, text and rejection reason of each invalid line. A valid line's ``status`` is 'loaded',
    or 'superseded' if a later valid line exists for the same claim.
    """
    warehouse = Warehouse.at(spark, output_dir)
    lines_table = warehouse.table("export_lines")
    lines = load(spark, source, "claim_exports")
    if lines_table.exists():
        lines = lines.join(lines_table.read().select("line_id"), "line_id", "anti")
    is_valid = col("fault").isNull()
    lines_table.append(
        parse_export_lines(lines).withColumn(
            "line_text", when(~is_valid, col("line_text"))
        )
    )

    parsed = lines_table.read()
    quarantined = parsed.filter(~is_valid).select(
        "line_id", "file_name", "line_text", col("fault").alias("reason")
    )
    warehouse.table("quarantined_lines").replace(quarantined)
    latest_claims = latest_per_key(
        parsed.filter(is_valid).select(*FIELD_PATTERNS, "line_id", "file_name"),
        ["claim_id"],
        ["line_id"],
    )
    loaded = warehouse.table("exported_claims").replace(latest_claims)

    with_outcome = parsed.join(
        loaded.select("line_id", lit("loaded").alias("outcome")), "line_id", "left"
    )
    return with_outcome.select(
        "line_id",
        coalesce("fault", "outcome", lit("superseded")).alias("status"),
        *FIELD_PATTERNS
    )
