"""Streaming jobs over first notices of loss."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, isnull, length, lit, when

from claimscope.functions.columns import first_match
from claimscope.functions.numeric import finite_or_null, is_finite, sum_or_zero
from claimscope.models.registry import ModelRegistry
from claimscope.operators.keys import latest_per_key
from claimscope.operators.lift import flag_high_exposure
from claimscope.operators.rating import rate_claims
from claimscope.plans.lifecycle.registration import get_or_train_triage_model
from claimscope.sources.schemas import SCHEMAS, to_ddl
from claimscope.sources.stored import Warehouse
from claimscope.sources.tables import load
from claimscope.streaming.runtime import (
    Pace,
    deduplicate_stream,
    read_stream,
    run,
    run_foreach_batch,
)

# A notice is late if it is received more than this long after the store reported it.
LATENESS_THRESHOLD = timedelta(hours=24)


def stream_land_notices(
    spark: SparkSession, source: str, output_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Ingest each notice exactly once and return the status of every stored notice.

    Full records are appended to ``accepted_notices``, partitioned by received date. Notices that cannot be
    scored because the report time or store age is missing go to ``quarantined_notices`` with a ``reason``.
    """
    warehouse = Warehouse.at(spark, output_dir)
    schema_ddl = to_ddl(SCHEMAS["claim_notices"])
    accepted = warehouse.table("accepted_notices").create(
        f"{schema_ddl}, received_on date"
    )
    quarantined = warehouse.table("quarantined_notices").create(
        f"{schema_ddl}, received_on date, reason string"
    )
    reason = first_match(
        [
            (isnull("reported_at"), "no_report_time"),
            (isnull("store_age_years"), "no_store_age"),
        ]
    )

    def write_batch(batch_df: DataFrame, batch_number: int) -> None:
        # Rebalancing writes one file for a low-volume day and splits a high-volume day across tasks.
        valid_df = batch_df.filter(reason.isNull()).hint("rebalance", "received_on")
        accepted.append(valid_df, batch_number, partition_by=["received_on"])
        quarantined.append(
            batch_df.withColumn("reason", reason).filter(col("reason").isNotNull()),
            batch_number,
        )

    raw_notices = read_stream(spark, source, "claim_notices", pace)
    notices = deduplicate_stream(raw_notices, "notice_id").withColumn(
        "received_on", col("received_at").cast("date")
    )
    run_foreach_batch(notices, warehouse, "land_notices", write_batch, pace)
    return (
        accepted.read()
        .unionByName(quarantined.read(), allowMissingColumns=True)
        .select(
            "notice_id",
            "claim_id",
            coalesce("reason", lit("accepted")).alias("status"),
            "received_on",
            length("narrative").alias("narrative_chars"),
        )
    )


def stream_triage_notices(
    spark: SparkSession, source: str, output_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Score incoming notices and flag those that reach the top risk decile of the test claims.

    Handling these claims early keeps their cost down. The model and its cutoff are registered on the first run
    and loaded from the registry. A notice without a store age gets neither a prediction nor a flag. Scored
    notices are appended to the Parquet directory ``triaged_notices``.
    """
    warehouse = Warehouse.at(spark, output_dir)
    model = get_or_train_triage_model(spark, source, ModelRegistry(warehouse))
    notices = read_stream(spark, source, "claim_notices", pace).select(
        "notice_id", "claim_id", *model.signature.inputs
    )
    flagged = flag_high_exposure(
        model.score(deduplicate_stream(notices, "notice_id")), model.settings["cutoff"]
    )
    flagged = flagged.drop(*model.signature.inputs)

    output_path = warehouse.folder("triaged_notices")
    run(
        flagged.writeStream.format("parquet").option("path", output_path),
        warehouse,
        "triage_notices",
        pace,
    )
    return spark.read.schema(flagged.schema).parquet(output_path)


def stream_under_reserved_claims(
    spark: SparkSession, source: str, output_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain ``under_reserved_claims``: new claims whose latest reserve is below their rated cost.

    Streaming state holds the latest notice per claim, and each micro-batch rates and upserts only the claims it
    contains. An amended reserve can add a claim to the table or remove it.
    """
    warehouse = Warehouse.at(spark, output_dir)
    rating_terms = load(spark, source, "rating_terms")
    columns = ["claim_id", "notice_id", "initial_reserve", "rated_cost"]
    table = warehouse.table("under_reserved_claims").create(
        "claim_id bigint, notice_id bigint, initial_reserve double, rated_cost double, is_deleted boolean"
    )

    def upsert_claims(batch_df: DataFrame, batch_number: int) -> None:
        is_under_reserved = is_finite("initial_reserve") & (
            col("initial_reserve") < col("rated_cost")
        )
        rated = rate_claims(batch_df, rating_terms).select(
            *columns, (~is_under_reserved.eqNullSafe(True)).alias("is_deleted")
        )
        table.upsert(rated, ["claim_id"], batch_number)

    notices = read_stream(spark, source, "claim_notices", pace).drop(
        "store_id", "reported_at", "narrative"
    )
    latest = latest_per_key(notices, ["claim_id"], ["received_at", "notice_id"])
    run_foreach_batch(
        latest,
        warehouse,
        "under_reserved_claims",
        upsert_claims,
        pace,
        output_mode="update",
    )
    return table.read()


def stream_daily_notice_totals(
    spark: SparkSession, source: str, output_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain ``daily_notice_totals``: notice counts and reserves by report date and region.

    Notices that took more than a day to arrive are counted separately under their report date, so the on-time
    figures stay comparable from day to day. Notices without a report time are excluded.
    """
    warehouse = Warehouse.at(spark, output_dir)
    key_columns = ["report_date", "region"]
    table = warehouse.table("daily_notice_totals").create(
        "report_date date, region string, on_time_notices bigint, late_notices bigint, on_time_reserve double"
    )
    reported_notices = read_stream(spark, source, "claim_notices", pace).filter(
        col("reported_at").isNotNull()
    )
    notices = reported_notices.select(
        "notice_id",
        "region",
        col("reported_at").cast("date").alias("report_date"),
        (col("received_at") > col("reported_at") + lit(LATENESS_THRESHOLD)).alias(
            "is_late"
        ),
        finite_or_null("initial_reserve").alias("reserve"),
    )
    is_late = col("is_late")
    totals = (
        deduplicate_stream(notices, "notice_id")
        .groupBy(*key_columns)
        .agg(
            count_if(~is_late).alias("on_time_notices"),
            count_if(is_late).alias("late_notices"),
            sum_or_zero(when(~is_late, col("reserve"))).alias("on_time_reserve"),
        )
    )

    def upsert_totals(batch_df: DataFrame, batch_number: int) -> None:
        table.upsert(batch_df, key_columns, batch_number)

    run_foreach_batch(
        totals,
        warehouse,
        "daily_notice_totals",
        upsert_totals,
        pace,
        output_mode="update",
    )
    return table.read()
