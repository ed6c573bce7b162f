"""Streaming jobs over claim revisions."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, sqrt, when

from claimscope import policy
from claimscope.functions.columns import all_of
from claimscope.functions.dates import to_microseconds, week_start
from claimscope.functions.exact import from_fixed_point, unit_exponent, units
from claimscope.functions.metrics import absolute_error, squared_error
from claimscope.functions.numeric import (
    finite_or_null,
    is_finite,
    positive_or_null,
    sum_or_zero,
)
from claimscope.operators.revisions import VERSION_COLUMNS
from claimscope.plans.scored import MODEL_SCORE_COLUMNS
from claimscope.sources.stored import Warehouse
from claimscope.streaming.keyed import (
    SIGN_COLUMN,
    buffer_events_in_window,
    latest_row_changelog,
    next_match_updates,
)
from claimscope.streaming.runtime import (
    Pace,
    update_totals_idempotently,
    deduplicate_stream,
    read_stream,
    run_foreach_batch,
)

# Maximum time after the report for a valuation to count as early feedback on the notice's reserve.
FIRST_VALUATION_WINDOW = timedelta(days=30)

# Sentinel timestamp that sorts before every revision.
_INITIAL_VERSION_TIMESTAMP = -(2**63)

_AGGREGATION_KEY = ["brand", "is_open", "magnitude"]


def stream_incurred_totals(
    spark: SparkSession, source: str, output_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Incrementally maintain ``incurred_totals``: settled cost and open reserves per brand.

    The claims snapshot is loaded into streaming state once. Each revision then retracts its claim's previous
    contribution and adds the new one; duplicates and stale revisions are ignored. The running sums in
    ``incurred_sums`` are exact, so a corrected data entry error leaves no rounding error behind.
    """
    warehouse = Warehouse.at(spark, output_dir)
    sums_table = warehouse.table("incurred_sums").create(
        "brand string, is_open boolean, magnitude int, claims bigint, units decimal(38,0), batch bigint"
    )
    totals_table = warehouse.table("incurred_totals").create(
        "brand string, claims bigint, open_claims bigint, settled_cost double, open_reserve double"
    )

    def apply_changes(batch_df: DataFrame, batch_number: int) -> None:
        signed_amount = col("amount") * col(SIGN_COLUMN)
        deltas = batch_df.select(
            "brand",
            "is_open",
            unit_exponent(signed_amount),
            SIGN_COLUMN,
            units(signed_amount),
        )

        def merge_deltas(previous_sums: DataFrame) -> DataFrame:
            grouped = previous_sums.union(deltas).groupBy(*_AGGREGATION_KEY)
            return grouped.agg(
                F.sum("claims").alias("claims"), F.sum("units").alias("units")
            ).filter("claims > 0")

        totals_table.replace(
            _aggregate_incurred_by_brand(
                update_totals_idempotently(sums_table, batch_number, merge_deltas)
            )
        )

    snapshot = read_stream(spark, source, "claims", Pace())
    revisions = read_stream(spark, source, "claim_revisions", pace)
    versions = _incurred_by_version(
        snapshot, lit(_INITIAL_VERSION_TIMESTAMP), lit(0), lit(False)
    ).union(
        _incurred_by_version(
            revisions,
            to_microseconds("changed_at"),
            col("revision_id"),
            col("is_deleted"),
        )
    )
    changelog = latest_row_changelog(versions, "claim_id", VERSION_COLUMNS)
    amounts = changelog.filter("NOT is_deleted").select(
        "brand", "is_open", "amount", SIGN_COLUMN
    )
    run_foreach_batch(
        amounts, warehouse, "incurred_totals", apply_changes, pace, "update"
    )
    return totals_table.read()


def _incurred_by_version(
    claims: DataFrame, changed_at: Column, revision_id: Column, is_deleted: Column
) -> DataFrame:
    """Return each claim version's incurred amount: the reserve while open and the cost once settled."""
    amount = coalesce(
        finite_or_null(coalesce(policy.COST_COLUMN, "initial_reserve")), lit(0.0)
    )
    return claims.select(
        "claim_id",
        changed_at.alias("changed_at"),
        revision_id.cast("bigint").alias("revision_id"),
        is_deleted.alias("is_deleted"),
        "brand",
        col(policy.COST_COLUMN).isNull().alias("is_open"),
        amount.alias("amount"),
    )


def _aggregate_incurred_by_brand(sums: DataFrame) -> DataFrame:
    is_open = col("is_open")
    amount = from_fixed_point(col("units"), col("magnitude"))
    return sums.groupBy("brand").agg(
        F.sum("claims").alias("claims"),
        F.sum(when(is_open, col("claims")).otherwise(0)).alias("open_claims"),
        sum_or_zero(when(~is_open, amount)).alias("settled_cost"),
        sum_or_zero(when(is_open, amount)).alias("open_reserve"),
    )


def _filter_valuations(revisions: DataFrame) -> DataFrame:
    """Return the revisions that set a finite claim cost, excluding deletes."""
    valuations = revisions.filter(~col("is_deleted") & is_finite(policy.COST_COLUMN))
    return valuations.select(
        "revision_id", "claim_id", "changed_at", policy.COST_COLUMN
    )


def stream_model_error_monitor(
    spark: SparkSession, source: str, output_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain ``weekly_model_errors``: both external models' errors against each week's new valuations.

    This reveals model degradation long before claims settle. Every valuation of a claim with both scores
    counts once, in the week it took effect, even if it arrives late or is revised again.
    Scores are also streamed, so each is read once and then looked up by claim in the join state.
    """
    warehouse = Warehouse.at(spark, output_dir)
    scores = read_stream(spark, source, "claim_scores", Pace()).filter(
        all_of(map(is_finite, MODEL_SCORE_COLUMNS.values()))
    )
    error_columns = {
        f"{model}_{error_type}": error_fn(policy.COST_COLUMN, score_column)
        for model, score_column in MODEL_SCORE_COLUMNS.items()
        for error_type, error_fn in (
            ("squared", squared_error),
            ("absolute", absolute_error),
        )
    }
    table = warehouse.table("weekly_model_errors")

    def aggregate_weekly_errors(
        valuations: DataFrame, previous_totals: DataFrame | None
    ) -> DataFrame:
        errors = valuations.select(
            week_start(col("changed_at").cast("date")).alias("week_start"),
            lit(1).alias("valuations"),
            *(column.alias(name) for name, column in error_columns.items()),
        )
        errors = (
            errors
            if previous_totals is None
            else errors.unionByName(previous_totals.select(errors.columns))
        )
        weekly = errors.groupBy("week_start").agg(
            *(F.sum(name).alias(name) for name in ("valuations", *error_columns))
        )
        for model in MODEL_SCORE_COLUMNS:
            weekly = weekly.withColumns(
                {
                    f"{model}_rmse": sqrt(col(f"{model}_squared") / col("valuations")),
                    f"{model}_mae": col(f"{model}_absolute") / col("valuations"),
                }
            )
        challenger_leads = col("challenger_rmse") < col("incumbent_rmse")
        return weekly.withColumn(
            "leader", when(challenger_leads, "challenger").otherwise("incumbent")
        )

    valuations = deduplicate_stream(
        _filter_valuations(read_stream(spark, source, "claim_revisions", pace)),
        "revision_id",
    )
    valuations = valuations.join(scores, "claim_id")
    table.create(
        aggregate_weekly_errors(
            spark.createDataFrame([], valuations.schema), None
        ).schema.toDDL()
        + ", batch bigint"
    )

    def update_weekly_errors(batch_df: DataFrame, batch_number: int) -> None:
        update_totals_idempotently(
            table,
            batch_number,
            lambda previous: aggregate_weekly_errors(batch_df, previous),
        )

    run_foreach_batch(
        valuations, warehouse, "model_error_monitor", update_weekly_errors, pace
    )
    return table.read().drop("batch", *error_columns)


def stream_first_valuation(
    spark: SparkSession, source: str, output_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain ``first_valuations``: each notice with its claim's first valuation in the following 30 days.

    ``development_factor``, the valued cost divided by the notice's reserve, is the earliest feedback on an adjuster's
    estimate. Either side may arrive first, so both are buffered in streaming state, and each micro-batch upserts only
    the notices that are new or have a new earliest valuation. A stream-stream join would instead produce every
    notice-revision pair for a claim, and would need a watermark to emit unmatched notices.
    """
    warehouse = Warehouse.at(spark, output_dir)
    table = warehouse.table("first_valuations").create(
        "notice_id bigint, claim_id bigint, revision_id bigint, total_claim_cost double, development_factor double"
    )

    def to_events(
        df: DataFrame, time_col: str, id_col: str, amount_col: str, is_answer: bool
    ) -> DataFrame:
        fields = {
            "at": to_microseconds(time_col),
            "is_answer": lit(is_answer),
            "id": col(id_col),
            "amount": col(amount_col),
        }
        return (
            df.filter(col(time_col).isNotNull())
            .withColumns(fields)
            .select("claim_id", *fields)
        )

    def upsert_valuations(batch_df: DataFrame, batch_number: int) -> None:
        table.upsert(_first_valuation_updates(batch_df), ["notice_id"], batch_number)

    notices, revisions = (
        read_stream(spark, source, name, pace)
        for name in ("claim_notices", "claim_revisions")
    )
    events = to_events(
        notices, "reported_at", "notice_id", "initial_reserve", is_answer=False
    ).union(
        to_events(
            _filter_valuations(revisions),
            "changed_at",
            "revision_id",
            policy.COST_COLUMN,
            is_answer=True,
        )
    )
    buffered_events = buffer_events_in_window(
        events, "claim_id", FIRST_VALUATION_WINDOW
    )
    run_foreach_batch(
        buffered_events, warehouse, "valued_notices", upsert_valuations, pace, "update"
    )
    return table.read()


def _first_valuation_updates(batch_df: DataFrame) -> DataFrame:
    """Return one row per notice that is new in the micro-batch or has a new earliest valuation."""
    return next_match_updates(batch_df, "claim_id", FIRST_VALUATION_WINDOW).select(
        col("id").alias("notice_id"),
        "claim_id",
        col("answer.id").alias("revision_id"),
        col("answer.amount").alias(policy.COST_COLUMN),
        (col("answer.amount") / positive_or_null("amount")).alias("development_factor"),
    )
