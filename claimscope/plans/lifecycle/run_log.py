"""Reports on training run history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, struct, when

from claimscope.functions.numeric import is_finite
from claimscope.operators.keys import top_per_group
from claimscope.operators.ordered import (
    running_min,
    running_sum,
    with_running_aggregates,
)
from claimscope.sources.tables import load


def _load_registered_runs(spark: SparkSession, source: str) -> DataFrame:
    runs = load(spark, source, "model_runs").filter(
        (col("status") == "FINISHED") & col("model_name").isNotNull()
    )
    return runs.select("run_id", "model_name", "started_at", "params.*", "metrics.*")


def run_leaderboard(spark: SparkSession, source: str, places: int = 3) -> DataFrame:
    """Return the finished runs with the lowest RMSE for each registered model, with their hyperparameters.

    Ties are broken by earliest start time. ``eligible_runs`` is the number of runs ranked for the model.
    """
    runs = _load_registered_runs(spark, source).filter(is_finite("rmse"))
    top_runs = top_per_group(
        runs, ["model_name"], ["rmse", "started_at", "run_id"], places
    )
    run_counts = runs.groupBy("model_name").agg(count("*").alias("eligible_runs"))
    return top_runs.join(run_counts, "model_name").select(
        "model_name",
        "place",
        "run_id",
        "model_type",
        "max_iter",
        "max_depth",
        "rmse",
        "mae",
        "eligible_runs",
    )


def registry_history(spark: SparkSession, source: str) -> DataFrame:
    """Reconstruct each model's version history from its finished runs, with the champion as of each version.

    Versions are ordered by start time, regardless of logging order. A version is promoted only if its RMSE is
    strictly lower than all earlier ones. Use this to audit which model was in production when a reserve was set.
    """
    runs = _load_registered_runs(spark, source).select(
        "run_id", "model_name", "started_at", "rmse"
    )
    ranking_key = when(is_finite("rmse"), struct("rmse", "started_at", "run_id"))
    running_aggs = {
        "model_version": running_sum(lit(1)),
        "champion": running_min(ranking_key),
    }
    return with_running_aggregates(
        runs, ["started_at", "run_id"], running_aggs, by=["model_name"]
    ).select(
        "run_id",
        "model_name",
        col("model_version").cast("int"),
        col("champion.run_id").eqNullSafe(col("run_id")).alias("is_promoted"),
        col("champion.run_id").alias("champion_run_id"),
        col("champion.rmse").alias("champion_rmse"),
    )
