"""Exact isotonic regression over any number of distinct scores.

The fit is a step function computed with the pool adjacent violators algorithm (PAVA). The result doesn't
depend on the pooling order, so score ranges are pooled independently and in parallel. Unlike MLlib's
implementation, there is no final pass that collects all remaining steps in one task.
"""

from itertools import cycle

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, min_by, nanvl, when

from claimscope.execution import register_module_by_value
from claimscope.functions.numeric import is_finite, integer_divide
from claimscope.operators.joins import global_aggregate
from claimscope.operators.ordered import as_of_join, with_rank
from claimscope.sources.scratch import materialize

register_module_by_value(__name__)

STEPS_PER_TASK = 1_000_000

_STEP_COLUMNS = ["lowest_score", "highest_score", "claims", "total_cost"]
_STEP_SCHEMA = (
    "lowest_score double, highest_score double, claims bigint, total_cost double"
)


def _pool_adjacent_violators(steps: pd.DataFrame) -> pd.DataFrame:
    """Merge adjacent steps in a contiguous score range until their means are strictly increasing."""
    pooled = []
    for lowest, highest, claims, total in (
        steps[_STEP_COLUMNS].sort_values("lowest_score").itertuples(False)
    ):
        while pooled and pooled[-1][3] / pooled[-1][2] >= total / claims:
            lowest, _, prev_claims, prev_total = pooled.pop()
            claims += prev_claims
            total += prev_total
        pooled.append((lowest, highest, claims, total))
    return pd.DataFrame(pooled, columns=_STEP_COLUMNS)


def fit_isotonic(
    totals: DataFrame, score: str = "score", steps_per_task: int = STEPS_PER_TASK
) -> DataFrame:
    """Fit an increasing step function to cost, given one row of ``claims`` and ``total_cost`` per distinct score.

    Each step maps the scores from ``lowest_score`` to ``highest_score`` to one ``calibrated_cost``. No task
    holds more than ``steps_per_task`` steps, which must be at least 2.
    """
    points = totals.select(
        col(score).alias("lowest_score"),
        col(score).alias("highest_score"),
        *_STEP_COLUMNS[2:],
    )
    ordered = points.repartitionByRange("lowest_score").sortWithinPartitions(
        "lowest_score"
    )
    steps = materialize(
        ordered.mapInPandas(
            lambda batches: map(_pool_adjacent_violators, batches), _STEP_SCHEMA
        )
    )

    # Alternate the partition boundaries so that adjacent steps split in one pass can be pooled in a later one.
    for offset in cycle((0, steps_per_task // 2)):
        partition_id = integer_divide(col("rank") - 1 + offset, steps_per_task).alias(
            "stretch"
        )
        partitions = (
            with_rank(steps, ["lowest_score"])
            .select(*_STEP_COLUMNS, partition_id)
            .groupBy("stretch")
        )
        steps = materialize(
            partitions.applyInPandas(_pool_partition, f"{_STEP_SCHEMA}, stretch bigint")
        )
        steps = steps.withColumn("calibrated_cost", col("total_cost") / col("claims"))
        if _is_monotonic_across_partitions(steps):
            return steps.drop("stretch")


def _pool_partition(steps: pd.DataFrame) -> pd.DataFrame:
    return _pool_adjacent_violators(steps).assign(stretch=steps["stretch"].iloc[0])


def _is_monotonic_across_partitions(steps: DataFrame) -> bool:
    """Return whether cost strictly increases at every partition boundary. As in pooling, NaN is not a violation."""
    cost = nanvl("calibrated_cost", lit(None).cast("double"))
    ends = steps.groupBy("stretch").agg(max_by(cost, "lowest_score").alias("end"))
    starts = steps.groupBy((col("stretch") - 1).alias("stretch")).agg(
        min_by(cost, "lowest_score").alias("start")
    )
    return ends.join(starts, "stretch").where(col("end") >= col("start")).isEmpty()


def calibrate(
    scored: DataFrame, steps: DataFrame, key: str, score: str = "score"
) -> DataFrame:
    """Add ``calibrated_cost``, which is null unless the score is finite. ``key`` uniquely identifies a row.

    A score between two steps uses the lower step, and a score below all steps uses the first.
    """
    thresholds = steps.select("lowest_score", "calibrated_cost")
    joined = as_of_join(scored, thresholds, score, "lowest_score", tie_break=[key])
    calibrated = coalesce(
        "calibrated_cost", global_aggregate(thresholds, F.min("calibrated_cost"))
    )
    return joined.select(
        *scored.columns, when(is_finite(score), calibrated).alias("calibrated_cost")
    )
