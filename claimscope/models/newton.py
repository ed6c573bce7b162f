"""A damped Newton solver for all generalised linear models, using a Schur complement aggregated in Spark.

Rows are shuffled once, to partition them by category of the widest one-hot block. That block's coefficients are solved
within each partition (see ``elimination``), so a step for the shared coefficients takes one pass that shuffles only
partial sums. A skewed category too large for one task is treated as shared and spread across all partitions.

The Schur complement is aggregated in full for the ``DENSE_SLOTS`` most frequent shared slots, and only on the diagonal
for the rest. Its inverse is the conjugate gradient (CG) preconditioner. If all shared slots are dense, the first
direction is the exact step; a model with a second very wide block needs an extra pass per CG iteration. Steps that
increase the loss are halved, and convergence requires the evaluated gradient to be within tolerance. Multiple models
are fitted in the same passes.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    when,
    xxhash64,
)

from claimscope.models.elimination import PartitionFit, FitSpec, AggregatedStats
from claimscope.models.families import Family
from claimscope.sources.scratch import checkpoint, materialize
from claimscope.sources.tables import create_small_dataframe

MAX_ITERATIONS = 200
TOLERANCE = 1e-10

INTERCEPT_SLOT = -1
DESIGN_COLUMNS = ("model", "label", "weight", "indices", "values")
COEFFICIENT_SCHEMA = "model bigint, slot int, coefficient double, weight double"

# Target number of rows held in memory per task. Below a tenth of this, a task is not worth its startup overhead.
ROWS_PER_TASK = 200_000

# Maximum dimension of the aggregated dense matrix, which caps it at 32 MB.
DENSE_SLOTS = 2_048

# The shared coefficients and their keys are sent to every task. This caps them at 100 MB.
MAX_SHARED_SLOTS = 2**22

# With a unit diagonal, eigenvalues below this are rounding error from collinear slots, so those directions are skipped.
_FLATNESS_TOLERANCE = 1e-12

# CG stopping criteria: relative residual tolerance and maximum number of iterations.
_RESIDUAL, _MAX_REFINEMENTS = 1e-3, 50


class Fit(NamedTuple):
    """Solver result. ``coefficients`` has one row per model and used slot, with the total ``weight`` of its input rows.

    ``imbalance`` is the largest remaining single-coefficient update. In an unpenalised Poisson model, this is
    the largest relative difference between a category's fitted and actual totals.
    """

    coefficients: DataFrame
    steps: int
    imbalance: float
    converged: bool

    def require_convergence(self) -> "Fit":
        if not self.converged:
            raise ArithmeticError(
                f"The model has not converged after {self.steps} steps: {self.imbalance:g} is left"
            )
        return self


def fit_sparse(
    rows: DataFrame,
    family: Family,
    widest_block: range,
    penalty: float = 0.0,
    max_steps: int = MAX_ITERATIONS,
    tolerance: float = TOLERANCE,
) -> Fit:
    """Minimise each model's weighted mean loss plus ``penalty / 2`` times its squared non-intercept coefficients.

    Each row needs a zero-based ``model`` index, a ``label``, a positive ``weight``, and the ascending ``indices``
    and matching ``values`` of its non-zero slots. At most one slot may be in ``widest_block``, and its value must
    be 1. The input is scanned twice. Empty input yields no coefficients, and labels that are invalid for the family
    raise a ``ValueError``.
    """
    rows = rows.select(
        col("model").cast("long"),
        *(col(name).cast("double") for name in ("label", "weight")),
        array_prepend("indices", INTERCEPT_SLOT).alias("indices"),
        array_prepend("values", 1.0).alias("values"),
    )
    shared = _collect_shared_slot_stats(rows, family, widest_block)
    if not len(shared["slot"]):
        return Fit(
            create_small_dataframe(rows.sparkSession, [], COEFFICIENT_SCHEMA),
            0,
            0.0,
            True,
        )
    is_intercept = shared["slot"] == INTERCEPT_SLOT
    model_idx = shared["model"]
    beta = np.zeros(len(model_idx))
    step = np.zeros(len(model_idx))
    ridge = penalty * ~is_intercept
    beta[is_intercept] = family.link(shared["mean_label"][is_intercept])
    scales = beta[is_intercept] if family.is_positive else np.ones(is_intercept.sum())
    design = _PartitionedDesign(rows, shared, family, widest_block, penalty, scales)
    best_losses = np.full(len(scales), np.inf)

    for iteration in range(max_steps + 1):
        trial_beta = beta + step
        stats = design.sums(trial_beta)
        losses = stats.losses + np.bincount(model_idx, ridge * trial_beta**2 / 2)
        model_accepted = np.isfinite(losses) & (
            losses <= best_losses + 1e-12 * (1 + np.abs(best_losses))
        )
        slot_accepted = model_accepted[model_idx]
        best_losses = np.where(model_accepted, losses, best_losses)
        beta = np.where(slot_accepted, trial_beta, beta)
        gradient = np.where(slot_accepted, stats.gradient + ridge * beta, 0.0)
        diagonal = np.where(
            slot_accepted,
            np.maximum(stats.diagonal + ridge, np.finfo(float).tiny),
            np.inf,
        )
        max_update = max(
            np.abs(gradient / diagonal / scales[model_idx]).max(), stats.drift.max()
        )
        imbalance = float(max_update) if model_accepted.all() else math.inf
        if imbalance <= tolerance or iteration == max_steps:
            break
        newton_step = design.solve(beta, stats, ridge, diagonal, -gradient)
        step_norms = np.maximum.reduceat(
            np.abs(newton_step), np.flatnonzero(is_intercept)
        )
        step = np.where(
            slot_accepted,
            newton_step / np.maximum(step_norms / family.longest_step, 1)[model_idx],
            step / 2,
        )
    return Fit(design.coefficients(beta), iteration, imbalance, imbalance <= tolerance)


def _collect_shared_slot_stats(
    rows: DataFrame, family: Family, widest_block: range
) -> dict[str, np.ndarray]:
    """Collect ``model``, ``slot``, ``rows``, ``weight`` and ``mean_label`` for each slot that is not eliminated."""
    is_valid = expr(
        f"{family.labels} AND label < double('inf') AND weight > 0"
    ).eqNullSafe(True)
    slot_stats = rows.select(
        "model", "label", "weight", explode("indices").alias("slot")
    ).groupBy("model", "slot")
    slot_stats = slot_stats.agg(
        count("*").alias("rows"),
        F.sum("weight").alias("weight"),
        expr("try_divide(sum(weight * label), sum(weight))").alias("mean_label"),
        count_if(~is_valid).alias("invalid"),
    )
    shared = slot_stats.filter(
        ~_in_slot_range(col("slot"), widest_block) | (col("rows") > ROWS_PER_TASK // 2)
    )
    shared = (
        shared.limit(MAX_SHARED_SLOTS + 1)
        .toArrow()
        .sort_by([("model", "ascending"), ("slot", "ascending")])
    )
    if len(shared) > MAX_SHARED_SLOTS:
        raise ValueError(
            f"Beside its widest block of indicators, a fit can have at most {MAX_SHARED_SLOTS} slots"
        )
    shared = {name: shared[name].to_numpy() for name in shared.column_names}
    if invalid_count := shared["invalid"][shared["slot"] == INTERCEPT_SLOT].sum():
        raise ValueError(
            f"{invalid_count} distinct rows lack a finite {family.labels} or a positive weight"
        )
    return shared


def _in_slot_range(slot: Column, slots: range) -> Column:
    return slot.between(slots.start, slots.stop - 1)


class _PartitionedDesign:
    """The design matrix partitioned by level, with the solver's distributed operations on it."""

    def __init__(
        self,
        rows: DataFrame,
        shared: dict,
        family: Family,
        widest_block: range,
        penalty: float,
        scales: np.ndarray,
    ) -> None:
        slots, self._shared = shared["slot"], shared
        is_intercept = slots == INTERCEPT_SLOT
        is_dense = np.zeros(len(slots), bool)
        is_dense[np.argsort(-shared["rows"], kind="stable")[:DENSE_SLOTS]] = True
        stride = max(int(slots.max()), widest_block.stop) + 2
        dense_idx = np.where(is_dense, np.cumsum(is_dense) - 1, -1)
        keys = shared["model"] * stride + slots + 1
        self._problem = FitSpec(
            family,
            penalty,
            stride,
            keys,
            dense_idx,
            shared["weight"][is_intercept],
            scales,
        )

        level_key = (
            col("model") * stride
            + get(
                F.filter("indices", lambda slot: _in_slot_range(slot, widest_block)), 0
            )
            + 1
        )
        skewed_keys = keys[
            (slots >= widest_block.start) & (slots < widest_block.stop)
        ].tolist()
        partition_key = coalesce(
            when(~level_key.isin(skewed_keys), level_key), xxhash64(*rows.columns)
        )
        min_partitions = shared["rows"][is_intercept].sum() / ROWS_PER_TASK
        num_partitions = max(
            min_partitions,
            min(10 * min_partitions, rows.sparkSession.sparkContext.defaultParallelism),
        )
        self._rows = checkpoint(
            rows.repartition(math.ceil(num_partitions), partition_key)
        )

    def sums(self, beta: np.ndarray) -> AggregatedStats:
        offsets = np.cumsum(AggregatedStats.lengths(self._problem))
        return AggregatedStats(
            *np.split(
                self._add_up(
                    beta,
                    lambda partition: np.concatenate(partition.sums()),
                    offsets[-1],
                ),
                offsets[:-1],
            )
        )

    def solve(
        self,
        beta: np.ndarray,
        stats: AggregatedStats,
        ridge: np.ndarray,
        diagonal: np.ndarray,
        rhs: np.ndarray,
    ) -> np.ndarray:
        """Solve for the Newton step with preconditioned CG. Slots with an infinite ``diagonal`` are held fixed."""
        is_dense = self._problem.dense >= 0
        precondition = _build_preconditioner(stats, ridge, diagonal, is_dense)
        direction = precondition(rhs)
        if is_dense.all():
            return direction
        solution, residual = np.zeros(len(rhs)), rhs
        error = initial_error = residual @ direction
        for _ in range(_MAX_REFINEMENTS):
            matvec = ridge * direction + self._add_up(
                beta, lambda partition: partition.product(direction), len(rhs)
            )
            if not direction @ matvec > 0:
                break
            step_size = error / (direction @ matvec)
            solution = solution + step_size * direction
            residual = residual - step_size * matvec
            preconditioned_residual = precondition(residual)
            previous_error = error
            if (
                error := residual @ preconditioned_residual
            ) <= _RESIDUAL**2 * initial_error:
                break
            direction = preconditioned_residual + error / previous_error * direction
        return solution

    def coefficients(self, beta: np.ndarray) -> DataFrame:
        stride = self._problem.stride

        def get_level_coefficients(partition: PartitionFit) -> dict[str, np.ndarray]:
            model_idx, key_offset = np.divmod(partition.levels, stride)
            slot = (key_offset - 1).astype(np.int32)
            return {
                "model": model_idx,
                "slot": slot,
                "coefficient": partition.coefficients,
                "weight": partition.level_weights,
            }

        levels = self._on_parts(beta, get_level_coefficients, COEFFICIENT_SCHEMA)
        shared = pa.table({**self._shared, "coefficient": beta}).select(levels.columns)
        return materialize(
            levels.union(levels.sparkSession.createDataFrame(shared).coalesce(1))
        )

    def _add_up(
        self,
        beta: np.ndarray,
        compute_values: Callable[[PartitionFit], np.ndarray],
        length: int,
    ) -> np.ndarray:
        def get_nonzero_entries(partition: PartitionFit) -> dict[str, np.ndarray]:
            values = compute_values(partition)
            return {"at": np.flatnonzero(values), "value": values[values != 0]}

        sums = (
            self._on_parts(beta, get_nonzero_entries, "at bigint, value double")
            .groupBy("at")
            .sum("value")
            .toArrow()
        )
        return np.bincount(
            *(column.to_numpy() for column in sums.columns), length
        ).astype(float, copy=False)

    def _on_parts(
        self,
        beta: np.ndarray,
        compute_columns: Callable[[PartitionFit], dict],
        schema: str,
    ) -> DataFrame:
        problem = self._problem

        def process_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if rows := list(batches):
                with np.errstate(all="ignore"):
                    columns = compute_columns(
                        PartitionFit(pa.concat_batches(rows), problem, beta)
                    )
                yield pa.record_batch(columns)

        return self._rows.mapInArrow(process_partition, schema)


def _build_preconditioner(
    stats: AggregatedStats,
    ridge: np.ndarray,
    diagonal: np.ndarray,
    is_dense: np.ndarray,
) -> Callable:
    """Return a function that applies the pseudo-inverse of the aggregated part of the Schur complement."""
    scale = diagonal**-0.5
    eigenvalues = np.nan_to_num(stats.reduced + ridge) / diagonal
    off_diagonal = np.nan_to_num(stats.pairs).reshape(is_dense.sum(), -1) * np.outer(
        scale[is_dense], scale[is_dense]
    )
    eigenvalues[is_dense], eigenvectors = np.linalg.eigh(
        off_diagonal + np.diag(eigenvalues[is_dense]), "U"
    )
    reciprocals = np.where(
        eigenvalues > _FLATNESS_TOLERANCE,
        1 / np.maximum(eigenvalues, _FLATNESS_TOLERANCE),
        0.0,
    )

    def precondition(vector: np.ndarray) -> np.ndarray:
        transformed = scale * vector
        transformed[is_dense] = eigenvectors.T @ transformed[is_dense]
        transformed *= reciprocals
        transformed[is_dense] = eigenvectors @ transformed[is_dense]
        return scale * transformed

    return precondition
