"""Per-partition contributions to a Newton step after eliminating the widest one-hot block.

A row sets at most one indicator per block, so that block of the Hessian is diagonal. The block's categories are called
*levels*, and all rows of a level are in the same partition. Given the remaining *shared* coefficients, each task
optimises its level coefficients locally. It then returns the loss, the gradient of the shared coefficients and its
contribution to their Schur complement: their Hessian minus a correction for each eliminated level.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from claimscope.execution import register_module_by_value
from claimscope.models.families import Family

register_module_by_value(__name__)

# Newton's method converges quadratically, so the error remaining after a step this small is negligible.
_CONVERGENCE_TOLERANCE = 1e-9
_MAX_LEVEL_ITERATIONS = 200


class FitSpec(NamedTuple):
    """Fit settings sent to every task. Slot s of model m has key ``m * stride + s + 1``; the intercept is slot -1.

    ``keys`` holds the shared coefficient keys in ascending order. ``dense`` maps each to its row in the aggregated
    matrix, or -1. ``totals`` and ``units`` hold each model's total weight and the scale of its linear predictor.
    """

    family: Family
    penalty: float
    stride: int
    keys: np.ndarray
    dense: np.ndarray
    totals: np.ndarray
    units: np.ndarray


class AggregatedStats(NamedTuple):
    """Statistics summed across partitions. ``drift`` sums the last step sizes of each model's unconverged levels.

    ``diagonal`` is the Hessian diagonal. ``reduced`` and ``pairs`` are the Schur complement's diagonal and its
    flattened strict upper triangle.
    """

    losses: np.ndarray
    drift: np.ndarray
    gradient: np.ndarray
    diagonal: np.ndarray
    reduced: np.ndarray
    pairs: np.ndarray

    @staticmethod
    def lengths(problem: FitSpec) -> list[int]:
        return (
            [len(problem.totals)] * 2
            + [len(problem.keys)] * 3
            + [int(problem.dense.max() + 1) ** 2]
        )


class PartitionFit:
    """One partition's rows and the optimal ``coefficients`` of its ``levels``, given fixed shared coefficients."""

    def __init__(self, rows: pa.RecordBatch, problem: FitSpec, shared: np.ndarray):
        self._problem = problem
        self._model, self._label, weight = (
            rows[name].to_numpy() for name in ("model", "label", "weight")
        )
        self._share = weight / problem.totals[self._model]
        row_idx = np.repeat(
            np.arange(len(rows)), rows["indices"].value_lengths().to_numpy()
        )
        entry_keys = (
            self._model[row_idx] * problem.stride
            + rows["indices"].flatten().to_numpy()
            + 1
        )
        col_idx = np.searchsorted(problem.keys, entry_keys)
        is_shared = problem.keys.take(col_idx, mode="clip") == entry_keys
        self._row = row_idx[is_shared]
        self._column = col_idx[is_shared]
        self._value = rows["values"].flatten().to_numpy()[is_shared]
        self._members = row_idx[~is_shared]
        self.levels, self._level = np.unique(
            entry_keys[~is_shared], return_inverse=True
        )
        self.level_weights = self._by_level(weight[self._members])

        linear = self._times(shared)
        self.coefficients, self._drift = self._settle(linear[self._members])
        linear[self._members] += self.coefficients[self._level]
        terms = self._share * np.array(problem.family.terms(linear, self._label))
        # A row outside the link's valid range makes its model's loss infinite without corrupting other statistics.
        self._loss, self._slope, self._curvature = np.where(
            np.isfinite(terms).all(axis=0), terms, [[np.inf], [0], [0]]
        )
        self._pivots = self._by_level(self._curvature[self._members]) + max(
            problem.penalty, np.finfo(float).tiny
        )

    def sums(self) -> AggregatedStats:
        problem = self._problem
        num_shared = len(self._problem.keys)
        num_models = len(self._problem.totals)
        row_level = np.full(len(self._model), -1)
        row_level[self._members] = self._level
        entry_level = row_level[self._row]
        weighted_values = self._curvature[self._row] * self._value
        cross_keys, cross_idx = np.unique(
            (entry_level * num_shared + self._column)[entry_level >= 0],
            return_inverse=True,
        )
        cross_level, cross_column = np.divmod(cross_keys, num_shared)
        cross_terms = np.bincount(
            cross_idx, weighted_values[entry_level >= 0]
        ) / np.sqrt(self._pivots[cross_level])

        level_model = self.levels // problem.stride
        diagonal = np.bincount(self._column, weighted_values * self._value, num_shared)
        hessian_pairs = self._pairs(
            self._row, self._column, np.sqrt(self._curvature)[self._row] * self._value
        )
        penalties = np.bincount(
            level_model, problem.penalty * self.coefficients**2 / 2, num_models
        )
        return AggregatedStats(
            losses=np.bincount(self._model, self._loss, num_models) + penalties,
            drift=np.bincount(level_model, self._drift, num_models),
            gradient=self._by_column(self._slope),
            diagonal=diagonal,
            reduced=diagonal - np.bincount(cross_column, cross_terms**2, num_shared),
            pairs=hessian_pairs - self._pairs(cross_level, cross_column, cross_terms),
        )

    def product(self, vector: np.ndarray) -> np.ndarray:
        """Multiply this partition's Schur complement contribution by a vector without forming the matrix."""
        linear_delta = self._times(vector)
        level_correction = (
            self._by_level((self._curvature * linear_delta)[self._members])
            / self._pivots
        )
        linear_delta[self._members] -= level_correction[self._level]
        return self._by_column(self._curvature * linear_delta)

    def _settle(self, offset: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run Newton's method on all levels at once, bisecting when a step leaves the bracket around an optimum."""
        family = self._problem.family
        penalty = self._problem.penalty
        label = self._label[self._members]
        weight = self._share[self._members]
        scale = self._problem.units[self.levels // self._problem.stride]
        low, high = np.full((2, len(self.levels)), [[-np.inf], [np.inf]])
        if family.is_positive:
            np.maximum.at(low, self._level, -offset)
        beta = np.where(low < 0, 0.0, low + scale)
        for _ in range(_MAX_LEVEL_ITERATIONS):
            _, gradient, hessian = family.terms(offset + beta[self._level], label)
            step = -(self._by_level(weight * gradient) + penalty * beta) / (
                self._by_level(weight * hessian) + penalty
            )
            low = np.where(step > 0, beta, low)
            high = np.where(step < 0, beta, high)
            beta = beta + step.clip(-family.longest_step, family.longest_step)
            is_unconverged = abs(step) > _CONVERGENCE_TOLERANCE * scale
            if not is_unconverged.any():
                break
            beta = np.where(
                is_unconverged & ((beta <= low) | (beta >= high)),
                (low + high) / 2,
                beta,
            )
        return beta, np.where(is_unconverged, abs(step) / scale, 0.0)

    def _pairs(
        self, group: np.ndarray, column: np.ndarray, value: np.ndarray
    ) -> np.ndarray:
        """Sum the pairwise products of entries within each group. Groups must be contiguous and sorted by column."""
        size = self._problem.dense.max() + 1
        dense_idx = self._problem.dense[column]
        group = np.append(group[dense_idx >= 0], -1)
        value = value[dense_idx >= 0]
        dense_idx = dense_idx[dense_idx >= 0]
        sums = np.zeros(size * size)
        left = np.arange(len(dense_idx))
        offset = 1
        while len(left := left[group[left] == group[left + offset]]):
            np.add.at(
                sums,
                dense_idx[left] * size + dense_idx[left + offset],
                value[left] * value[left + offset],
            )
            offset += 1
        return sums

    def _times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._row, self._value * vector[self._column], len(self._model)
        )

    def _by_column(self, row_values: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._column, self._value * row_values[self._row], len(self._problem.keys)
        )

    def _by_level(self, member_values: np.ndarray) -> np.ndarray:
        return np.bincount(self._level, member_values, len(self.levels)).astype(
            float, copy=False
        )
