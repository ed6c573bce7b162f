"""Test Newton solver convergence on varied design matrices, and bound its job count and driver-side data."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from claimscope.models import newton
from claimscope.models.elimination import PartitionFit, FitSpec
from claimscope.models.families import get_family
from claimscope.models.linear import fit_linear
from claimscope.sources.scratch import checkpoint, materialize
from claimscope.sources.tables import create_small_dataframe

# Derivative of each loss with respect to the linear predictor, implemented independently of the library.
LOSS_DERIVATIVES = {
    ("gamma", "log"): lambda eta, label: 1 - label / np.exp(eta),
    ("gamma", "inverse"): lambda eta, label: label - 1 / eta,
    ("poisson", "log"): lambda eta, label: np.exp(eta) - label,
    ("binomial", "logit"): lambda eta, label: 1 / (1 + np.exp(-eta)) - label,
}


def make_design_df(
    spark,
    num_rows: int,
    blocks: list[tuple[str, int]],
    label: str = "exp(sin(id % 97) + id % 3 / 2)",
):
    """Build a sparse design matrix with a one-hot block per (SQL expression, width) pair, then one numeric feature."""
    offsets = np.cumsum([0, *(width for _, width in blocks)])
    indices = [
        f"int({offset} + {sql})" for offset, (sql, _) in zip(offsets, blocks)
    ] + [str(offsets[-1])]
    values = ["1D"] * len(blocks) + ["double(1 + id % 7)"]
    feature_exprs = (
        f"array({', '.join(indices)}) AS indices",
        f"array({', '.join(values)}) AS values",
    )
    return materialize(
        spark.range(num_rows).selectExpr(
            "0 AS model", f"{label} AS label", "1 + id % 4 AS weight", *feature_exprs
        )
    )


def collect_matrices(design_df) -> list[np.ndarray]:
    table = design_df.toArrow()
    flat_arrays = [
        table[name].combine_chunks().flatten().to_numpy()
        for name in ("indices", "values")
    ]
    return [
        table["label"].to_numpy(),
        table["weight"].to_numpy(),
        *(array.reshape(len(table), -1) for array in flat_arrays),
    ]


def compute_max_abs_gradient(
    design_df, fit: newton.Fit, family: tuple, penalty: float
) -> float:
    label, weight, indices, values = collect_matrices(design_df)
    coefficients = fit.coefficients.toArrow()
    beta = np.zeros(indices.max() + 2)
    assert (
        len(coefficients)
        == len(coefficients["slot"].unique())
        == len(np.unique(indices)) + 1
    )
    beta[coefficients["slot"].to_numpy()] = coefficients["coefficient"].to_numpy()
    derivatives = (
        LOSS_DERIVATIVES[family](beta[-1] + (beta[indices] * values).sum(axis=1), label)
        * weight
        / weight.sum()
    )
    gradient = (
        np.bincount(indices.ravel(), (derivatives[:, None] * values).ravel())
        + penalty * beta[:-1]
    )
    return max(np.abs(gradient).max(), abs(derivatives.sum()))


def test_partition_sums_match_schur_complement_of_dense_hessian():
    rng, penalty = np.random.default_rng(0), 0.05
    level, other_level, numeric_feature, label = (
        rng.integers(6, size=80),
        6 + rng.integers(3, size=80),
        *rng.uniform(1, 3, (2, 80)),
    )
    indices = np.column_stack([np.full(80, -1), level, other_level, np.full(80, 9)])
    values = np.column_stack([np.ones((80, 3)), numeric_feature])
    columns = {"model": np.zeros(80, int), "label": label, "weight": np.ones(80)}
    batch = pa.record_batch(
        {**columns, "indices": indices.tolist(), "values": values.tolist()}
    )
    shared_slots = np.array([0, 7, 8, 9, 10])
    eliminated_slots = np.arange(1, 7)
    beta = rng.normal(0, 0.2, 11)
    spec = FitSpec(
        get_family("gamma"),
        penalty,
        11,
        shared_slots,
        np.arange(5),
        np.array([80.0]),
        np.ones(1),
    )
    with np.errstate(all="ignore"):
        partition_fit = PartitionFit(batch, spec, beta[shared_slots])

    beta[eliminated_slots], dense_design = partition_fit.coefficients, np.zeros(
        (80, 11)
    )
    np.put_along_axis(dense_design, indices + 1, values, axis=1)
    ratio = label / np.exp(dense_design @ beta)
    gradient = dense_design.T @ (1 - ratio) / 80
    hessian = (dense_design.T * ratio) @ dense_design / 80
    assert gradient[eliminated_slots] == pytest.approx(
        -penalty * beta[eliminated_slots]
    )
    cross_block = hessian[np.ix_(shared_slots, eliminated_slots)]
    complement = (
        hessian[np.ix_(shared_slots, shared_slots)]
        - cross_block / (hessian.diagonal()[eliminated_slots] + penalty) @ cross_block.T
    )
    sums = partition_fit.sums()
    assert sums.gradient == pytest.approx(gradient[shared_slots])
    assert sums.pairs.reshape(5, 5) + np.diag(sums.reduced) == pytest.approx(
        np.triu(complement)
    )
    assert partition_fit.product(beta[shared_slots]) == pytest.approx(
        complement @ beta[shared_slots]
    )


def test_wide_fit_uses_two_jobs_per_step_without_collecting_feature_pairs(
    spark, collected
):
    blocks = [
        ("id % 150000", 150_000),
        ("pmod(hash(id), 40)", 40),
        ("pmod(hash(id, 1), 30)", 30),
    ]
    design_df = make_design_df(spark, 600_000, blocks)
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "wide fit")
    try:
        fit = newton.fit_sparse(
            design_df, get_family("gamma"), range(150_000), 1e-5
        ).require_convergence()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert (
        fit.steps <= 10
        and fit.steps < len(tracker.getJobIdsForGroup("wide fit")) <= 2 * fit.steps + 12
    )
    assert max(collected) < 73 * 73

    assert compute_max_abs_gradient(design_df, fit, ("gamma", "log"), 1e-5) < 1e-9
    indices = collect_matrices(design_df)[2].astype(np.int64)
    assert len(np.unique(indices[:, :1] << 32 | indices[:, 1:3])) > 2**20


@pytest.mark.parametrize("family", LOSS_DERIVATIVES, ids="-".join)
def test_skewed_category_is_spread_across_partitions(spark, monkeypatch, family):
    checkpointed_dfs = []
    monkeypatch.setattr(newton, "ROWS_PER_TASK", 1_000)
    monkeypatch.setattr(
        newton,
        "checkpoint",
        lambda df: checkpointed_dfs.append(checkpoint(df)) or checkpointed_dfs[-1],
    )
    blocks = [("if(id % 2 = 0, 0, id % 500)", 500), ("id % 3", 3)]
    design_df = make_design_df(
        spark, 8_000, blocks, label="(1.2 + sin(id % 500) + id % 3) / 4.5"
    )
    fit = newton.fit_sparse(
        design_df, get_family(*family), range(500), 0.001
    ).require_convergence()
    assert compute_max_abs_gradient(design_df, fit, family, 0.001) < 1e-8
    assert (
        checkpointed_dfs[0]
        .groupBy(spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 1_500
    )


@pytest.mark.parametrize("penalty", [0.0, 0.001])
def test_converges_when_second_block_exceeds_dense_slot_limit(
    spark, monkeypatch, collected, penalty
):
    monkeypatch.setattr(newton, "DENSE_SLOTS", 16)
    design_df = make_design_df(
        spark, 12_000, [("id % 300", 300), ("pmod(hash(id), 200)", 200)]
    )
    fit = newton.fit_sparse(
        design_df, get_family("gamma"), range(300), penalty
    ).require_convergence()
    assert fit.steps <= 10 and max(collected) <= 3 * 202 + 16 * 16
    assert compute_max_abs_gradient(design_df, fit, ("gamma", "log"), penalty) < 1e-8


def test_converges_with_two_high_cardinality_blocks(spark):
    blocks = [
        ("id % 5000", 5_000),
        ("pmod(hash(id), 3000)", 3_000),
        ("pmod(hash(id, 1), 5)", 5),
    ]
    design_df = make_design_df(
        spark,
        60_000,
        blocks,
        label="exp(sin(id % 5000) + cos(pmod(hash(id), 3000)) + id % 3 / 2)",
    )
    assert blocks[1][1] > newton.DENSE_SLOTS
    fit = newton.fit_sparse(
        design_df, get_family("gamma"), range(5_000), 1e-4
    ).require_convergence()
    assert (
        fit.steps <= 10
        and compute_max_abs_gradient(design_df, fit, ("gamma", "log"), 1e-4) < 1e-9
    )


@pytest.mark.parametrize("label", [0.0, None, float("nan"), float("inf")])
def test_invalid_labels_raise_error_with_row_count(spark, label):
    df = create_small_dataframe(
        spark, [("a", 1.0), ("b", label)], "brand string, cost double"
    )
    with pytest.raises(ValueError, match="1 distinct rows lack a finite label > 0"):
        fit_linear(df, "gamma", col("cost"), lit(1), ["brand"])


def test_unsupported_link_raises_error_listing_valid_options():
    with pytest.raises(ValueError, match="gamma with log or inverse"):
        get_family("poisson", "inverse")
