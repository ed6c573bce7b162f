"""Compare the predictions of several models on the same claims."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count,
    inline,
    lit,
    struct,
    transform,
    try_divide,
    xxhash64,
)

from claimscope import policy
from claimscope.execution import register_module_by_value
from claimscope.functions.metrics import mae, rmse

register_module_by_value(__name__)

# The constants of the SplitMix64 generator (Steele, Lea and Flood, 2014).
_GAMMA = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB

# Bootstrap weights are generated in chunks small enough to fit in the CPU cache.
_ROWS_PER_CHUNK = 512


def unpivot_predictions(df: DataFrame, prediction_cols: Mapping[str, str]) -> DataFrame:
    """Unpivot the prediction columns into ``model`` and ``prediction``, with one row per input row and model."""
    id_cols = [name for name in df.columns if name not in prediction_cols.values()]
    value_cols = [col(column).alias(model) for model, column in prediction_cols.items()]
    return df.unpivot(id_cols, value_cols, "model", "prediction")


def compare_models(
    scored_df: DataFrame,
    prediction_cols: Mapping[str, str],
    label_col: str = policy.COST_COLUMN,
    metric: str = "rmse",
) -> DataFrame:
    """Compute ``claims``, ``rmse``, ``mae`` and ``is_winner`` per model in one pass. Empty input returns no rows.

    ``prediction_cols`` maps model names to columns. The lowest ``metric`` wins. Ties go to the model
    listed first, so put the incumbent first.
    """
    model_metrics = [
        struct(
            lit(position).alias("place"),
            lit(model).alias("model"),
            rmse(label_col, column).alias("rmse"),
            mae(label_col, column).alias("mae"),
        )
        for position, (model, column) in enumerate(prediction_cols.items())
    ]
    summary_df = scored_df.agg(
        count("*").alias("claims"), array(*model_metrics).alias("errors")
    ).filter("claims > 0")
    best = array_min(
        transform("errors", lambda model: struct(model[metric], model["place"]))
    )
    return summary_df.select(
        "claims", best["place"].alias("winner"), inline("errors")
    ).select(
        "model",
        "claims",
        "rmse",
        "mae",
        (col("place") == col("winner")).alias("is_winner"),
    )


def bootstrap_means(
    df: DataFrame,
    key_col: str,
    values: Mapping[str, Column],
    resamples: int = 200,
    seed: int = policy.SEED,
) -> DataFrame:
    """Compute each value's mean and the row count (``rows``) per ``resample``. Resample 0 is the original data.

    Uses the Poisson bootstrap: each row gets a Poisson(1) weight in each resample, which avoids shuffling or
    duplicating the input rows. Weights are seeded by the row key, so they are deterministic across runs and
    shared by all values. Each partition emits one row of partial sums per resample.
    """
    sum_cols = ["rows", *values]

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        poisson_lookup = _poisson_quantiles()
        sums = np.zeros((resamples + 1, len(sum_cols)))
        for batch in batches:
            seeds, *columns = (column.to_numpy() for column in batch.columns)
            rows = np.column_stack([np.ones(len(seeds)), *columns])
            sums[0] += rows.sum(axis=0)
            for start in range(0, len(seeds), _ROWS_PER_CHUNK):
                chunk = slice(start, start + _ROWS_PER_CHUNK)
                sums[1:] += (
                    poisson_lookup.take(_uniform_draws(seeds[chunk], resamples)).T
                    @ rows[chunk]
                )
        yield pa.record_batch(
            [np.arange(resamples + 1), *sums.T], ["resample", *sum_cols]
        )

    seeded_df = df.select(
        xxhash64(lit(seed), key_col),
        *(value.cast("double") for value in values.values()),
    )
    partial_sums_df = seeded_df.mapInArrow(
        compute_partial_sums, "resample bigint, " + _double_columns_ddl(sum_cols)
    )
    return (
        partial_sums_df.groupBy("resample")
        .agg(
            F.sum("rows").alias("rows"),
            *(try_divide(F.sum(name), F.sum("rows")).alias(name) for name in values),
        )
        .filter("rows > 0")
    )


def _double_columns_ddl(names: Sequence[str]) -> str:
    return ", ".join(f"{name} double" for name in names)


def _poisson_quantiles() -> np.ndarray:
    """Build an inverse CDF lookup table that maps each 16-bit uniform draw to a Poisson(1) count."""
    cdf = np.cumsum(np.exp(-1.0) / np.cumprod([1.0, *range(1, 12)]))
    return np.searchsorted(cdf, (np.arange(2**16) + 0.5) / 2**16).astype(np.float64)


def _uniform_draws(seeds: np.ndarray, num_draws: int) -> np.ndarray:
    """Generate ``num_draws`` uniform 16-bit values per seed, taking four from each 64-bit SplitMix64 output."""
    state = seeds.view(np.uint64)[:, None] + np.arange(
        1, num_draws // 4 + 2, dtype=np.uint64
    ) * np.uint64(_GAMMA)
    state = (state ^ (state >> 30)) * np.uint64(_MIX_1)
    state = (state ^ (state >> 27)) * np.uint64(_MIX_2)
    return (state ^ (state >> 31)).view(np.uint16)[:, :num_draws]
