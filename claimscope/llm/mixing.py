"""Mix sources to target weights using full copies and Pareto order sampling (Rosén, 1997).

A source with a target of 2.3 times its size contributes two copies of every document, plus a sample of 0.3
times its size. For that sample, each document's Pareto quotient is its random odds divided by its inclusion
odds. Documents are selected in ascending quotient order until the predetermined sample size is reached.

Sources may be high-cardinality or heavily skewed, so they are never collected to the driver and no source is
sorted in a single task. Document text is not shuffled as long as the source table is small enough to broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from claimscope.functions.columns import ColumnOrName, array_literal, as_column
from claimscope.functions.numeric import positive_or_null
from claimscope.llm.columns import private_name, expand_struct
from claimscope.operators.joins import null_safe_join
from claimscope.operators.ordered import running_sum, with_rank, with_running_aggregates
from claimscope.sources.scratch import materialize


def assign_cyclic_weights(
    docs: DataFrame, pattern: Sequence[float], source: str = "source"
) -> DataFrame:
    """Return ``source`` and ``weight`` rows, cycling ``pattern`` over the sources in code point order, nulls last."""
    sources = materialize(docs.select(col(source).alias("source")).distinct())
    ranked = with_rank(sources, [asc_nulls_last("source")])
    pattern_index = ((col("rank") - 1) % len(pattern)).cast("int")
    return ranked.select(
        "source", array_literal(pattern, "double")[pattern_index].alias("weight")
    )


def add_source_targets(sources: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Add a ``target`` size column to a DataFrame with ``source_size`` and ``weight``.

    A budget of ``share`` times the total size is allocated in proportion to weight. Each target is capped at
    ``max_copies`` times its source's size, and the excess is redistributed until no target exceeds its cap.
    If every source is capped, the mix is smaller than the budget.
    """
    cap = max_copies * col("source_size")
    weight = col("weight")
    scale = 0.0
    while True:
        is_capped = cap < scale * weight
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_scale = (
            (share * total_size - capped_size) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale * (1 + 1e-12):
            return sources.withColumn(
                "target", least(cap.cast("double"), scale * weight)
            )
        scale = next_scale


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: ColumnOrName,
    odds: ColumnOrName | None = None,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 42,
    key: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies``, the number of times each document appears in the mix.

    ``weights`` must have ``source`` and ``weight`` columns. Targets use the same unit as ``size``, and each source
    deviates from its target by at most half a document. A constant size of 1 gives a fixed document count.
    ``odds`` sets each document's relative inclusion odds within its source and defaults to uniform.

    Null is treated as a separate source. Sources without a positive weight get zero copies. Null or negative sizes
    count as 0, and documents whose odds are not a positive number are sampled last. Random draws depend only on the
    seed and key, so results are deterministic and rows with the same key and odds are included or excluded together.
    Empty input returns no rows, and existing columns with the three output names are overwritten.
    """
    size = greatest(as_column(size).cast("long"), lit(0))
    quotient = _pareto_quotient(
        col(key), lit(1.0) if odds is None else as_column(odds), seed
    )
    draws = docs.groupBy(col(source).alias("source"), quotient.alias("quotient")).agg(
        F.sum(size).alias("size")
    )
    draws = materialize(draws)

    source_sizes = draws.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = weights.groupBy("source").agg(
        F.sum(positive_or_null("weight")).alias("weight")
    )
    sources = materialize(
        null_safe_join(source_sizes, weights, ["source"], "left").fillna(
            0.0, ["weight"]
        )
    )
    full_copies = coalesce(floor(try_divide("target", "source_size")), lit(0))
    sources = add_source_targets(sources, share, max_copies).withColumn(
        "whole", full_copies
    )

    cumulative = with_running_aggregates(
        draws, ["quotient"], {"reached": running_sum(col("size"))}, by=["source"]
    )
    sample_size = col("target") - col("whole") * col("source_size")
    sampled = null_safe_join(cumulative, sources, ["source"]).filter(
        col("reached") - col("size") / 2 < sample_size
    )
    cutoffs = (
        materialize(sampled).groupBy("source").agg(F.max("quotient").alias("cutoff"))
    )

    plan_col = private_name("plan")
    join_key = private_name("source")
    sampling_plans = null_safe_join(sources, cutoffs, ["source"], "left").select(
        col("source").alias(join_key),
        struct("source_size", "target", "whole", "cutoff").alias(plan_col),
    )
    plan = col(plan_col)
    copies = plan.whole + when(quotient <= plan.cutoff, 1).otherwise(0)
    fields = plan.dropFields("whole", "cutoff").withField("copies", copies.cast("int"))
    joined = docs.join(
        materialize(sampling_plans), col(source).eqNullSafe(col(join_key))
    )
    return expand_struct(joined, fields).drop(plan_col, join_key)


def sample_mix(
    docs: DataFrame, weights: DataFrame, size: ColumnOrName, **options
) -> DataFrame:
    """Repeat each row of ``docs`` by its ``copies`` count from ``mix_sources``, keeping only the original columns."""
    row_col = private_name("row")
    mixed = mix_sources(docs.withColumn(row_col, struct("*")), weights, size, **options)
    return mixed.select(row_col, explode(array_repeat(lit(True), "copies"))).select(
        f"{row_col}.*"
    )


def _pareto_quotient(key: Column, odds: Column, seed: int) -> Column:
    uniform = (shiftrightunsigned(xxhash64(lit(seed), key), 12) + 0.5) / 2**52
    return coalesce(uniform / (1 - uniform) / positive_or_null(odds), lit(float("inf")))
