"""Sharding by proportional stratified interleaving, so that every shard preserves the corpus's source distribution."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from claimscope.functions.numeric import integer_divide
from claimscope.llm.columns import private_name, expand_struct
from claimscope.operators.ordered import ntile, with_rank
from claimscope.sources.scratch import materialize


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    seed: int = 42,
    key: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """Add a zero-based ``shard`` ID and ``slot``, the row's contiguous zero-based position within its shard.

    Rows are randomly ordered within each source by a seeded hash of the key. Row i of a source with n rows gets
    the fractional rank (i - 1/2) / n. All rows are then sorted by that rank and split into shards whose row
    counts differ by at most one. Any contiguous range, including every shard and every shard prefix, preserves
    the source proportions. Both rankings are distributed across tasks, regardless of source skew.

    Null is treated as a separate source. Rows with duplicate keys, including null keys, get distinct slots.
    If there are fewer rows than shards, the trailing shards are empty. All columns pass through two sorts, so
    prune unused columns first if only the assignment is needed. Empty input returns no rows. Existing ``shard``
    and ``slot`` columns are overwritten.
    """
    if n_shards < 1:
        raise ValueError(f"There must be at least one shard, not {n_shards}")
    field_names = [private_name(f"column{i}") for i in range(len(docs.columns))]
    packed = docs.select(
        col(source).alias("source"), col(key).alias("key"), struct("*").alias("row")
    )
    packed = materialize(
        packed.select(
            "source",
            xxhash64(lit(seed), "key").alias("draw"),
            monotonically_increasing_id().alias("copy"),
            col("row").cast(_parquet_safe_schema(docs, field_names)),
        )
    )
    ranked = with_rank(packed, ["draw", "copy"], by=["source"])
    fractions = ranked.select(
        "source", ((col("rank") - 0.5) / col("group_size")).alias("fraction"), "row"
    )
    interleaved = with_rank(materialize(fractions), ["fraction", "source"])

    shard = ntile(n_shards) - 1
    n_rows = col("group_size")
    offset = shard * integer_divide(n_rows, n_shards) + least(shard, n_rows % n_shards)
    assignment_col = private_name("place")
    assigned = interleaved.select(
        "row.*", struct(shard.alias("shard"), (col("rank") - 1 - offset).alias("slot"))
    )
    return expand_struct(
        assigned.toDF(*docs.columns, assignment_col), col(assignment_col)
    ).drop(assignment_col)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new directory as Parquet, partitioned by shard.

    A large shard is written by multiple tasks. Reading its files in name order gives ascending slots.
    """
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _parquet_safe_schema(docs: DataFrame, field_names: list[str]) -> str:
    """Return the row's struct schema with the original column names replaced by Parquet-safe field names."""
    return f"struct<{','.join(f'{name}:{dtype}' for name, (_, dtype) in zip(field_names, docs.dtypes))}>"
