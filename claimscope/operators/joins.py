"""Helpers for joining rows to group aggregates and lookup tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, expr, struct, xxhash64

from claimscope.functions.columns import all_of

# Broadcast size limit for a lookup table, and the size of one of its rows excluding the key.
BROADCAST_BYTES = 16 * 2**20
_ROW_BYTES = 64


def null_safe_join(
    rows: DataFrame, groups: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on columns of the same name, treating null keys as equal, as ``groupBy`` does.

    ``how`` is 'inner', 'left', 'semi' or 'anti'. The result keeps the join key columns from ``rows``.
    """
    aliases = {name: f"_other_{name}" for name in on}
    condition = all_of(
        col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()
    )
    return rows.join(groups.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def null_safe_join_by_hash(
    rows: DataFrame, groups: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Perform an inner ``null_safe_join`` on keys that are expensive to sort, such as vectors.

    Rows are shuffled and sorted by a hash of the join key. Full keys are compared only when the hashes match.
    """
    aliases = [f"_other_{name}" for name in on]
    lhs, rhs = (
        struct(*(col(name).alias(f"key_{i}") for i, name in enumerate(cols)))
        for cols in (on, aliases)
    )
    rows = rows.withColumn("_hash", xxhash64(lhs))
    groups = groups.withColumnsRenamed(dict(zip(on, aliases))).withColumn(
        "_other_hash", xxhash64(rhs)
    )
    # Compare with between(), because an equality predicate would make Spark add the full keys to the sort.
    condition = (col("_hash") == col("_other_hash")) & lhs.between(rhs, rhs)
    return rows.join(groups, condition).drop("_hash", "_other_hash", *aliases)


def lookup_join(
    rows: DataFrame, key: str, table: DataFrame, size: int, key_bytes: int = 0
) -> DataFrame:
    """Left join the last column of a lookup table that has ``size`` rows and a unique ``key`` column.

    The ``key`` argument is a SQL expression over ``rows``. The table's ``place`` column ranks its keys from 0 by
    descending frequency in ``rows``, and no key is longer than ``key_bytes``. The most frequent keys are broadcast,
    as many as are guaranteed to fit. The rest use a shuffle join, in which rows that need no further match are
    distributed evenly so that hot keys don't cause skew.
    """
    output = table.columns[-1]
    broadcast_limit = BROADCAST_BYTES // (key_bytes + _ROW_BYTES)
    frequent = table.filter(f"place < {broadcast_limit}").selectExpr(
        "key AS _common", output
    )
    rows = rows.join(broadcast(frequent), expr(f"{key} = _common"), "left")
    if size <= broadcast_limit:
        return rows.drop("_common")
    rare = table.filter(f"place >= {broadcast_limit}").selectExpr(
        "key AS _rare", f"{output} AS _found"
    )
    salt = f"if(isnotnull({key}) AND isnull(_common), xxhash64({key}), spark_partition_id()) AS _route"
    rows = rows.selectExpr("*", salt).join(
        rare, expr(f"{key} = _rare AND _route = xxhash64(_rare)"), "left"
    )
    return rows.withColumn(output, coalesce(output, "_found")).drop(
        "_common", "_route", "_rare", "_found"
    )


def global_aggregate(df: DataFrame, aggregate: Column) -> Column:
    """Return an aggregate over all of ``df`` as a scalar subquery, usable in any row without a join."""
    return df.agg(aggregate).scalar()
