"""Deduplication and top-k selection per key.

Each operator reduces every input partition before the shuffle, so even a heavily skewed key sends only a
few rows per partition to its task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, struct

from claimscope.functions.columns import ColumnOrName


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the row with the greatest ``order_by`` values."""
    value_cols = [
        name for name in df.columns if name not in keys and name not in order_by
    ]
    latest = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *value_cols)).alias("_latest")
    )
    return latest.select(*keys, "_latest.*").select(df.columns)


def filter_newer_than_stored(
    incoming: DataFrame, stored: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Return the latest incoming row per key, unless ``stored`` already has the same or a newer version.

    A stored row with nulls in the ``order_by`` columns is treated as older than any incoming row.
    """
    latest = latest_per_key(incoming, [key], order_by)
    current = stored.dropna(subset=list(order_by)).select(
        col(key).alias("_key"), struct(*order_by).alias("_order")
    )
    return latest.join(
        current,
        (col(key) == col("_key")) & (struct(*order_by) <= col("_order")),
        "anti",
    )


def top_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    k: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their 1-based row number in ``rank_col``.

    Spark plans this as a window with a group limit, which it also applies before the shuffle, as long as
    ``k`` is within ``spark.sql.optimizer.windowGroupLimitThreshold``, by default 1,000.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    )
    return ranked.filter(col(rank_col) <= k)
