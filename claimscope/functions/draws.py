"""Deterministic sampling and bucketing based on a hash of the row key.

``rand`` and ``randomSplit`` depend on partitioning even with a fixed seed. Hashing the key gives
stable results across runs and clusters, after executor loss, and as the table grows.
"""

import math
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import concat, conv, get, lit, md5, substring

from claimscope import policy
from claimscope.functions.columns import ColumnOrName, array_literal, as_column

NUM_BUCKETS = 10_000


def seeded_hash(key: ColumnOrName, seed: int | str = policy.SEED) -> Column:
    """Return the lowercase hex MD5 of ``<seed>:<key>``, or null for a null key."""
    return md5(concat(lit(f"{seed}:"), as_column(key).cast("string")))


def _hash_prefix(key: ColumnOrName, seed: int | str) -> Column:
    return conv(substring(seeded_hash(key, seed), 1, 8), 16, 10).cast("bigint")


def hash_fraction(key: ColumnOrName, seed: int | str = policy.SEED) -> Column:
    """Map the first 32 bits of the key's hash to [0, 1). The result is non-decreasing in the hash."""
    return _hash_prefix(key, seed) / 2**32


def hash_bucket(
    key: ColumnOrName, num_buckets: int = NUM_BUCKETS, seed: int | str = policy.SEED
) -> Column:
    """Map the first 32 bits of the key's hash to a bucket from 0 to ``num_buckets - 1``."""
    return (_hash_prefix(key, seed) % num_buckets).cast("int")


def assign_bucket_label(
    bucket: ColumnOrName, weights: Mapping[str, float], num_buckets: int = NUM_BUCKETS
) -> Column:
    """Map a bucket to a label, allocating bucket ranges in order and in proportion to ``weights``.

    Uses an array lookup instead of chained comparisons so that the bucket is evaluated only once per row.
    """
    total = sum(weights.values())
    if not 0 < total < math.inf or min(weights.values()) < 0:
        raise ValueError(
            f"Shares must not be negative and must add up to more than 0: {dict(weights)}"
        )
    upper_bounds = [
        math.floor(num_buckets * cumulative / total + 0.5)
        for cumulative in accumulate(weights.values())
    ]
    step = math.gcd(*upper_bounds)
    ranges = zip(weights, [0, *upper_bounds], upper_bounds)
    labels = [label for label, start, end in ranges for _ in range(start, end, step)]
    return get(array_literal(labels, "string"), (as_column(bucket) / step).cast("int"))
