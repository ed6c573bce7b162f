"""Exact sets of integer IDs in plain SQL, stored as one row with a 64-bit bitmap per bucket of 64 consecutive IDs.

Nearby IDs share a row, so a set never has more rows than IDs. Null IDs are never members of a set.
"""


def bitmap_bucket_sql(key: str) -> str:
    """Return SQL for an ID's bitmap bucket, used as the grouping or join key."""
    return f"shiftright(bigint({key}), 6)"


def bitmap_agg_sql(key: str) -> str:
    """Return SQL that aggregates a bucket's IDs into a bitmap, whose ``bit_count`` is the distinct count."""
    return f"bit_or({_bit_sql(key)})"


def bitmap_contains_sql(key: str, bitmap: str) -> str:
    """Return SQL that checks whether an ID is set in its bucket's bitmap."""
    return f"({bitmap} & {_bit_sql(key)}) != 0"


def _bit_sql(key: str) -> str:
    return f"shiftleft(1L, int({key} & 63))"
