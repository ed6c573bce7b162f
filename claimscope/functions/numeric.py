"""Predicates and aggregates for doubles that may be null, NaN or infinite.

Spark orders NaN above every number, so ``cost > 0`` alone does not filter it out. These predicates never return
null, so they are safe to negate, and use range comparisons, so they can be pushed down to the Parquet scan.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, try_divide, when

from claimscope.functions.columns import ColumnOrName, as_column, quoted


def is_finite(value: ColumnOrName) -> Column:
    value = as_column(value)
    return value.isNotNull() & (value > -math.inf) & (value < math.inf)


def is_positive(value: ColumnOrName) -> Column:
    """Return true for finite values greater than zero."""
    value = as_column(value)
    return value.isNotNull() & (value > 0) & (value < math.inf)


def is_fraction(value: ColumnOrName) -> Column:
    """Return true for values in [0, 1)."""
    value = as_column(value)
    return value.isNotNull() & (value >= 0) & (value < 1)


def finite_or_null(value: ColumnOrName) -> Column:
    return when(is_finite(value), as_column(value))


def finite_or_null_sql(name: str) -> str:
    """Return the SQL equivalent of ``finite_or_null`` for any column that can be cast to double."""
    return (
        f"if(abs(double({quoted(name)})) < double('inf'), double({quoted(name)}), NULL)"
    )


def positive_or_null(value: ColumnOrName) -> Column:
    return when(is_positive(value), as_column(value))


def sum_or_zero(value: ColumnOrName) -> Column:
    return coalesce(F.sum(value), lit(0.0))


def weighted_mean(value: ColumnOrName, weight: ColumnOrName) -> Column:
    return try_divide(F.sum(as_column(value) * as_column(weight)), F.sum(weight))


def integer_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Perform integer division that stays exact beyond a double's 53-bit precision."""
    return call_function("div", as_column(dividend), lit(divisor))


def floor_to_multiple(value: ColumnOrName, width: int) -> Column:
    """Round an integer down to a multiple of ``width``. Returns null for null or negative input."""
    value = as_column(value)
    return when(value >= 0, value - value % width)
