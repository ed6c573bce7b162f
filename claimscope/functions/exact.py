"""Fixed-point summation of doubles, so values can be retracted without rounding error.

A finite double is an integer multiple of a power-of-two unit that depends on its magnitude. Integer sums are
exact, so a running total keeps one sum per ``unit_exponent`` and rounds only when it is read.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, greatest, lit, log2

from claimscope.functions.columns import ColumnOrName

# A double has 53 significant bits, and the logarithm may be off by one near a power of two.
_BITS = 54
_MIN_EXPONENT = -1074


def unit_exponent(value: ColumnOrName) -> Column:
    """Return the base-2 exponent of a finite value's fixed-point unit."""
    return greatest(floor(log2(F.abs(value))) - _BITS, lit(_MIN_EXPONENT)).cast("int")


def units(value: Column) -> Column:
    return (
        (value / F.pow(2.0, unit_exponent(value))).cast("bigint").cast("decimal(38,0)")
    )


def from_fixed_point(unit_count: Column, exponent: Column) -> Column:
    return unit_count.cast("double") * F.pow(2.0, exponent)
