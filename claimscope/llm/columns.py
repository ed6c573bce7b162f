"""Text column expressions and helpers for adding result columns without affecting other columns."""

import string
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    crc32,
    explode,
    lit,
    regexp_extract_all,
    sequence,
    size,
    transform,
    translate,
    when,
)

from claimscope.functions.columns import ColumnOrName, as_column

# One or more characters other than space, tab, line feed, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: ColumnOrName) -> Column:
    return coalesce(as_column(text), lit(""))


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase only A-Z, so the result is independent of locale and Unicode version."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words(text: ColumnOrName, pattern: str = WORD) -> Column:
    """Tokenize text into an ordered array of words. Null text gives an empty array."""
    return regexp_extract_all(null_to_empty(text), lit(pattern), 0)


def word_count(text: ColumnOrName) -> Column:
    return size(words(text)).cast("long")


def index_range(count: Column) -> Column:
    """Return the integers in ``[0, count)``. An unguarded ``sequence`` would count down for an empty range."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``func``.

    Otherwise, an expression referenced inside a ``transform`` or ``filter`` lambda is re-evaluated
    for every element, which is quadratic in the text length.
    """
    return transform(array(value), func)[0]


def private_name(label: str) -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{label}_{uuid.uuid4().hex[:12]}"


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing any columns with the same names.

    Passing the struct through ``explode`` blocks predicate pushdown on its fields, so Spark does not
    re-evaluate the struct for each filter.
    """
    temp_col = private_name("fields")
    expanded = df.withColumn(temp_col, explode(array(struct_col)))
    return (
        expanded.drop(*expanded.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def in_fold(key: ColumnOrName, n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the key as a string, modulo ``n_folds``, equals ``fold``. False for null keys."""
    return (crc32(as_column(key).cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )
