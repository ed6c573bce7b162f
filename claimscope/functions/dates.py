"""Calendar expressions for date and ``TIMESTAMP_NTZ`` columns, which are independent of the time zone."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import current_date, date_sub, expr, lit, weekday, when

from claimscope import policy
from claimscope.functions.columns import ColumnOrName, as_column, quoted
from claimscope.functions.numeric import integer_divide

_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def weekend_flag_sql(
    date_col: str, weekend_days: Sequence[int] = policy.WEEKEND_DAYS
) -> str:
    """Build a 0/1 weekend flag (0 for null dates). Returns SQL text so that a model can persist it."""
    return _flag_sql(f"dayofweek({quoted(date_col)})", weekend_days)


def winter_flag_sql(
    date_col: str, winter_months: Sequence[int] = policy.WINTER_MONTHS
) -> str:
    """Return SQL for a 0/1 winter flag (0 for null dates)."""
    return _flag_sql(f"month({quoted(date_col)})", winter_months)


def _flag_sql(date_part_sql: str, values: Sequence[int]) -> str:
    return f"if({date_part_sql} IN ({', '.join(map(str, values)) or 'NULL'}), 1, 0)"


def week_start(date_col: ColumnOrName) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(date_col, weekday(date_col))


def valuation_date(as_of: date | None) -> Column:
    """Return the reference date for age calculations: ``as_of``, or the current date if it is None."""
    return current_date() if as_of is None else lit(as_of)


def book_start_date(as_of: date, days: int = policy.BOOK_DAYS) -> date:
    """Return the start of the period of ``days`` days ending on ``as_of``, inclusive."""
    return as_of - timedelta(days=days - 1)


def in_book_period(
    date_col: ColumnOrName, as_of: date, days: int = policy.BOOK_DAYS
) -> Column:
    return as_column(date_col).between(book_start_date(as_of, days), as_of)


def subtract_days(
    date_col: ColumnOrName, days_back: ColumnOrName, limit: int = policy.BOOK_DAYS
) -> Column:
    """Subtract a per-row number of days from a date. Returns null unless ``0 <= days_back < limit``."""
    days_back = as_column(days_back)
    return when(days_back.between(0, limit - 1), date_sub(date_col, days_back))


def to_microseconds(timestamp: ColumnOrName) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` to microseconds since 0001-01-01, regardless of the session time zone."""
    return integer_divide(
        as_column(timestamp) - expr(_ORIGIN), lit(timedelta(microseconds=1))
    )


def from_microseconds(micros: Column) -> Column:
    return expr(_ORIGIN) + lit(timedelta(microseconds=1)) * micros
