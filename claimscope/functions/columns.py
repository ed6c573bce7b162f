"""Helpers for building column expressions."""

import json
import operator
import re
from collections.abc import Iterable
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, col, from_json, lit, when

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Backtick-quote a column name so that special characters are safe in SQL and ``col``."""
    return "`" + name.replace("`", "``") + "`"


def sanitize_name(name: str) -> str:
    """Replace special characters with hex code points, so the name needs no quoting after an underscore prefix."""
    return re.sub("[^0-9A-Za-z_]", lambda match: f"_{ord(match[0]):x}_", name)


def array_literal(values: Iterable[Any], element_type: str) -> Column:
    """Build an array literal. Unlike ``lit``, this sends all elements to the JVM in a single call."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def first_match(cases: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Return the value of the first case whose condition is true. Null conditions count as false."""
    case_expr = None
    for condition, value in cases:
        case_expr = (
            when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return lit(default) if case_expr is None else case_expr.otherwise(default)


def true_condition_names(conditions: dict[str, Column]) -> Column:
    """Return an array of the names of all true conditions, such as a row's failed checks."""
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))
