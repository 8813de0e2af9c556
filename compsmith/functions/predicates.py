"""Predicates for row-level validation rules.

Logic is three-valued: comparing a null gives null, and a conjunction is false if any operand is
false, else null if any is null. A row passes only if the predicate is true.
"""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import col


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(operator.or_, conditions)


def is_false_or_null(condition: Column) -> Column:
    """Return true where the condition is false or null."""
    return ~condition.eqNullSafe(True)


def all_positive(columns: Sequence[str]) -> Column:
    """Check that every column is greater than zero."""
    return all_of(col(column) > 0 for column in columns)


def is_non_decreasing(columns: Sequence[str]) -> Column:
    """Check that each column is less than or equal to the next."""
    return all_of(col(lower) <= col(upper) for lower, upper in pairwise(columns))


def has_required_columns(
    type_col: str, required_columns: Mapping[str, Sequence[str]]
) -> Column:
    """Check that the columns required for the row's type are non-null; false for unknown types."""
    return _condition_by_kind(
        type_col,
        {
            value: all_of(col(column).isNotNull() for column in columns)
            for value, columns in required_columns.items()
        },
    )


def within_bounds(
    column: str, type_col: str, bounds: Mapping[str, tuple[float, float]]
) -> Column:
    """Check ``column`` against the inclusive bounds for the row's type; false for unknown types."""
    return _condition_by_kind(
        type_col,
        {value: col(column).between(*limits) for value, limits in bounds.items()},
    )


def _condition_by_kind(type_col: str, conditions: Mapping[str, Column]) -> Column:
    return any_of(
        col(type_col).eqNullSafe(value) & condition
        for value, condition in conditions.items()
    )
