"""Arithmetic and numeric parsing expressions that return null instead of raising."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, try_divide, when, zeroifnull

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_NUMBER_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_COMPARISON_DECIMALS = 9


def percent_change(value: Column, base: Column) -> Column:
    """Return the percent change from ``base`` to ``value``; null if ``base`` is null or zero."""
    return try_divide(value - base, base) * 100


def percentile_from_top(greater_count: Column, group_size: Column) -> Column:
    """Return the percentile rank of a row exceeded by ``greater_count`` of ``group_size`` rows.

    The top row, or the only row in its group, scores 100; the bottom row scores 0.
    """
    return 100 - zeroifnull(try_divide(greater_count, group_size - 1)) * 100


def weighted_mean(value: Column, weight: Column) -> Column:
    """Aggregate non-null values into a weighted mean; null if their total weight is zero."""
    return try_divide(F.sum(value * weight), F.sum(when(value.isNotNull(), weight)))


def round_for_comparison(value: Column) -> Column:
    """Round a computed double so that floating-point error does not affect equality or ties."""
    return F.round(value, _COMPARISON_DECIMALS)


def parse_integer(text: Column) -> Column:
    """Parse an optionally signed string of digits as an integer, or return null."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def parse_number(text: Column) -> Column:
    """Parse ``text`` as a finite double, or return null.

    A plain cast would also accept ``NaN``, ``Infinity`` and ``1.5f``.
    """
    number = text.try_cast("double")
    return when(text.rlike(_NUMBER_PATTERN) & (F.abs(number) < math.inf), number)


def parse_count(text: Column) -> Column:
    """Parse a whole number in integer, decimal or scientific notation, or return null."""
    number = parse_number(text)
    return coalesce(parse_integer(text), when(number % 1 == 0, number.try_cast("int")))
