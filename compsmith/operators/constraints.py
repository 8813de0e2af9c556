"""Data quality checks for database-style constraints, which file storage does not enforce."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    length,
    lit,
    struct,
    when,
)

from compsmith.scratch import materialize


class ColumnCheck(NamedTuple):
    """A single-column constraint; ``broken`` is true for rows that violate it."""

    column: str
    check_type: str
    broken: Column


def not_null(column: str) -> ColumnCheck:
    """Require a non-null value. This is the only check that nulls violate."""
    return ColumnCheck(column, "not_null", col(column).isNull())


def max_length(column: str, limit: int) -> ColumnCheck:
    """Require a string of at most ``limit`` code points, including trailing spaces."""
    return ColumnCheck(column, "max_length", length(column) > limit)


def allowed_values(column: str, values: Sequence[str]) -> ColumnCheck:
    """Require an exact match with one of ``values``."""
    return ColumnCheck(column, "allowed_values", ~col(column).isin(*values))


def fits_type(column: str, data_type: str) -> ColumnCheck:
    """Require a value that can be cast to ``data_type``."""
    value = col(column)
    return ColumnCheck(
        column, "fits_type", value.isNotNull() & value.try_cast(data_type).isNull()
    )


def count_violations(df: DataFrame, checks: Sequence[ColumnCheck]) -> DataFrame:
    """Count the rows checked and the violations for each check in a single scan."""
    results = (
        struct(
            lit(check.column).alias("column_name"),
            lit(check.check_type).alias("check_type"),
            count("*").alias("rows_checked"),
            count_if(check.broken).alias("violations"),
        )
        for check in checks
    )
    return df.agg(array(*results).alias("_results")).select(inline("_results"))


def describe_violations(checks: Sequence[ColumnCheck]) -> Column:
    """Return a row's violations as comma-separated ``column:check`` pairs, or an empty string."""
    return concat_ws(
        ",",
        *(when(check.broken, f"{check.column}:{check.check_type}") for check in checks),
    )


def count_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Return one row per key, with its row count in ``rows``."""
    return df.groupBy(*keys).agg(count("*").alias("rows"))


def find_duplicate_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Return the keys that violate a unique constraint, with their row counts in ``rows``."""
    return count_by_key(df, *keys).filter(col("rows") > 1)


def count_references(df: DataFrame, keys: Sequence[str]) -> dict[str, DataFrame]:
    """Count the ``rows`` per non-null value of each foreign key in a single scan.

    All keys must have the same type. The counts are eagerly materialized in scratch space.
    """
    references_df = df.unpivot([], list(keys), "column", "value").filter(
        col("value").isNotNull()
    )
    counts_df = materialize(count_by_key(references_df, "column", "value"))
    return {
        key: counts_df.filter(col("column") == key).select(
            col("value").alias(key), "rows"
        )
        for key in keys
    }


def find_orphan_keys(
    reference_counts: Mapping[str, DataFrame], parent_df: DataFrame, key: str
) -> DataFrame:
    """Return the ``count_references`` rows for ``key`` that have no match in ``parent_df``."""
    return reference_counts[key].join(parent_df, key, "left_anti")
