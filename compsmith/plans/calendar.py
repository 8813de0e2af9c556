"""Ingestion date filters and subqueries. The number of distinct dates is inherently small."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, collect_list, sort_array

from compsmith.operators.rows import literal_rows


def filter_by_date(df: DataFrame, ingestion_date: date | None) -> DataFrame:
    """Return the rows for ``ingestion_date``, or all rows if it is ``None``."""
    return (
        df
        if ingestion_date is None
        else df.filter(col("ingestion_date") == ingestion_date)
    )


def filter_by_date_range(df: DataFrame, start: date, end: date) -> DataFrame:
    """Filter to an inclusive ingestion date range; ``date.min`` and ``date.max`` are allowed."""
    return df.filter(col("ingestion_date").between(start.isoformat(), end.isoformat()))


def filter_by_matching_dates(df: DataFrame, other_df: DataFrame) -> DataFrame:
    """Keep the ingestion dates found in ``other_df``, using a filter to allow partition pruning."""
    return df.filter(
        array_contains(ingestion_dates_subquery(other_df), col("ingestion_date"))
    )


def get_report_dates(df: DataFrame, ingestion_date: date | None = None) -> DataFrame:
    """Return ``ingestion_date`` if given, even if it has no rows, or else every date in ``df``."""
    if ingestion_date is None:
        return df.select("ingestion_date").distinct()
    return literal_rows(
        df.sparkSession, {"ingestion_date": "date"}, [(ingestion_date,)]
    )


def ingestion_dates_subquery(df: DataFrame) -> Column:
    """Return the sorted array of distinct ingestion dates as a scalar subquery."""
    return get_report_dates(df).agg(sort_array(collect_list("ingestion_date"))).scalar()


def latest_date_subquery(df: DataFrame) -> Column:
    """Return the latest ingestion date as a scalar subquery."""
    return df.agg(F.max("ingestion_date")).scalar()
