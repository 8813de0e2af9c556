"""Like-for-like trends. A *series* is the yearly canonical cells for one industry and metric."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, log, try_divide, when

from compsmith.domain import BASE_YEAR
from compsmith.functions.numbers import percent_change, weighted_mean

_SERIES_KEY = ("sub_vertical", "metric_type")
_MIN_YEARS_TO_FIT = 3


def build_indexed_trend(cells: DataFrame, base_year: int = BASE_YEAR) -> DataFrame:
    """Return each yearly cell with its year-over-year change and its index (``base_year`` = 100)."""
    year = col("source_year")
    median = col("median_multiple")
    series_window = Window.partitionBy(*_SERIES_KEY).orderBy(year)
    full_series_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prior_median = F.max(median).over(series_window.rangeBetween(-1, -1))
    base_median = F.max(when(year == base_year, median)).over(full_series_window)
    return cells.filter(year.isNotNull()).select(
        *_SERIES_KEY,
        year.alias("year"),
        median,
        prior_median.alias("prior_year_median"),
        percent_change(median, prior_median).alias("yoy_change_pct"),
        (try_divide(median, base_median) * 100).alias(f"index_{base_year}"),
    )


def forecast_next_year(cells: DataFrame) -> DataFrame:
    """Estimate annual growth and next year's multiple for each series with at least three years.

    Fits a linear trend to the log medians using least squares weighted by deal count.
    """
    year = col("source_year")
    # Offset years by BASE_YEAR to keep the sums of squares small and avoid catastrophic cancellation.
    x = (year - BASE_YEAR).cast("double")
    y = log("median_multiple")

    def weighted_avg(value: Column) -> Column:
        return weighted_mean(value, col("deal_count"))

    slope = try_divide(
        weighted_avg(x * y) - weighted_avg(x) * weighted_avg(y),
        weighted_avg(x * x) - weighted_avg(x) * weighted_avg(x),
    )
    regression_df = (
        cells.filter(year.isNotNull())
        .groupBy(*_SERIES_KEY)
        .agg(
            count("*").cast("int").alias("years"),
            (F.max(year) + 1).alias("forecast_year"),
            when(F.min(y) == F.max(y), 0.0).otherwise(slope).alias("slope"),
            weighted_avg(y).alias("level"),
            (F.max(x) + 1 - weighted_avg(x)).alias("years_ahead"),
        )
    )
    return regression_df.filter(col("years") >= _MIN_YEARS_TO_FIT).select(
        *_SERIES_KEY,
        "years",
        exp("slope").alias("growth_factor"),
        "forecast_year",
        exp(col("level") + col("slope") * col("years_ahead")).alias(
            "forecast_multiple"
        ),
    )
