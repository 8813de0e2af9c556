"""Analytical queries for the business questions: rankings and the effect of size on valuation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_if,
    lag,
    max_by,
    min_by,
    sqrt,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import DoubleType

from compsmith.domain import BASE_YEAR, EBITDA
from compsmith.functions.numbers import round_for_comparison
from compsmith.operators.ordering import exact_quantiles, sort_balanced, with_rank
from compsmith.plans.views import INDUSTRY_LABEL_COLUMNS
from compsmith.scratch import materialize

# The 95% margin of error of a median is approximately this factor * IQR / sqrt(sample size)
# (McGill, Tukey and Larsen, "Variations of Box Plots", 1978).
_MARGIN_OF_ERROR_FACTOR = 1.57


def rank_by_column(view_df: DataFrame, column: str, descending: bool) -> DataFrame:
    """Rank and sort all rows of a view by ``column``. Nulls sort last and have a null rank.

    For a top-k report, follow this with ``limit(k)``.
    """
    is_double = view_df.schema[column].dataType == DoubleType()
    sort_key = round_for_comparison(col(column)) if is_double else col(column)
    ranked_df = with_rank(materialize(view_df), sort_key, descending=descending)
    return sort_balanced(
        ranked_df.select("rank", *view_df.columns), asc_nulls_last("rank")
    )


def filter_trend_since(
    trend_summary_df: DataFrame, start_year: int = BASE_YEAR
) -> DataFrame:
    """Return the trend view from ``start_year`` onward; that year keeps its year-over-year change."""
    return sort_balanced(
        trend_summary_df.filter(col("year") >= start_year), "sub_vertical", "year"
    )


def average_by_bracket(bracket_means_df: DataFrame, metric: str = EBITDA) -> DataFrame:
    """Compute the mean multiple per bracket, smallest bracket first, weighting industries equally."""
    return (
        bracket_means_df.filter(col("metric_code") == metric)
        .groupBy("ev_bracket", "bracket_order")
        .agg(avg("avg_median").alias("overall_avg"))
        .orderBy("bracket_order", "ev_bracket")
    )


def detect_size_patterns(
    bracket_means_df: DataFrame, metric: str = EBITDA
) -> DataFrame:
    """Classify multiples as rising, falling or mixed with size, per industry with two or more brackets."""
    mean = col("avg_median")
    bracket_sort_key = struct("bracket_order", "ev_bracket_key")
    size_window = Window.partitionBy(*INDUSTRY_LABEL_COLUMNS).orderBy(bracket_sort_key)
    step_count = count("*") - 1
    steps_up = count_if(col("step") > 0)
    steps_down = count_if(col("step") < 0)
    pattern = (
        when(steps_up == step_count, "rising")
        .when(steps_down == step_count, "falling")
        .otherwise("mixed")
    )
    return (
        bracket_means_df.filter(col("metric_code") == metric)
        .withColumn(
            "step",
            round_for_comparison(mean)
            - round_for_comparison(lag(mean).over(size_window)),
        )
        .groupBy(*INDUSTRY_LABEL_COLUMNS)
        .agg(
            count("*").cast("int").alias("brackets"),
            steps_up.cast("int").alias("steps_up"),
            steps_down.cast("int").alias("steps_down"),
            pattern.alias("pattern"),
            try_divide(
                max_by(mean, bracket_sort_key), min_by(mean, bracket_sort_key)
            ).alias("top_to_bottom_ratio"),
        )
        .filter(col("brackets") >= 2)
    )


def confidence_by_sample_size(cells: DataFrame) -> DataFrame:
    """Compute the median relative spread and margin of error per metric and deal count band."""
    deal_count = col("deal_count")
    deal_band = (
        when(deal_count < 20, "under_20")
        .when(deal_count < 50, "20_49")
        .when(deal_count < 100, "50_99")
        .otherwise("100_plus")
    )
    spread = try_divide(col("p75") - col("p25"), col("median_multiple"))
    margin = try_divide(_MARGIN_OF_ERROR_FACTOR * spread, sqrt(deal_count))
    measures = {"median_relative_spread": spread, "median_relative_margin": margin}
    banded_df = cells.withColumns({"deal_band": deal_band, **measures})

    group_columns = ["metric_type", "deal_band"]
    band_sizes_df = banded_df.groupBy(group_columns).agg(
        count("*").alias("cells"), avg(deal_count).alias("avg_deal_count")
    )
    unpivoted_df = banded_df.unpivot(group_columns, list(measures), "measure", "value")
    medians_df = exact_quantiles(
        unpivoted_df, col("value"), [*group_columns, "measure"], {"median": 0.5}
    )
    pivoted_df = (
        medians_df.groupBy(group_columns).pivot("measure", list(measures)).max("median")
    )
    return band_sizes_df.join(pivoted_df, group_columns, "left")
