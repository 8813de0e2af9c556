"""Serving views over the star schema. Only current industries are included, and nothing is rounded.

The fact table stores most cells once per mart, and the views count every input row; pass
``deduplicate_facts(fact)`` to count each cell once. Facts are pre-aggregated by surrogate key
before joining the industry dimension, so an industry with many facts does not skew the join.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, floor, struct, when, zeroifnull

from compsmith.domain import EBITDA
from compsmith.functions.numbers import percent_change
from compsmith.operators.ordering import with_previous
from compsmith.operators.rows import repeat_rows
from compsmith.plans.star import Dimensions, get_current_industries, deduplicate_facts
from compsmith.sources.tables import BENCHMARK_MART, TREND_MART

INDUSTRY_LABEL_COLUMNS = ("sub_vertical", "industry_group")


def industry_summary(
    fact: DataFrame, dimensions: Dimensions, metric: str = EBITDA
) -> DataFrame:
    """Return the mean, range and spread of each industry's medians across brackets and years."""
    return (
        _compute_industry_statistics(
            fact, dimensions, total_deal_count=col("deal_count")
        )
        .filter(col("metric_code") == metric)
        .drop("metric_code")
        .withColumnsRenamed(
            {
                name: f"{name}_{metric}"
                for name in ("avg_median", "min_median", "max_median")
            }
        )
    )


def industry_summary_by_metric(fact: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return the industry summary for every metric, using deduplicated facts.

    Bracket and yearly deal counts are reported separately, since both cover the same deals.
    """

    def deal_count_for_mart(mart_name: str) -> Column:
        return zeroifnull(
            when(col("source_gold_table") == mart_name, col("deal_count"))
        )

    return _compute_industry_statistics(
        deduplicate_facts(fact),
        dimensions,
        bracket_deal_count=deal_count_for_mart(BENCHMARK_MART.name),
        yearly_deal_count=deal_count_for_mart(TREND_MART.name),
    )


def compute_bracket_means(fact: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Compute ``avg_median`` per metric, industry and known bracket, partitioned by industry."""
    return (
        _aggregate_median_sums(fact, dimensions, ["ev_bracket_key"])
        .join(dimensions.bracket, "ev_bracket_key")
        .repartition("sub_vertical")
        .groupBy(
            "metric_code",
            *INDUSTRY_LABEL_COLUMNS,
            "ev_bracket_key",
            "ev_bracket",
            "bracket_order",
        )
        .agg(_mean_median().alias("avg_median"))
    )


def size_summary(
    fact: DataFrame, dimensions: Dimensions, metric: str = EBITDA
) -> DataFrame:
    """Return each bracket's mean median and premium over its industry's cross-bracket average."""
    return (
        _compute_size_premiums(fact, dimensions)
        .filter(col("metric_code") == metric)
        .drop("metric_code")
        .withColumnsRenamed(
            {
                "avg_median": f"avg_median_{metric}",
                "cross_bracket_avg": "industry_cross_bracket_avg",
                "premium_pct": "valuation_premium_pct",
            }
        )
    )


def size_summary_by_metric(fact: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return the size summary for every metric, using only facts from the benchmark mart."""
    return _compute_size_premiums(
        fact.filter(col("source_gold_table") == BENCHMARK_MART.name), dimensions
    )


def trend_summary(
    fact: DataFrame, dimensions: Dimensions, metric: str = EBITDA
) -> DataFrame:
    """Return each yearly fact with its industry's previous median, ordered by year and median.

    The year-over-year change is null unless the previous fact is exactly one year older. For
    sorting, duplicate facts are collapsed into one row with a count, and each industry's rows are
    bucketed by year and the floor of the median.
    """
    median = col("median_value")
    year = col("calendar_year")
    yearly_medians_df = (
        _aggregate_median_sums(fact, dimensions, ["year_key", "median_value"])
        .filter(col("metric_code") == metric)
        .join(dimensions.year, "year_key")
        .select(*INDUSTRY_LABEL_COLUMNS, year, median, "facts")
    )
    bucket_key = struct(year, floor(median))
    sort_key = struct(year, median)
    lagged_df = with_previous(
        yearly_medians_df, ["sub_vertical"], ["median_value"], bucket_key, sort_key
    )

    is_first_copy = col("copy") == 0
    previous_median = col("previous.median_value")
    is_consecutive_year = is_first_copy & (col("previous.calendar_year") == year - 1)
    change_pct = percent_change(median.cast("double"), previous_median.cast("double"))
    return repeat_rows(lagged_df, times="facts", index="copy").select(
        *INDUSTRY_LABEL_COLUMNS,
        year.alias("year"),
        median.alias(f"median_{metric}"),
        when(is_first_copy, previous_median)
        .otherwise(median)
        .alias("prior_year_median"),
        when(is_consecutive_year, change_pct).alias("yoy_change_pct"),
    )


def join_fact_dimensions(fact: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Join facts to all four dimensions, keeping only current industries and known metrics."""
    return (
        fact.join(
            get_current_industries(dimensions.industry, "effective_from"),
            "industry_key",
        )
        .join(dimensions.metric, "metric_key")
        .join(dimensions.bracket, "ev_bracket_key", "left")
        .join(
            dimensions.year.withColumnRenamed("calendar_year", "year"),
            "year_key",
            "left",
        )
    )


def reliability_summary(fact: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return facts with a non-null deal count, along with their dimension labels and quartiles."""
    return join_fact_dimensions(
        fact.filter(col("deal_count").isNotNull()), dimensions
    ).select(
        *INDUSTRY_LABEL_COLUMNS,
        "ev_bracket",
        "year",
        "metric_name",
        "deal_count",
        "p25",
        "median_value",
        "p75",
        "source_gold_table",
    )


def _aggregate_median_sums(
    fact: DataFrame,
    dimensions: Dimensions,
    group_columns: list[str],
    *extra_aggs: Column,
) -> DataFrame:
    """Compute the count and exact sum of medians by metric, current industry and ``group_columns``."""
    return (
        fact.filter(col("median_value").isNotNull())
        .join(dimensions.metric, "metric_key")
        .groupBy("metric_code", "industry_key", *group_columns)
        .agg(
            F.count("*").alias("facts"),
            F.sum("median_value").alias("median_sum"),
            *extra_aggs,
        )
        .join(get_current_industries(dimensions.industry), "industry_key")
    )


def _mean_median() -> Column:
    """Return the mean aggregate, using decimal sums so it does not depend on partitioning."""
    return F.sum("median_sum").cast("double") / F.sum("facts")


def _compute_industry_statistics(
    fact: DataFrame, dimensions: Dimensions, **deal_counts: Column
) -> DataFrame:
    partial_agg_df = _aggregate_median_sums(
        fact,
        dimensions,
        [],
        F.min("median_value").alias("min_median"),
        F.max("median_value").alias("max_median"),
        *(F.sum(count).alias(name) for name, count in deal_counts.items()),
    )
    return partial_agg_df.groupBy("metric_code", *INDUSTRY_LABEL_COLUMNS).agg(
        _mean_median().alias("avg_median"),
        F.min("min_median").alias("min_median"),
        F.max("max_median").alias("max_median"),
        (F.max("max_median") - F.min("min_median")).alias("valuation_spread"),
        *(F.sum(name).alias(name) for name in deal_counts),
    )


def _compute_size_premiums(fact: DataFrame, dimensions: Dimensions) -> DataFrame:
    # Order the window so the floating-point mean is deterministic.
    industry_window = (
        Window.partitionBy("metric_code", *INDUSTRY_LABEL_COLUMNS)
        .orderBy("ev_bracket")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        compute_bracket_means(fact, dimensions)
        .drop("ev_bracket_key")
        .withColumn("cross_bracket_avg", avg("avg_median").over(industry_window))
        .withColumn(
            "premium_pct", percent_change(col("avg_median"), col("cross_bracket_avg"))
        )
    )
