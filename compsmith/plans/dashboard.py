"""Datasets for the four pages of the executive dashboard.

Every dataset is grouped by metric, so a single filter switches the dashboard between EV/EBITDA and
EV/Revenue. Bracket and yearly cells describe the same deals, so they are never aggregated together.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, try_divide, zeroifnull

from compsmith.functions.numbers import round_for_comparison, percent_change
from compsmith.operators.ordering import with_rank
from compsmith.plans.star import Dimensions, deduplicate_facts
from compsmith.plans.views import join_fact_dimensions

_GROUP_COLUMNS = ("metric_name", "industry_group")


def build_benchmarks(fact: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Build the base dataset: deduplicated facts with a non-null median and dimension labels."""
    return (
        join_fact_dimensions(deduplicate_facts(fact), dimensions)
        .filter(col("median_value").isNotNull())
        .select(
            "metric_name",
            "industry_group",
            "sub_vertical",
            "ev_bracket",
            "bracket_order",
            "year",
            "median_value",
            "deal_count",
        )
    )


def overview(benchmarks: DataFrame) -> DataFrame:
    """Aggregate KPIs per industry group, plus a market-wide total with a null group."""
    return (
        _filter_bracket_benchmarks(benchmarks)
        .groupingSets([list(_GROUP_COLUMNS), ["metric_name"]], *_GROUP_COLUMNS)
        .agg(*_kpi_aggregates(), count_distinct("sub_vertical").alias("industries"))
    )


def industry_benchmarking(benchmarks: DataFrame) -> DataFrame:
    """Aggregate KPIs per industry across brackets and rank by mean multiple within each group."""
    industry_kpis = (
        _filter_bracket_benchmarks(benchmarks)
        .groupBy(*_GROUP_COLUMNS, "sub_vertical")
        .agg(*_kpi_aggregates())
    )
    return with_rank(
        industry_kpis,
        round_for_comparison(col("avg_multiple")),
        _GROUP_COLUMNS,
        descending=True,
    )


def valuation_trends(benchmarks: DataFrame) -> DataFrame:
    """Aggregate KPIs per group and year, with the year-over-year change in the mean multiple."""
    prior_year_window = (
        Window.partitionBy(*_GROUP_COLUMNS).orderBy("year").rangeBetween(-1, -1)
    )
    avg_multiple = col("avg_multiple")
    return (
        benchmarks.filter(col("year").isNotNull())
        .groupBy(*_GROUP_COLUMNS, "year")
        .agg(*_kpi_aggregates())
        .withColumn(
            "yoy_change_pct",
            percent_change(avg_multiple, F.max(avg_multiple).over(prior_year_window)),
        )
    )


def deal_market(benchmarks: DataFrame) -> DataFrame:
    """Aggregate KPIs per group and size bracket, with the bracket's share of the group's deals."""
    group_deals = F.sum("deals").over(Window.partitionBy(*_GROUP_COLUMNS))
    return (
        _filter_bracket_benchmarks(benchmarks)
        .groupBy(*_GROUP_COLUMNS, "ev_bracket", "bracket_order")
        .agg(*_kpi_aggregates())
        .withColumn("deal_share_pct", try_divide("deals", group_deals) * 100)
    )


def _filter_bracket_benchmarks(benchmarks: DataFrame) -> DataFrame:
    return benchmarks.filter(col("ev_bracket").isNotNull())


def _kpi_aggregates() -> list[Column]:
    median = col("median_value")
    deal_count = col("deal_count")
    return [
        count("*").alias("benchmarks"),
        zeroifnull(F.sum(deal_count)).alias("deals"),
        (F.sum(median).cast("double") / count("*")).alias("avg_multiple"),
        try_divide(F.sum(median * deal_count).cast("double"), F.sum(deal_count)).alias(
            "weighted_multiple"
        ),
    ]
