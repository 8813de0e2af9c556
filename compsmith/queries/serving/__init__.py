"""Serving views and the business queries built on them."""

from pyspark.sql import DataFrame, SparkSession

from compsmith.jobs import serving
from compsmith.plans import questions, views
from compsmith.plans.questions import rank_by_column
from compsmith.plans.star import Dimensions
from compsmith.sources.lake import Lake


def industry_summary_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the view of each industry's average, range and spread of EV/EBITDA medians."""
    return serving.register_view(
        serving.INDUSTRY_VIEW, *_read_star_schema(spark, data_dir)
    )


def size_summary_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the view of each industry's EV/EBITDA by size, with the premium of each bracket."""
    return serving.register_view(serving.SIZE_VIEW, *_read_star_schema(spark, data_dir))


def trend_summary_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the view of each industry's yearly EV/EBITDA and its year-over-year change."""
    return serving.register_view(
        serving.TREND_VIEW, *_read_star_schema(spark, data_dir)
    )


def reliability_summary_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the view of every benchmark with its quartiles and deal count."""
    return serving.register_view(
        serving.RELIABILITY_VIEW, *_read_star_schema(spark, data_dir)
    )


def industry_summary_by_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the industry summary for each metric, deduplicating cells across marts."""
    return views.industry_summary_by_metric(*_read_star_schema(spark, data_dir))


def size_summary_by_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size premiums for each metric."""
    return views.size_summary_by_metric(*_read_star_schema(spark, data_dir))


def highest_multiples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank industries by average median EV/EBITDA, highest first."""
    summary_df = views.industry_summary(*_read_star_schema(spark, data_dir))
    return rank_by_column(summary_df, "avg_median_ev_ebitda", descending=True)


def lowest_multiples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank industries by average median EV/EBITDA, lowest first."""
    summary_df = views.industry_summary(*_read_star_schema(spark, data_dir))
    return rank_by_column(summary_df, "avg_median_ev_ebitda", descending=False)


def widest_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank industries by the spread (max minus min) of their EV/EBITDA medians, widest first."""
    summary_df = views.industry_summary(*_read_star_schema(spark, data_dir))
    return rank_by_column(summary_df, "valuation_spread", descending=True)


def multiple_by_bracket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average EV/EBITDA per bracket, ordered by company size."""
    return questions.average_by_bracket(
        views.compute_bracket_means(*_read_star_schema(spark, data_dir))
    )


def size_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether multiples consistently increase with company size in each industry."""
    return questions.detect_size_patterns(
        views.compute_bracket_means(*_read_star_schema(spark, data_dir))
    )


def strongest_size_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank industry and bracket pairs by size premium, highest first."""
    summary_df = views.size_summary(*_read_star_schema(spark, data_dir))
    return rank_by_column(summary_df, "valuation_premium_pct", descending=True)


def trend_since_2018(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the EV/EBITDA trend since 2018."""
    return questions.filter_trend_since(
        views.trend_summary(*_read_star_schema(spark, data_dir)), 2018
    )


def largest_increase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank industries by year-over-year change in EV/EBITDA, largest increase first."""
    summary_df = views.trend_summary(*_read_star_schema(spark, data_dir))
    return rank_by_column(summary_df, "yoy_change_pct", descending=True)


def largest_decline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank industries by year-over-year change in EV/EBITDA, largest decline first."""
    summary_df = views.trend_summary(*_read_star_schema(spark, data_dir))
    return rank_by_column(summary_df, "yoy_change_pct", descending=False)


def best_supported(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank benchmarks by disclosed deal count, highest first."""
    summary_df = views.reliability_summary(*_read_star_schema(spark, data_dir))
    return rank_by_column(summary_df, "deal_count", descending=True)


def thinnest_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank benchmarks by disclosed deal count, lowest first."""
    summary_df = views.reliability_summary(*_read_star_schema(spark, data_dir))
    return rank_by_column(summary_df, "deal_count", descending=False)


def dashboard_page_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the datasets for the four dashboard pages, and return their union."""
    return serving.refresh_dashboard(Lake.scratch(spark, data_dir))


def _read_star_schema(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Dimensions]:
    return serving.read_star(Lake(spark, data_dir))
