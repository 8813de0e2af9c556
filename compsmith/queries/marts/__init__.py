"""Queries that publish the business marts."""

from pyspark.sql import DataFrame, SparkSession

from compsmith.jobs.gold import publish_mart, publish_marts
from compsmith.sources import tables
from compsmith.sources.lake import Lake


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and register all four marts, and return their union."""
    return publish_marts(Lake.scratch(spark, data_dir))


def gold_industry_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the benchmark mart: EV/EBITDA and EV/Revenue for each industry and size bracket."""
    return publish_mart(Lake.scratch(spark, data_dir), tables.BENCHMARK_MART)


def gold_valuation_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the trend mart: each industry's yearly multiples and year-over-year change."""
    return publish_mart(Lake.scratch(spark, data_dir), tables.TREND_MART)


def gold_industry_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ranking mart: each industry's rank and percentile by EV/EBITDA within a year."""
    return publish_mart(Lake.scratch(spark, data_dir), tables.RANKING_MART)


def gold_ev_bracket_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the size mart: each bracket's EV/EBITDA premium over its industry's average."""
    return publish_mart(Lake.scratch(spark, data_dir), tables.SIZE_MART)
