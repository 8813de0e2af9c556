"""Market analysis queries: industry groups, trends, confidence, and fitted models."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from compsmith.jobs.model_scores import report_scores
from compsmith.jobs.runs import Run
from compsmith.models.ebitda_estimate import estimate_ebitda, evaluate_estimates
from compsmith.models.group_classifier import predict_groups, prediction_accuracy
from compsmith.models.peer_clusters import cluster_industries
from compsmith.models.year_index import year_index
from compsmith.plans import industry_groups, sketches, trends
from compsmith.plans.lookups import build_industry_lookup
from compsmith.plans.questions import confidence_by_sample_size
from compsmith.sources.lake import Lake
from compsmith.sources.tables import (
    CANONICAL_CELLS,
    DIM_INDUSTRY,
    INDUSTRIES,
    STAGED_CELLS,
)

_QUARTER_ENDS = (
    date(2025, 6, 30),
    date(2025, 9, 30),
    date(2025, 12, 31),
    date(2026, 3, 31),
)


def industry_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each staged industry into a group by keyword, and overwrite the industry table."""
    lake = Lake.scratch(spark, data_dir)
    return lake.replace(INDUSTRIES, build_industry_lookup(lake.read(STAGED_CELLS)))


def classification_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return industries whose keyword-based group is ambiguous or differs from the dimension's."""
    return industry_groups.find_suspect_classifications(
        _read_dim_industry(spark, data_dir)
    )


def reclassification_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize industry reclassifications between groups by month."""
    return industry_groups.summarize_reclassifications(
        _read_dim_industry(spark, data_dir)
    )


def group_benchmark_as_of(
    spark: SparkSession, data_dir: str, days: Sequence[date] = _QUARTER_ENDS
) -> DataFrame:
    """Restate current EV/EBITDA benchmarks under past groupings to isolate reclassification."""
    cells_df = _read_canonical_cells(spark, data_dir)
    industries_df = _read_dim_industry(spark, data_dir)
    return industry_groups.restate_group_benchmarks(cells_df, industries_df, days)


def peer_outlier_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return benchmarks that pass the range rule but are outliers within their industry group."""
    return industry_groups.find_peer_outliers(
        _read_canonical_cells(spark, data_dir), _read_dim_industry(spark, data_dir)
    )


def market_overview_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate multiples and deal counts by industry group and bracket or year, with subtotals."""
    return industry_groups.build_market_overview(
        _read_canonical_cells(spark, data_dir), _read_dim_industry(spark, data_dir)
    )


def sample_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute spread and margin of error by sample size (number of deals)."""
    return confidence_by_sample_size(_read_canonical_cells(spark, data_dir))


def approx_industry_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each benchmark's cross-industry percentile to within one point, without a sort."""
    return sketches.estimate_cohort_percentiles(_read_canonical_cells(spark, data_dir))


def trend_by_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly trends separately for each metric, indexed to 2018."""
    return trends.build_indexed_trend(_read_canonical_cells(spark, data_dir))


def multiple_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each industry's multi-year growth, and forecast its multiple one year ahead."""
    return trends.forecast_next_year(_read_canonical_cells(spark, data_dir))


def mix_adjusted_year_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an index of market multiples since 2018, adjusted for each year's industry mix."""
    return year_index(_read_canonical_cells(spark, data_dir))


def estimate_missing_ebitda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate EV/EBITDA from EV/Revenue; the held-out error is reported in ``model_scores``."""
    lake = Lake.scratch(spark, data_dir)
    estimates_df = estimate_ebitda(lake.read(CANONICAL_CELLS), lake.read(DIM_INDUSTRY))
    report_scores(lake, Run(), "ebitda_estimate", evaluate_estimates(estimates_df))
    return estimates_df


def learned_industry_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each industry's group; the held-out accuracy is reported in ``model_scores``."""
    lake = Lake.scratch(spark, data_dir)
    predictions_df = predict_groups(lake.read(STAGED_CELLS), lake.read(DIM_INDUSTRY))
    report_scores(lake, Run(), "group_classifier", prediction_accuracy(predictions_df))
    return predictions_df


def industry_peer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group industries into eight peer clusters with similar valuations."""
    return cluster_industries(_read_canonical_cells(spark, data_dir))


def _read_canonical_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return Lake(spark, data_dir).read(CANONICAL_CELLS)


def _read_dim_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    return Lake(spark, data_dir).read(DIM_INDUSTRY)
