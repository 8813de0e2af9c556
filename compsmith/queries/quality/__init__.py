"""Data quality queries for the staged batches."""

from pyspark.sql import DataFrame, SparkSession

from compsmith.jobs.quality import check_quality, quarantine_invalid_rows
from compsmith.jobs.runs import Run
from compsmith.plans import quality, sketches
from compsmith.plans.integrity import check_column_constraints
from compsmith.plans.lookups import detect_bracket_drift
from compsmith.sources.lake import Lake
from compsmith.sources.tables import RUN_EVENTS, SOURCE_REGISTRY, STAGED_CELLS
from compsmith.streaming.cells import LIVE_SCORES, score_continuously
from compsmith.streaming.runner import await_queries, read_stream


def quality_flag_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every staged cell with its six quality flags and overall validation result."""
    return quality.flag_cells(_read_staged_cells(spark, data_dir))


def valid_staged_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged cells that pass all six quality rules and are eligible for merging."""
    return quality.get_valid_cells(_read_staged_cells(spark, data_dir))


def out_of_range_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged medians that fail the range rule, with their distance from the valid range."""
    return quality.find_out_of_range_rows(_read_staged_cells(spark, data_dir))


def data_quality_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the flagged cells, and add a scored report per batch to the quality history."""
    return check_quality(Lake.scratch(spark, data_dir), Run())


def quality_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid staged rows, recording the rules each one did not pass."""
    return quarantine_invalid_rows(Lake.scratch(spark, data_dir), Run())


def quality_rule_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize failures by batch and rule, including how many rows fail only that rule."""
    return quality.summarize_rules_by_batch(quality_flag_cells(spark, data_dir))


def duplicate_business_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate business keys within each batch, and report whether their values match."""
    return quality.find_duplicate_keys(_read_staged_cells(spark, data_dir))


def bracket_domain_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the size brackets in each batch with the five expected values."""
    return detect_bracket_drift(_read_staged_cells(spark, data_dir))


def column_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each not-null, length and allowed-value constraint."""
    lake = Lake(spark, data_dir)
    return check_column_constraints(
        lake.read(STAGED_CELLS), lake.read(SOURCE_REGISTRY), lake.read(RUN_EVENTS)
    )


def stream_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the staged cells, and return the daily quality scores."""
    lake = Lake.scratch(spark)
    await_queries(
        score_continuously(read_stream(Lake(spark, data_dir), STAGED_CELLS), lake)
    )
    return lake.read_or_empty(LIVE_SCORES).drop("batch_id")


def approx_multiple_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of each batch's medians to detect distribution drift."""
    return sketches.estimate_median_quantiles(_read_staged_cells(spark, data_dir))


def approx_batch_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct industry and benchmark counts, per batch and cumulatively."""
    return sketches.estimate_batch_coverage(_read_staged_cells(spark, data_dir))


def approx_flooding_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each batch's heavy hitters: all names with at least 2% of its rows, none under 1%."""
    return sketches.find_heavy_hitters(_read_staged_cells(spark, data_dir))


def _read_staged_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return Lake(spark, data_dir).read(STAGED_CELLS)
