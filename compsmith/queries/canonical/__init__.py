"""Queries that merge staged batches into the canonical table or track cell history across them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from compsmith.domain import EBITDA
from compsmith.jobs import merge
from compsmith.jobs.history import read_batches
from compsmith.jobs.runs import Run
from compsmith.plans import history
from compsmith.plans.calendar import get_report_dates, latest_date_subquery
from compsmith.plans.marts import compare_rankings, select_cells
from compsmith.plans.quality import aggregate_key_stats, get_valid_cells
from compsmith.scratch import materialize
from compsmith.sources.lake import Lake
from compsmith.sources.tables import (
    CANONICAL_CELLS,
    CELL_COLUMNS,
    CELL_VERSIONS,
    KEY_COLUMNS,
    MEASURE_COLUMNS,
    STAGED_CELLS,
)
from compsmith.streaming.cells import merge_continuously
from compsmith.streaming.runner import await_queries, read_stream

_DATED_CELL = (*KEY_COLUMNS, *MEASURE_COLUMNS, "ingestion_date")


def silver_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every batch's valid rows in date order, and return the canonical table."""
    lake = Lake.scratch(spark, data_dir)
    staged_df = lake.read(STAGED_CELLS)
    valid_df = get_valid_cells(staged_df)
    dates_df = get_report_dates(staged_df)
    return merge.merge_batches(
        lake, Run(), valid_df, dates_df, staged_df.count()
    ).select(*CELL_COLUMNS)


def merge_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record how many rows each batch's upsert inserts, updates, changes and copies."""
    lake = Lake.scratch(spark, data_dir)
    staged_df = lake.read(STAGED_CELLS)
    canonical_df = lake.read_or_empty(CANONICAL_CELLS)
    trace_df = history.build_merge_trace(
        canonical_df, get_valid_cells(staged_df), staged_df.count()
    )
    return merge.record_merge_metrics(
        lake, Run(), trace_df, get_report_dates(staged_df)
    )


def quality_gated_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert only the batches that pass the quality gate, and return the canonical table."""
    return merge.merge_passing_batches(Lake.scratch(spark, data_dir), Run()).select(
        *CELL_COLUMNS
    )


def merge_newer_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert late-arriving batches without overwriting newer values; return each key's outcome."""
    lake = Lake.scratch(spark, data_dir)
    outcomes_df = merge.merge_late_batches(
        lake, get_valid_cells(lake.read(STAGED_CELLS))
    )
    return outcomes_df.select(*_DATED_CELL, "outcome")


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged cells as a stream, and return the canonical table."""
    lake = Lake.scratch(spark, data_dir)
    await_queries(
        merge_continuously(read_stream(Lake(spark, data_dir), STAGED_CELLS), lake)
    )
    return lake.read_or_empty(CANONICAL_CELLS).select(*_DATED_CELL)


def cells_as_of(
    spark: SparkSession, data_dir: str, day: date = date(2026, 3, 5)
) -> DataFrame:
    """Reconstruct the benchmarks from the batches as of the given ingestion date."""
    valid_df, _ = read_batches(Lake(spark, data_dir))
    return history.get_cells_as_of(valid_df, day)


def cell_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each benchmark's versions with their validity dates, for point-in-time lookups."""
    valid_df, _ = read_batches(Lake(spark, data_dir))
    return Lake.scratch(spark).replace(
        CELL_VERSIONS, history.build_version_history(valid_df)
    )


def batch_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the additions, removals and revisions between consecutive batches."""
    return history.diff_consecutive_batches(*read_batches(Lake(spark, data_dir)))


def stale_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return benchmarks that are still served but have no valid row in the latest batch."""
    lake = Lake(spark, data_dir)
    staged_df = lake.read(STAGED_CELLS)
    return history.find_stale_cells(
        lake.read(CANONICAL_CELLS),
        aggregate_key_stats(staged_df),
        latest_date_subquery(staged_df),
    )


def ranking_shift_after_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each industry's yearly EV/EBITDA rank before and after merging pending batches."""
    lake = Lake(spark, data_dir)
    before_df = select_cells(lake.read(CANONICAL_CELLS), "source_year", EBITDA)
    pending_df = select_cells(lake.read(STAGED_CELLS), "source_year", EBITDA)
    trace_df = history.build_merge_trace(
        before_df, get_valid_cells(pending_df), pending_df.count()
    )
    after_df = history.CELL_UPSERT.merged(trace_df)
    return compare_rankings(before_df, materialize(after_df))
