"""Maintain the history of valid cells and build point-in-time snapshots of the canonical table."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from compsmith.domain import BUSINESS_KEY
from compsmith.jobs.runs import Run
from compsmith.operators.joins import null_safe_join
from compsmith.plans import history
from compsmith.plans.calendar import ingestion_dates_subquery, filter_by_date
from compsmith.plans.quality import get_valid_cells
from compsmith.sources.lake import Lake
from compsmith.sources.tables import CANONICAL_CELLS, CELL_HISTORY, STAGED_CELLS


def save_batch_history(lake: Lake, run: Run, day: date, valid_df: DataFrame) -> None:
    """Upsert valid cells into the history partition for ``day``. Reruns never delete cells."""
    cells_df = CELL_HISTORY.conform(run.stamp(valid_df))
    if day in lake.dates(CELL_HISTORY):
        existing_df = filter_by_date(lake.read(CELL_HISTORY), day)
        cells_df = cells_df.unionByName(
            null_safe_join(existing_df, valid_df, BUSINESS_KEY, "left_anti")
        )
    lake.replace_partitions(CELL_HISTORY, cells_df, even_if_empty=[day])


def read_batches(lake: Lake) -> tuple[DataFrame, Column]:
    """Return the valid cells of every batch and a sorted array of all batch dates.

    Reads the history table written by the daily and backfill jobs. If the lake has no history,
    staging is assumed to contain all batches.
    """
    if days := lake.dates(CELL_HISTORY):
        return lake.read(CELL_HISTORY), _date_array_literal(days)
    staged_df = lake.read(STAGED_CELLS)
    return get_valid_cells(staged_df), ingestion_dates_subquery(staged_df)


def get_canonical_snapshots(lake: Lake, day: date | None = None) -> DataFrame:
    """Return the canonical table as of ``day``, or one snapshot per merged date if omitted.

    Each row has an ``as_of_date`` and a ``change_type`` describing how it changed on that date.
    """
    days = lake.dates(CELL_HISTORY) if day is None else [day]
    valid_df = lake.read_or_empty(CELL_HISTORY)
    if day is not None:
        valid_df = valid_df.filter(col("ingestion_date") <= day)
    return history.build_daily_snapshots(
        lake.inherited(CANONICAL_CELLS), valid_df, _date_array_literal(days)
    )


def _date_array_literal(days: Sequence[date]) -> Column:
    return lit(list(days)).cast("array<date>")
