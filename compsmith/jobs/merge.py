"""Silver layer, third step: upsert valid cells into the canonical table.

A missing canonical table is treated as empty. The merged table is published as a new snapshot, so
an interrupted merge leaves the previous snapshot intact.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from compsmith.domain import PASSED
from compsmith.jobs.quality import build_quality_reports
from compsmith.jobs.runs import Run
from compsmith.plans import quality
from compsmith.plans.calendar import filter_by_matching_dates
from compsmith.plans.history import CELL_UPSERT, upsert_latest, build_merge_trace
from compsmith.plans.quality import DEFAULT_POLICY, QualityPolicy
from compsmith.scratch import materialized
from compsmith.sources.lake import Lake
from compsmith.sources.tables import (
    CANONICAL_CELLS,
    HELD_BATCHES,
    MERGE_HISTORY,
    QUALITY_REPORTS,
    STAGED_CELLS,
)

# Merge actions are stored alongside each cell so that the table is written only once.
_TRACED_CELLS = CANONICAL_CELLS.extended(
    steps="array<struct<ingestion_date:date, action:string>>"
)
_CELLS_WITH_OUTCOME = CANONICAL_CELLS.extended(outcome="string")


def record_merge_metrics(
    lake: Lake, run: Run, trace_df: DataFrame, dates_df: DataFrame
) -> DataFrame:
    """Append and return one row of counts per merged date, continuing from the last version."""
    last_version = (
        lake.read_or_empty(MERGE_HISTORY).agg(zeroifnull(F.max("version"))).scalar()
    )
    counts_df = CELL_UPSERT.counts(trace_df, dates_df).withColumn(
        "version", col("version") + last_version
    )
    lake.append(MERGE_HISTORY, run.stamp(counts_df, "merged_at"))
    return run.rows_in(lake, MERGE_HISTORY).drop("run_id", "merged_at")


def merge_batches(
    lake: Lake,
    run: Run,
    valid_df: DataFrame,
    dates_df: DataFrame,
    max_batches: int | None = None,
) -> DataFrame:
    """Merge valid cells for the batches in ``dates_df``, oldest first, and return the new table.

    Matched cells are always overwritten, even if the existing cell is newer. Merging the same
    batches again is idempotent. ``max_batches`` is passed through to ``build_merge_trace``.
    """
    canonical_df = lake.read_or_empty(CANONICAL_CELLS)
    trace_df = lake.replace(
        _TRACED_CELLS, build_merge_trace(canonical_df, valid_df, max_batches)
    )
    record_merge_metrics(lake, run, trace_df, dates_df)
    lake.register(CANONICAL_CELLS)
    return CELL_UPSERT.merged(trace_df)


def merge_passing_batches(
    lake: Lake, run: Run, policy: QualityPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Score the staged batches, quarantine failing batches in full, and merge the rest."""
    with materialized(
        quality.aggregate_key_stats(lake.read(STAGED_CELLS), policy)
    ) as key_stats_df:
        lake.append(
            QUALITY_REPORTS,
            build_quality_reports(
                run, quality.count_from_key_stats(key_stats_df), policy
            ),
        )
        reports_df = run.rows_in(lake, QUALITY_REPORTS)
        has_passed = col("quality_status") == PASSED
        lake.append(HELD_BATCHES, reports_df.filter(~has_passed))
        passed_df = reports_df.filter(has_passed)
        return merge_batches(
            lake,
            run,
            filter_by_matching_dates(quality.filter_accepted(key_stats_df), passed_df),
            passed_df,
        )


def merge_late_batches(lake: Lake, valid_df: DataFrame) -> DataFrame:
    """Upsert cells from any date without overwriting newer ones; write and return the outcomes."""
    outcomes_df = lake.replace(
        _CELLS_WITH_OUTCOME,
        upsert_latest(lake.read_or_empty(CANONICAL_CELLS), valid_df),
    )
    lake.register(CANONICAL_CELLS)
    return outcomes_df
