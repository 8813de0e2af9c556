"""Backfill tables from landed documents and repair them after late-arriving data."""

import posixpath
from collections.abc import Sequence
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrays_overlap, col, lit

from compsmith.domain import BUSINESS_KEY
from compsmith.jobs.bronze import land_documents
from compsmith.jobs.concurrency import run_concurrently
from compsmith.jobs.gold import publish_marts
from compsmith.jobs.quality import build_quality_reports
from compsmith.jobs.runs import Run
from compsmith.jobs.serving import load_star
from compsmith.operators.joins import null_safe_join
from compsmith.operators.rows import literal_rows, with_row_id
from compsmith.plans import quality
from compsmith.plans.calendar import (
    filter_by_date_range,
    get_report_dates,
    latest_date_subquery,
)
from compsmith.plans.documents import flatten
from compsmith.plans.history import upsert_latest, find_restatements
from compsmith.plans.lookups import build_industry_lookup
from compsmith.plans.quality import DEFAULT_POLICY, QualityPolicy
from compsmith.scratch import materialized
from compsmith.sources.lake import Lake
from compsmith.sources.tables import (
    BACKFILLED_FILES,
    CANONICAL_CELLS,
    CELL_HISTORY,
    LANDED_DOCUMENTS,
    QUALITY_REPORTS,
    RESTATEMENTS,
)

_REPORT_AUDIT_COLUMNS = ("run_id", "execution_timestamp")


def backfill(
    lake: Lake,
    run: Run,
    start: date = date.min,
    end: date = date.max,
    *,
    dates_per_step: int = 31,
    redo: bool = False,
    policy: QualityPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Merge the pending dates from ``start`` to ``end`` and return the canonical table.

    A date is complete once all of its landed files have been merged. A late-arriving document
    makes its date pending again, so the result always matches a clean replay. Set ``redo`` to
    reprocess every date in the range, which is required after changing ``policy``.

    Each step rewrites the canonical table once for ``dates_per_step`` dates. Larger steps are
    cheaper; smaller ones lose less work if interrupted. Older dates never overwrite newer cells.
    """
    pending_dates = (
        lake.dates(LANDED_DOCUMENTS) if redo else get_pending_dates(lake, start, end)
    )
    for days in batched(
        (day for day in pending_dates if start <= day <= end), dates_per_step
    ):
        lake.replace(CANONICAL_CELLS, _replay_dates(lake, run, days, policy))
        _mark_dates_complete(lake, run, days)
    return lake.read_or_empty(CANONICAL_CELLS)


def repair(lake: Lake, run: Run, policy: QualityPolicy = DEFAULT_POLICY) -> DataFrame:
    """Merge all pending dates in one step, then return the restatements recorded for this run.

    Restatements are partitioned by the snapshot version they correct and written before that
    snapshot is replaced, so retrying an interrupted repair neither loses nor duplicates them.
    """
    if days := get_pending_dates(lake):
        old_df = lake.read_or_empty(CANONICAL_CELLS)
        new_df = _replay_dates(lake, run, days, policy)
        snapshot_dir = "".join(map(posixpath.basename, lake.current(CANONICAL_CELLS)))
        version = lit(int(snapshot_dir.removeprefix("version=") or 0))
        restatements_df = run.stamp(find_restatements(old_df, new_df)).withColumn(
            "restated_version", version
        )
        lake.replace_partitions(RESTATEMENTS, restatements_df)
        lake.replace(CANONICAL_CELLS, new_df)
        _mark_dates_complete(lake, run, days)
    return run.rows_in(lake, RESTATEMENTS).drop("run_id", "restated_version")


def get_pending_dates(
    lake: Lake, start: date = date.min, end: date = date.max
) -> list[date]:
    """Return the dates with landed documents not yet backfilled, without reading payloads."""
    if not lake.dates(BACKFILLED_FILES):
        return [day for day in lake.dates(LANDED_DOCUMENTS) if start <= day <= end]
    landed_df = filter_by_date_range(lake.read(LANDED_DOCUMENTS), start, end)
    pending_df = landed_df.join(
        lake.read(BACKFILLED_FILES), ["ingestion_date", "file_id"], "left_anti"
    )
    return sorted(day for (day,) in get_report_dates(pending_df).collect())


def run_initial_load(lake: Lake, run: Run, deliveries_df: DataFrame) -> None:
    """Bootstrap a new lake from deliveries, building every layer up to the star schema and views.

    Industries are grouped by keyword, with the latest ingestion date as their load date.
    """
    land_documents(lake, run, deliveries_df)
    cells_df = backfill(lake, run)
    if not lake.has(CANONICAL_CELLS):
        lake.replace(CANONICAL_CELLS, cells_df)
    industries_df = build_industry_lookup(cells_df).withColumn(
        "load_date", latest_date_subquery(cells_df)
    )
    load_star(lake, publish_marts(lake), industries_df)


def _replay_dates(
    lake: Lake, run: Run, days: Sequence[date], policy: QualityPolicy
) -> DataFrame:
    """Write valid cells and quality reports for ``days`` and return the new canonical contents."""
    date_filter = col("ingestion_date").isin(*days)
    reprocessed_dates = sorted(set(days) & set(lake.dates(CELL_HISTORY)))
    cells_df = with_row_id(
        flatten(lake.read(LANDED_DOCUMENTS).filter(date_filter)), "valuation_id"
    )
    with materialized(cells_df) as parsed_df, materialized(
        quality.aggregate_key_stats(parsed_df, policy)
    ) as key_stats_df:
        accepted_df = run.stamp(quality.filter_accepted(key_stats_df))
        run_concurrently(
            lake.spark,
            lambda: lake.replace_partitions(
                CELL_HISTORY, accepted_df, even_if_empty=days
            ),
            lambda: _update_quality_reports(
                lake, run, days, quality.count_from_key_stats(key_stats_df), policy
            ),
        )

    canonical_df = lake.read_or_empty(CANONICAL_CELLS)
    history_df = lake.read(CELL_HISTORY)
    if not reprocessed_dates:
        return upsert_latest(canonical_df, history_df.filter(date_filter))

    # Reprocessing may have removed a key's first or latest row, so rebuild it from its full history.
    needs_rebuild = arrays_overlap(
        array("ingestion_date", "first_ingestion_date"), lit(reprocessed_dates)
    )
    affected_keys_df = canonical_df.filter(needs_rebuild).select(*BUSINESS_KEY)

    def filter_to_affected_keys(df: DataFrame) -> DataFrame:
        return null_safe_join(df, affected_keys_df, BUSINESS_KEY, "left_semi")

    unaffected_df = canonical_df.filter(~needs_rebuild.eqNullSafe(True))
    return upsert_latest(
        unaffected_df.unionByName(
            filter_to_affected_keys(lake.inherited(CANONICAL_CELLS))
        ),
        history_df.filter(date_filter).unionByName(
            filter_to_affected_keys(history_df.filter(~date_filter))
        ),
    )


def _update_quality_reports(
    lake: Lake,
    run: Run,
    days: Sequence[date],
    counts_df: DataFrame,
    policy: QualityPolicy,
) -> None:
    """Append a quality report for each date, unless it matches that date's latest report."""
    dates_df = literal_rows(lake.spark, {"ingestion_date": "date"}, zip(days))
    reports_df = build_quality_reports(
        run, dates_df.join(counts_df, "ingestion_date", "left"), policy
    )
    compare_cols = [
        name for name in QUALITY_REPORTS.columns if name not in _REPORT_AUDIT_COLUMNS
    ]
    latest_df = quality.get_latest_reports(lake.read_or_empty(QUALITY_REPORTS)).select(
        compare_cols
    )
    lake.append(
        QUALITY_REPORTS,
        null_safe_join(reports_df, latest_df, compare_cols, "left_anti"),
    )


def _mark_dates_complete(lake: Lake, run: Run, days: Sequence[date]) -> None:
    """Mark ``days`` as complete by recording the files processed for them."""
    processed_df = lake.read(LANDED_DOCUMENTS).filter(col("ingestion_date").isin(*days))
    lake.replace_partitions(BACKFILLED_FILES, run.stamp(processed_df))
