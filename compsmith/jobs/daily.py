"""The daily job, from delivered documents to the four marts."""

from collections.abc import Callable
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame

from compsmith.domain import PASSED
from compsmith.jobs.bronze import land_documents, read_deliveries, validate_landing
from compsmith.jobs.concurrency import run_concurrently
from compsmith.jobs.gold import publish_marts
from compsmith.jobs.history import save_batch_history
from compsmith.jobs.merge import merge_batches
from compsmith.jobs.quality import check_quality
from compsmith.jobs.runs import Run, audited
from compsmith.jobs.staging import stage_cells
from compsmith.plans.quality import DEFAULT_POLICY, QualityPolicy, filter_accepted
from compsmith.plans.registry import active_sources
from compsmith.sources import tables
from compsmith.sources.lake import Lake

JOB_NAME = "daily_valuation"


class QualityGateError(RuntimeError):
    """Raised when the daily batch's quality score is too low to merge."""


def run_daily(
    lake: Lake,
    day: date | None = None,
    *,
    deliveries: DataFrame | None = None,
    policy: QualityPolicy = DEFAULT_POLICY,
    enforce_quality: bool = False,
    before_merge: Callable[[Run], None] | None = None,
) -> Run:
    """Land, validate, flatten, score and merge the documents for ``day``, then rebuild the marts.

    ``day`` defaults to today in UTC, and ``deliveries`` to the lake's deliveries table. Output is
    written under the lake's root. Any day can be rerun, including after a failure, without creating
    duplicates. Staging holds only the latest run's batch; the history table retains the valid cells
    for every date.

    Missing or unreadable documents are recorded and do not stop the run; nor does a FAILED quality
    score unless ``enforce_quality`` is set. ``before_merge`` is an optional validation hook that
    can abort the run by raising. Any error skips the remaining stages and logs the run as FAILED.
    """
    day = day or datetime.now(UTC).date()
    with audited(lake, JOB_NAME) as run:
        sources_df = active_sources(lake.read(tables.SOURCE_REGISTRY))
        if deliveries is None:
            deliveries = read_deliveries(lake)
        run.files_copied = land_documents(
            lake, run, deliveries, sources_df, day
        ).count()

        run_concurrently(
            lake.spark,
            lambda: validate_landing(lake, run, sources_df, day),
            lambda: stage_cells(lake, day),
        )

        reports_df = check_quality(lake, run, day, policy)
        report = reports_df.first()
        run.records_read, run.records_rejected = (
            report.total_records,
            report.invalid_records,
        )
        if enforce_quality and report.quality_status != PASSED:
            raise QualityGateError(f"The batch of {day} scored {report.quality_score}.")
        if before_merge:
            before_merge(run)

        valid_df = filter_accepted(lake.read(tables.VALIDATED_CELLS))
        run_concurrently(
            lake.spark,
            lambda: merge_batches(lake, run, valid_df, reports_df),
            lambda: save_batch_history(lake, run, day, valid_df),
        )
        run.records_written = report.valid_records
        publish_marts(lake)
    return run
