"""Recovery drill that demonstrates on real data that the daily job is restartable and idempotent."""

from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from compsmith.jobs.daily import run_daily
from compsmith.jobs.runs import Run
from compsmith.operators.rows import union_by_name
from compsmith.plans.monitoring import aggregate_run_events
from compsmith.sources.lake import Lake
from compsmith.sources.tables import CANONICAL_CELLS, MERGE_HISTORY, RUN_EVENTS


class SimulatedFailure(RuntimeError):
    """Failure injected by the restart drill."""


def run_restart_drill(lake: Lake, day: date | None = None) -> DataFrame:
    """Run the daily job three times: fail just before the merge, restart, then rerun.

    The lake is the only state shared between attempts. Returns the persisted audit trail, one row
    per attempt.
    """
    run_ids: list[str] = []

    def fail_first_attempt(run: Run) -> None:
        run_ids.append(run.run_id)
        if len(run_ids) == 1:
            raise SimulatedFailure("Stopped before the merge to rehearse a restart.")

    attempt_dfs = []
    for attempt in (1, 2, 3):
        with suppress(SimulatedFailure):
            run_daily(lake, day, before_merge=fail_first_attempt)
        attempt_dfs.append(
            lake.read_or_empty(CANONICAL_CELLS).agg(
                lit(attempt).alias("attempt"),
                lit(run_ids[-1]).alias("run_id"),
                count("*").alias("canonical_rows"),
            )
        )

    return (
        union_by_name(attempt_dfs)
        .join(aggregate_run_events(lake.read(RUN_EVENTS)), "run_id")
        .join(lake.read(MERGE_HISTORY), "run_id", "left")
        .fillna({"rows_inserted": 0, "rows_updated": 0})
        .select(
            "attempt",
            "run_id",
            "run_status",
            "files_copied",
            "records_read",
            "records_rejected",
            "rows_inserted",
            "rows_updated",
            "canonical_rows",
            "error_message",
        )
        .orderBy("attempt")
    )
