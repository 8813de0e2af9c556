"""Run IDs and audit logging for jobs."""

import logging
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, lit

from compsmith.domain import FAILED, RUNNING, SUCCEEDED
from compsmith.operators.rows import literal_rows
from compsmith.sources.lake import Lake
from compsmith.sources.table import Table
from compsmith.sources.tables import RUN_EVENTS

_log = logging.getLogger(__name__)


def _new_run_id() -> str:
    return f"{datetime.now(UTC):%Y%m%d_%H%M%S}_{uuid.uuid4().hex[:8]}"


@dataclass
class Run:
    """A single job attempt. The counts are populated as its stages complete."""

    run_id: str = field(default_factory=_new_run_id)
    files_copied: int | None = None
    records_read: int | None = None
    records_written: int | None = None
    records_rejected: int | None = None

    def stamp(self, df: DataFrame, *timestamp_columns: str) -> DataFrame:
        """Add this run's ``run_id`` and set ``timestamp_columns`` to the current timestamp."""
        timestamps = dict.fromkeys(timestamp_columns, current_timestamp())
        return df.withColumns({"run_id": lit(self.run_id), **timestamps})

    def rows_in(self, lake: Lake, table: Table) -> DataFrame:
        """Return the rows that this run wrote to ``table``."""
        return lake.read_or_empty(table).filter(col("run_id") == self.run_id)


@contextmanager
def audited(lake: Lake, job_name: str) -> Iterator[Run]:
    """Log the start and end of a new run. Exceptions are logged as FAILED and re-raised."""
    run = Run()

    def log_event(status: str, error_message: str | None = None) -> None:
        event = asdict(run) | {
            "event_id": time.time_ns(),
            "job_name": job_name,
            "event_time": datetime.now(UTC),
            "run_status": status,
            "error_message": error_message,
        }
        values = [event[column] for column in RUN_EVENTS.columns]
        lake.append(RUN_EVENTS, literal_rows(lake.spark, RUN_EVENTS.columns, [values]))
        _log.info("%s is %s: %s", job_name, status, run)

    log_event(RUNNING)
    try:
        yield run
    except Exception as error:
        log_event(FAILED, f"{type(error).__name__}: {error}")
        raise
    log_event(SUCCEEDED)
