"""Streaming monitoring of the audit log."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from compsmith.plans.monitoring import failure_rate, aggregate_hourly_activity
from compsmith.scratch import materialized
from compsmith.sources.lake import Lake
from compsmith.sources.table import Table
from compsmith.streaming.ledger import StateStore, list_slices, apply_batch_deltas
from compsmith.streaming.runner import start

HOURLY_ACTIVITY = Table(
    "hourly_run_activity",
    {
        "hour_start": "timestamp",
        "started": "bigint",
        "succeeded": "bigint",
        "failed": "bigint",
        "other_events": "bigint",
        "records_read": "bigint",
        "records_rejected": "bigint",
        "failure_rate": "double",
        "batch_id": "bigint",
    },
)

_SEEN_EVENTS_STATE = StateStore(
    "seen_event_ledger", {"event_id": "bigint"}, ["event_id"]
)
_ACTIVITY_INPUT_COLUMNS = (
    "event_id",
    "event_time",
    "run_status",
    "records_read",
    "records_rejected",
)


def monitor_continuously(
    events: DataFrame, lake: Lake, every: str | None = None
) -> list[StreamingQuery]:
    """Maintain hourly counts of run starts and ends, deduplicating redelivered events.

    Late events are never dropped. Duplicates are combined map-side, before the micro-batch's
    shuffle. They share an event time, so only the ids seen on the events' own days are looked up.
    """
    utc_day = floor(unix_seconds("event_time") / 86_400).cast("string")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with materialized(
            batch_df.select(*_ACTIVITY_INPUT_COLUMNS, utc_day.alias("slice")).distinct()
        ) as events_df:
            entries = _SEEN_EVENTS_STATE.entries(lake, batch_id, list_slices(events_df))
            seen_df = _SEEN_EVENTS_STATE.read(
                lake, entries, events_df.select("event_id")
            )
            new_events_df = events_df.join(seen_df, "event_id", "left_anti")
            _SEEN_EVENTS_STATE.file(lake, entries, batch_id, new_events_df)
            stored_df = lake.read_or_empty(HOURLY_ACTIVITY)
            totals_df = apply_batch_deltas(
                stored_df,
                "hour_start",
                batch_id,
                aggregate_hourly_activity(new_events_df),
            )
            lake.replace(
                HOURLY_ACTIVITY, totals_df.withColumn("failure_rate", failure_rate())
            )

    return [
        start(
            events.writeStream.foreachBatch(process_batch), lake, HOURLY_ACTIVITY, every
        )
    ]
