"""Job health metrics derived from audit events and quality reports."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    lit,
    max_by,
    min_by,
    struct,
    try_divide,
    unix_micros,
    when,
    window,
    zeroifnull,
)

from compsmith.domain import FAILED, RUN_STATUSES, RUNNING, SUCCEEDED
from compsmith.operators.joins import join_summary
from compsmith.operators.ordering import running_totals, sort_balanced

_OUTCOME_COLUMNS = (
    "files_copied",
    "records_read",
    "records_written",
    "records_rejected",
    "error_message",
)
_MICROSECOND = timedelta(microseconds=1)
_MINUTE = timedelta(minutes=1)


def aggregate_run_events(events_df: DataFrame) -> DataFrame:
    """Aggregate events into one row per run, using its earliest start and latest end event.

    The latest end event determines the outcome. Events with an unknown status are ignored;
    duplicates and arrival order do not affect the result.
    """
    status = col("run_status")
    event_time = col("event_time")
    end_sort_key = when(status != RUNNING, struct(event_time, "event_id"))
    runs_df = (
        events_df.filter(status.isin(*RUN_STATUSES))
        .groupBy("run_id")
        .agg(
            min_by("job_name", "event_id").alias("job_name"),
            F.min(when(status == RUNNING, event_time)).alias("start_time"),
            max_by(struct(event_time, status, *_OUTCOME_COLUMNS), end_sort_key).alias(
                "end"
            ),
        )
    )
    duration = (unix_micros("end.event_time") - unix_micros("start_time")) / 1e6
    return runs_df.select(
        "run_id",
        "job_name",
        "start_time",
        col("end.event_time").alias("end_time"),
        coalesce("end.run_status", lit(RUNNING)).alias("run_status"),
        *(f"end.{column}" for column in _OUTCOME_COLUMNS),
        duration.alias("duration_seconds"),
    )


def summarize_job_health(runs_df: DataFrame, reports_df: DataFrame) -> DataFrame:
    """Summarize each job's success rate, record counts, mean duration and mean quality score.

    The success rate covers finished runs only. A run's score comes from its latest report with a
    non-null score.
    """
    latest_report = F.max(struct("execution_timestamp", "quality_score"))
    scores_df = (
        reports_df.filter(col("quality_score").isNotNull())
        .groupBy("run_id")
        .agg(latest_report["quality_score"].alias("score"))
    )
    is_success = col("run_status") == SUCCEEDED
    success_count = count_if(is_success)
    failure_count = count_if(col("run_status") == FAILED)
    return (
        runs_df.join(scores_df, "run_id", "left")
        .groupBy("job_name")
        .agg(
            count("*").alias("runs"),
            success_count.alias("succeeded"),
            failure_count.alias("failed"),
            try_divide(success_count, success_count + failure_count).alias(
                "success_rate"
            ),
            zeroifnull(F.sum("records_read")).alias("records_read"),
            zeroifnull(F.sum("records_rejected")).alias("records_rejected"),
            avg("duration_seconds").alias("avg_duration_seconds"),
            F.max(when(is_success, col("end_time"))).alias("latest_success"),
            avg("score").alias("avg_quality_score"),
        )
    )


def aggregate_hourly_activity(distinct_events_df: DataFrame) -> DataFrame:
    """Count events by status and sum the record counts of finished runs for each UTC hour."""
    status = col("run_status")

    def sum_for_finished_runs(column: str) -> Column:
        record_count = when(status.isin(SUCCEEDED, FAILED), col(column))
        return zeroifnull(F.sum(record_count)).alias(column)

    hourly_df = distinct_events_df.groupBy(window("event_time", "1 hour")).agg(
        count_if(status == RUNNING).alias("started"),
        count_if(status == SUCCEEDED).alias("succeeded"),
        count_if(status == FAILED).alias("failed"),
        count_if(~status.isin(*RUN_STATUSES)).alias("other_events"),
        sum_for_finished_runs("records_read"),
        sum_for_finished_runs("records_rejected"),
    )
    return hourly_df.select(col("window.start").alias("hour_start"), "*").drop("window")


def failure_rate() -> Column:
    """Return the fraction of finished runs that failed in an ``aggregate_hourly_activity`` row."""
    return try_divide("failed", col("succeeded") + col("failed"))


def build_report_history(
    reports_df: DataFrame, lookback: timedelta = timedelta(weeks=1)
) -> DataFrame:
    """Return distinct reports, newest first, with a recency rank and trailing score over ``lookback``."""
    distinct_df = reports_df.distinct().withColumn(
        "instant", unix_micros("execution_timestamp")
    )
    joined_df = join_summary(
        distinct_df,
        _compute_trailing_scores(distinct_df, lookback),
        ["dataset_name", "instant"],
        size="reports",
    )
    history_df = joined_df.select(
        "dataset_name",
        "run_id",
        "execution_timestamp",
        "total_records",
        "valid_records",
        "quality_score",
        "quality_status",
        "recency",
        "trailing_score",
    )
    return sort_balanced(history_df, desc("execution_timestamp"))


def _compute_trailing_scores(reports_df: DataFrame, lookback: timedelta) -> DataFrame:
    """Compute the report count, recency rank and trailing score per dataset and report timestamp.

    Each report adds its counts to the dataset's running total at its own timestamp and subtracts
    them just after the lookback period ends. This turns the sliding-window sums into running
    totals, so a dataset does not have to fit in a single task.
    """
    timestamp_micros = col("instant")
    sign = col("sign")
    expiry_micros = timestamp_micros + (lookback // _MICROSECOND + 1)
    deltas_df = (
        reports_df.withColumn("sign", explode(lit([1, -1])))
        .withColumn(
            "instant", when(sign > 0, timestamp_micros).otherwise(expiry_micros)
        )
        .groupBy("dataset_name", timestamp_micros)
        .agg(
            count_if(sign > 0).alias("reports"),
            F.sum(sign * col("total_records")).alias("total"),
            F.sum(sign * col("valid_records")).alias("valid"),
        )
    )

    def cumulative_sum(column: str) -> Column:
        return col(f"{column}_before") + col(column)

    minute_bucket = floor(timestamp_micros / (_MINUTE // _MICROSECOND))
    return (
        running_totals(
            deltas_df,
            ["dataset_name"],
            ["instant"],
            minute_bucket,
            ["reports", "total", "valid"],
        )
        .filter(col("reports") > 0)
        .select(
            "dataset_name",
            timestamp_micros,
            "reports",
            (col("reports_all") - cumulative_sum("reports") + 1).alias("recency"),
            try_divide(100 * cumulative_sum("valid"), cumulative_sum("total")).alias(
                "trailing_score"
            ),
        )
    )
