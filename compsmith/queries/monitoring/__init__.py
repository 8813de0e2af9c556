"""Monitoring queries over the pipeline's run history."""

from pyspark.sql import DataFrame, SparkSession

from compsmith.jobs.serving import publish_audit
from compsmith.plans import monitoring
from compsmith.sources.lake import Lake
from compsmith.sources.tables import QUALITY_REPORTS, RUN_EVENTS
from compsmith.streaming.run_monitor import HOURLY_ACTIVITY, monitor_continuously
from compsmith.streaming.runner import await_queries, read_stream


def run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate start and end events into the audit table, one row per run."""
    return publish_audit(Lake.scratch(spark, data_dir))


def run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each job's success rate, volumes, quality score, duration and last successful load."""
    lake = Lake(spark, data_dir)
    runs_df = monitoring.aggregate_run_events(lake.read(RUN_EVENTS))
    return monitoring.summarize_job_health(runs_df, lake.read(QUALITY_REPORTS))


def quality_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality reports, newest first, with each dataset's trailing seven-day score."""
    return monitoring.build_report_history(Lake(spark, data_dir).read(QUALITY_REPORTS))


def stream_run_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the audit log, and return hourly counts of started, succeeded and failed runs."""
    lake = Lake.scratch(spark)
    await_queries(
        monitor_continuously(read_stream(Lake(spark, data_dir), RUN_EVENTS), lake)
    )
    return lake.read_or_empty(HOURLY_ACTIVITY).drop("batch_id")
