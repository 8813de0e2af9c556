"""End-to-end queries that process delivered documents through multiple pipeline layers."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, timestamp_seconds, unix_date

from compsmith.domain import BUSINESS_KEY, MEASURES
from compsmith.jobs.backfill import backfill, run_initial_load, repair
from compsmith.jobs.bronze import land_documents, read_deliveries
from compsmith.jobs.daily import run_daily
from compsmith.jobs.gold import read_marts
from compsmith.jobs.history import get_canonical_snapshots
from compsmith.jobs.restart_drill import run_restart_drill
from compsmith.jobs.runs import Run
from compsmith.jobs.serving import INDUSTRY_VIEW
from compsmith.plans.calendar import get_report_dates
from compsmith.sources.lake import Lake


def daily_valuation_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full daily job for the latest delivery date, and return the union of the four marts."""
    lake = Lake.scratch(spark, data_dir)
    run_daily(lake, _get_latest_delivery_date(lake))
    return read_marts(lake)


def daily_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt, restart and rerun the daily job for the latest date, and return its audit trail."""
    lake = Lake.scratch(spark, data_dir)
    return run_restart_drill(lake, _get_latest_delivery_date(lake))


def daily_runs_time_travel(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Run the daily job for every delivery date, and return each run's canonical table snapshot."""
    lake = Lake.scratch(spark, data_dir)
    for (run_date,) in sorted(get_report_dates(read_deliveries(lake)).collect()):
        run_daily(lake, run_date, deliveries=read_deliveries(Lake(spark, data_dir)))
    return get_canonical_snapshots(lake, day)


def late_document_repair(
    spark: SparkSession, data_dir: str, cut_off: timedelta = timedelta(hours=3)
) -> DataFrame:
    """Load deliveries received by each day's UTC cutoff, and return restatements from late ones."""
    lake = Lake.scratch(spark)
    deliveries_df = read_deliveries(Lake(spark, data_dir))
    midnight_epoch_seconds = unix_date("ingestion_date").cast("bigint") * 86_400
    is_on_time = col("landed_at") <= timestamp_seconds(
        midnight_epoch_seconds + int(cut_off.total_seconds())
    )
    land_documents(lake, Run(), deliveries_df.filter(is_on_time))
    backfill(lake, Run())
    land_documents(lake, Run(), deliveries_df.filter(~is_on_time))
    return repair(lake, Run())


def backfill_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the canonical table from scratch by replaying the delivered documents."""
    lake, run = Lake.scratch(spark), Run()
    land_documents(lake, run, read_deliveries(Lake(spark, data_dir)))
    return backfill(lake, run).select(
        *BUSINESS_KEY,
        *MEASURES,
        "source_file",
        "first_ingestion_date",
        "ingestion_date",
    )


def snapshot_to_industry_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new lake from the documents, and return its industries by descending EV/EBITDA."""
    run_initial_load(Lake.scratch(spark), Run(), read_deliveries(Lake(spark, data_dir)))
    return spark.table(INDUSTRY_VIEW).orderBy(
        desc("avg_median_ev_ebitda"), "sub_vertical"
    )


def _get_latest_delivery_date(lake: Lake) -> date | None:
    return read_deliveries(lake).agg(F.max("ingestion_date")).first()[0]
