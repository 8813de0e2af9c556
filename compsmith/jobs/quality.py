"""Silver layer, step 2: validate staged cells, score data quality and quarantine invalid rows."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from compsmith.jobs.concurrency import run_concurrently
from compsmith.jobs.runs import Run
from compsmith.plans import quality
from compsmith.plans.calendar import get_report_dates, filter_by_date
from compsmith.plans.quality import DEFAULT_POLICY, QualityPolicy
from compsmith.sources import tables
from compsmith.sources.lake import Lake


def check_quality(
    lake: Lake,
    run: Run,
    day: date | None = None,
    policy: QualityPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Write the staged rows with validation flags, then append and return one report per batch.

    If ``day`` is given, it gets a report even when no rows are staged. A FAILED score is recorded
    without raising an error.
    """
    staged_df = filter_by_date(lake.read(tables.STAGED_CELLS), day)
    validated_df = lake.replace(
        tables.VALIDATED_CELLS, quality.flag_cells(staged_df, policy)
    )
    counts_df = quality.count_from_flags(validated_df)
    if day is not None:
        counts_df = get_report_dates(staged_df, day).join(
            counts_df, "ingestion_date", "left"
        )
    lake.append(tables.QUALITY_REPORTS, build_quality_reports(run, counts_df, policy))
    lake.register(tables.VALIDATED_CELLS, tables.QUALITY_REPORTS)
    return run.rows_in(lake, tables.QUALITY_REPORTS)


def build_quality_reports(
    run: Run, counts_df: DataFrame, policy: QualityPolicy
) -> DataFrame:
    """Build the run's quality reports from per-batch record counts, treating nulls as zero."""
    scored_df = quality.with_quality_score(counts_df.fillna(0), policy)
    return run.stamp(scored_df, "execution_timestamp").withColumn(
        "dataset_name", lit(tables.STAGED_CELLS.sql_name)
    )


def quarantine_invalid_rows(
    lake: Lake,
    run: Run,
    day: date | None = None,
    policy: QualityPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Split staged rows into the accepted and quarantine tables, and return the quarantined rows.

    Rerunning a date overwrites only that date's partition in both tables.
    """
    staged_df = filter_by_date(lake.read(tables.STAGED_CELLS), day)
    flagged_df, batches = run_concurrently(
        lake.spark,
        lambda: quality.flag_cells(staged_df, policy),
        get_report_dates(staged_df, day).collect,
    )
    dates = [batch.ingestion_date for batch in batches]
    accepted_df = run.stamp(quality.filter_accepted(flagged_df))
    rejected_df = run.stamp(quality.filter_rejected(flagged_df))
    run_concurrently(
        lake.spark,
        lambda: lake.replace_partitions(
            tables.ACCEPTED_CELLS, accepted_df, even_if_empty=dates
        ),
        lambda: lake.replace_partitions(
            tables.QUARANTINED_CELLS, rejected_df, even_if_empty=dates
        ),
    )
    return run.rows_in(lake, tables.QUARANTINED_CELLS).drop("run_id")
