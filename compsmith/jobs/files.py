"""Ingest raw JSON files from the locations configured in the source registry."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length, when

from compsmith.jobs.runs import Run
from compsmith.operators.rows import with_row_id
from compsmith.plans.documents import flatten, extract_industry_names
from compsmith.plans.landing import LANDING_KEY
from compsmith.plans.registry import active_sources
from compsmith.scratch import materialized
from compsmith.sources.json_folders import (
    file_path,
    resolve_file_locations,
    cross_join_dates,
    read_json_folders,
)
from compsmith.sources.lake import Lake
from compsmith.sources.tables import FILE_REPORTS, STAGED_CELLS

_STAGED_BY_SOURCE = STAGED_CELLS.extended(source_name="string")


def ingest_files(
    lake: Lake,
    run: Run,
    registry_df: DataFrame,
    layouts_df: DataFrame | None,
    root: str,
    days: Sequence[date],
) -> DataFrame:
    """Flatten the active sources' files under ``root`` into staging and report each file's status.

    Appends and returns one row per active source and day. Its ``status`` is ``bad_path``,
    ``missing``, ``unreadable`` or ``ok``; none of these fails the job. See ``read_json_folders``
    for the directory structure and the format of ``layouts_df``.
    """
    sources_df = active_sources(registry_df)
    expected_df = cross_join_dates(resolve_file_locations(sources_df), days)
    status = (
        when(col("bad_path"), "bad_path")
        .when(col("size_bytes") == 0, "missing")
        .when(col("readable"), "ok")
        .otherwise("unreadable")
    )
    with materialized(
        read_json_folders(sources_df, root, days, layouts_df)
    ) as files_df:
        cells_df = flatten(files_df, carry=["source_name", "landed_at"])
        cells_df = with_row_id(
            cells_df.withColumnRenamed("landed_at", "staged_at"), "valuation_id"
        )
        staged_df = lake.replace(_STAGED_BY_SOURCE, cells_df)
        counts_df = staged_df.groupBy(LANDING_KEY).agg(
            count("*").alias("cells"), F.sum("deal_count").alias("total_deals")
        )
        file_checks_df = files_df.select(
            *LANDING_KEY,
            octet_length("payload").alias("size_bytes"),
            extract_industry_names().isNotNull().alias("readable"),
        )
        report_df = (
            expected_df.join(file_checks_df, LANDING_KEY, "left")
            .join(counts_df, LANDING_KEY, "left")
            .fillna(0)
        )
        report_df = report_df.withColumns({"file_path": file_path(), "status": status})
        lake.append(FILE_REPORTS, run.stamp(report_df))
    lake.register(STAGED_CELLS)
    return run.rows_in(lake, FILE_REPORTS).drop("run_id")
