"""Bronze layer: land raw documents unchanged in date partitions and validate them."""

import uuid
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, concat_ws, lit

from compsmith.jobs.runs import Run
from compsmith.plans import landing
from compsmith.plans.calendar import (
    get_report_dates,
    filter_by_date,
    filter_by_matching_dates,
)
from compsmith.scratch import materialized
from compsmith.sources.lake import Lake
from compsmith.sources.tables import DELIVERIES, LANDED_DOCUMENTS, LANDING_REPORTS


def read_deliveries(lake: Lake) -> DataFrame:
    """Read the deliveries table, falling back to landed documents in lakes fed from JSON folders."""
    if lake.has(LANDED_DOCUMENTS) and not lake.has(DELIVERIES):
        return lake.read(LANDED_DOCUMENTS).select(*DELIVERIES.columns)
    return lake.read(DELIVERIES)


def land_documents(
    lake: Lake,
    run: Run,
    deliveries_df: DataFrame,
    sources_df: DataFrame | None = None,
    day: date | None = None,
) -> DataFrame:
    """Land one document per source and date, for ``day`` or all dates, and return those copied.

    FULL sources are copied on every run; INCREMENTAL sources are skipped once landed. Without
    ``sources_df``, every delivery is treated as FULL. Other dates are never modified, and within
    a date only the partitions containing a superseded document are rewritten.
    """
    deliveries_df = filter_by_date(deliveries_df, day)
    landed_df = filter_by_matching_dates(
        lake.read_or_empty(LANDED_DOCUMENTS), deliveries_df
    )
    pending_df = landing.exclude_already_landed(
        landing.select_deliveries(deliveries_df, sources_df), landed_df
    )
    new_part_id = concat("load_type", lit(f"-{uuid.uuid4().hex}"))
    with materialized(pending_df) as selected_df:
        output_df = run.stamp(
            landing.fetch_payloads(deliveries_df, selected_df)
        ).fillna({"payload": ""})
        output_df, stale_partitions = output_df.withColumn("part", new_part_id), []
        if lake.has(LANDED_DOCUMENTS):
            superseded_df = landed_df.join(
                selected_df, landing.LANDING_KEY, "left_semi"
            )
            stale_partitions = (
                superseded_df.select(*LANDED_DOCUMENTS.partition_by)
                .distinct()
                .collect()
            )
            partition_key = concat_ws("/", *LANDED_DOCUMENTS.partition_by)
            stale_partitions_df = landed_df.filter(
                partition_key.isin(
                    [
                        f"{ingestion_date}/{part}"
                        for ingestion_date, part in stale_partitions
                    ]
                )
            )
            # If the table exists only in the base lake, also copy its documents for these dates.
            existing_df = (
                stale_partitions_df if lake.current(LANDED_DOCUMENTS) else landed_df
            )
            output_df = output_df.unionByName(
                existing_df.join(selected_df, landing.LANDING_KEY, "left_anti")
            )
        lake.replace_partitions(
            LANDED_DOCUMENTS, output_df, even_if_empty=stale_partitions
        )
    return filter_by_date(run.rows_in(lake, LANDED_DOCUMENTS), day)


def validate_landing(
    lake: Lake, run: Run, sources_df: DataFrame, day: date | None = None
) -> DataFrame:
    """Append and return a validation report on the landed documents for ``day`` or all dates.

    Missing, empty or corrupt documents set the status to FAILED instead of raising an error.
    """
    landed_df = filter_by_date(lake.read_or_empty(LANDED_DOCUMENTS), day)
    summary_df = landing.summarize_landing(
        landed_df, sources_df, get_report_dates(landed_df, day)
    )
    lake.append(LANDING_REPORTS, run.stamp(summary_df, "validated_at"))
    return run.rows_in(lake, LANDING_REPORTS).drop("run_id", "validated_at")
