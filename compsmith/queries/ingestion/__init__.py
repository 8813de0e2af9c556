"""Ingestion queries for sources and their documents, from delivery to the staging table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from compsmith.jobs.bronze import land_documents, read_deliveries, validate_landing
from compsmith.jobs.runs import Run
from compsmith.jobs.staging import stage_cells
from compsmith.operators.rows import repartition_to_cores
from compsmith.plans import document_profiles, landing, registry
from compsmith.plans.calendar import latest_date_subquery
from compsmith.plans.documents import with_parse_status
from compsmith.sources.lake import Lake
from compsmith.sources.tables import DELIVERIES, SOURCE_REGISTRY
from compsmith.streaming.documents import STREAMED_CELLS, flatten_continuously
from compsmith.streaming.runner import await_queries, read_stream


def active_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sources to ingest, with registry defaults applied and conflicts resolved."""
    return registry.active_sources(Lake(spark, data_dir).read(SOURCE_REGISTRY))


def sources_to_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine which active sources to copy or skip when rerunning the latest date."""
    deliveries_df = _load_deliveries(spark, data_dir)
    latest_df = deliveries_df.filter(
        col("ingestion_date") == latest_date_subquery(deliveries_df)
    )
    return registry.plan_source_copies(active_sources(spark, data_dir), latest_df)


def bronze_landing(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Land the active sources' documents in date partitions, and return the manifest."""
    lake = Lake.scratch(spark, data_dir)
    landed_df = land_documents(
        lake, Run(), read_deliveries(lake), active_sources(spark, data_dir), day
    )
    return landing.build_manifest(landed_df)


def ingestion_validation(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Land each source's latest deliveries, and check per date that all active sources are readable."""
    lake, run = Lake.scratch(spark, data_dir), Run()
    land_documents(lake, run, read_deliveries(lake), day=day)
    return validate_landing(lake, run, active_sources(spark, data_dir), day)


def bronze_to_silver(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Land each source's latest deliveries, and flatten them into the staging and lookup tables."""
    lake = Lake.scratch(spark, data_dir)
    land_documents(lake, Run(), read_deliveries(lake), day=day)
    return stage_cells(lake, day).drop("staged_at")


def stream_bronze_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all deliveries as a stream, quarantining unreadable documents."""
    lake = Lake.scratch(spark)
    await_queries(
        flatten_continuously(read_stream(Lake(spark, data_dir), DELIVERIES), lake)
    )
    return lake.read_or_empty(STREAMED_CELLS)


def snapshot_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether a file was expected, whether it exists, and its size, per date and source."""
    return landing.build_inventory(
        _load_deliveries(spark, data_dir), active_sources(spark, data_dir)
    )


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each active source's latest successful load, lag, longest gap and late deliveries."""
    return landing.compute_source_freshness(
        _load_repartitioned_deliveries(spark, data_dir), active_sources(spark, data_dir)
    )


def snapshot_parse_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parse status, field count and industry count of each delivery."""
    parse_status_df = with_parse_status(_load_repartitioned_deliveries(spark, data_dir))
    return parse_status_df.drop("source_file", "landed_at", "payload")


def snapshot_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each document's provenance and its publisher's minimum sample size."""
    return document_profiles.extract_publishing_metadata(
        _load_repartitioned_deliveries(spark, data_dir)
    )


def sub_vertical_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents containing each industry per day, before exclusions are applied."""
    return document_profiles.profile_industry_names(
        _load_repartitioned_deliveries(spark, data_dir)
    )


def yearly_deal_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize deal volume and typical deal size per year from each day's yearly documents."""
    return document_profiles.summarize_deal_activity(
        _load_repartitioned_deliveries(spark, data_dir)
    )


def snapshot_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields observed in the documents, and when each was first and last seen."""
    return document_profiles.profile_field_usage(
        _load_repartitioned_deliveries(spark, data_dir)
    )


def _load_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_deliveries(Lake(spark, data_dir))


def _load_repartitioned_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_to_cores(_load_deliveries(spark, data_dir))
