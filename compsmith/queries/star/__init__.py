"""Queries that load and audit the star schema."""

import uuid
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from compsmith.domain import METRIC_NAMES
from compsmith.jobs import serving
from compsmith.operators.dimensions import Dimension
from compsmith.plans import integrity, star
from compsmith.plans.profiles import profile_objects
from compsmith.plans.views import join_fact_dimensions
from compsmith.scratch import materialize, materialized
from compsmith.sources import tables
from compsmith.sources.lake import Lake
from compsmith.streaming.industries import version_continuously
from compsmith.streaming.runner import await_queries, read_stream


def serving_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the four dimensions, rebuild the fact table, and return it joined to the dimensions."""
    lake = Lake.scratch(spark, data_dir)
    _load_star_schema(lake)
    return join_fact_dimensions(*serving.read_star(lake)).select(
        "sub_vertical",
        "industry_group",
        "effective_from",
        "ev_bracket",
        "bracket_order",
        "year",
        "metric_name",
        "p25",
        "median_value",
        "p75",
        "deal_count",
        "source_gold_table",
        "load_date",
    )


def serving_catalog_publish(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Publish the views and audit table, and profile them before and after a star schema reload.

    Profiling runs in a separate session. ``database`` defaults to a new catalog database.
    """
    database = database or f"serving_{uuid.uuid4().hex}"
    lake = replace(Lake.scratch(spark, data_dir), database=database)
    reader_session = spark.newSession()

    def profile_catalog(phase: str) -> DataFrame:
        profile_df = profile_objects(
            reader_session, database, [*serving.VIEWS, tables.RUN_AUDIT.sql_name]
        )
        materialized_df = materialize(profile_df.select(lit(phase).alias("phase"), "*"))
        return spark.read.schema(materialized_df.schema).parquet(
            *materialized_df.inputFiles()
        )

    serving.register_star(lake)
    serving.publish_audit(lake)
    before_df = profile_catalog("before")
    _load_star_schema(lake)
    return before_df.unionByName(profile_catalog("after"))


def dim_bracket_scd1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load size brackets as SCD Type 1: update bounds and order, insert new rows, preserve keys."""
    lake = Lake.scratch(spark, data_dir)
    is_new = _is_new(star.BRACKET_DIMENSION, lake.read_or_empty(tables.DIM_BRACKET))
    return serving.load_brackets(lake).select(
        "ev_bracket", "ev_bracket_key", "min_ev", "max_ev", "bracket_order", is_new
    )


def dim_year_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the years used by the marts into the year dimension (insert-only)."""
    lake = Lake.scratch(spark, data_dir)
    is_new = _is_new(star.YEAR_DIMENSION, lake.read_or_empty(tables.DIM_YEAR))
    cells_df = lake.read(tables.CANONICAL_CELLS).filter(
        col("metric_type").isin(*METRIC_NAMES)
    )
    years_df = star.get_distinct_years(cells_df, "source_year")
    return serving.load_years(lake, years_df).select(
        "calendar_year", "year_key", is_new
    )


def dim_industry_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load industries as SCD Type 2: a group change expires the current version and adds a new one."""
    lake = Lake.scratch(spark, data_dir)
    return serving.load_industries(lake, lake.read(tables.STAGED_INDUSTRIES)).drop(
        "load_date"
    )


def industry_group_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return industries that the SCD Type 2 load skips due to conflicting groups within a batch."""
    _, conflicts_df = star.split_industry_conflicts(
        Lake(spark, data_dir).read(tables.STAGED_INDUSTRIES)
    )
    return conflicts_df


def stream_industry_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the staged classifications as a stream, and return the industry dimension."""
    lake = Lake.scratch(spark, data_dir)
    await_queries(
        version_continuously(
            read_stream(Lake(spark, data_dir), tables.STAGED_INDUSTRIES), lake
        )
    )
    return lake.read_or_empty(tables.DIM_INDUSTRY).drop("load_date")


def fact_staging_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the marts into the fact staging table, rejecting rows that do not fit its schema."""
    lake = Lake.scratch(spark, data_dir)
    with materialized(_build_marts(lake)) as marts_df:
        return serving.stage_facts(lake, marts_df)


def fact_staging_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mart rows that exceed fact staging's length or numeric limits, with the reason."""
    _, rejected_df = star.split_valid_facts(
        star.unpivot_marts(_build_marts(Lake(spark, data_dir)))
    )
    return rejected_df


def fact_rebuild(
    spark: SparkSession, data_dir: str, load_date: date = date(2026, 3, 1)
) -> DataFrame:
    """Overwrite the fact table, looking up surrogate keys in the existing dimensions."""
    lake = Lake.scratch(spark, data_dir)
    staged_df, _ = star.split_valid_facts(star.unpivot_marts(_build_marts(lake)))
    return serving.load_fact(lake, staged_df, load_date)


def fact_load_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing dimension values that would cause dropped rows or null keys in a fact load."""
    lake = Lake(spark, data_dir)
    return integrity.find_missing_dimension_values(
        lake.read(tables.CANONICAL_CELLS), serving.read_dimensions(lake)
    )


def star_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and values violating each primary, unique and foreign key in the star schema."""
    return integrity.check_key_constraints(*serving.read_star(Lake(spark, data_dir)))


def silver_fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the fact table with the canonical table, cell by cell, to measure serving lag."""
    lake = Lake(spark, data_dir)
    return integrity.reconcile_cells_with_fact(
        lake.read(tables.CANONICAL_CELLS), *serving.read_star(lake)
    )


def _load_star_schema(lake: Lake) -> None:
    with materialized(_build_marts(lake)) as marts_df:
        serving.load_star(lake, marts_df, lake.read(tables.STAGED_INDUSTRIES))


def _build_marts(lake: Lake) -> DataFrame:
    return star.build_mart_measures(lake.read(tables.CANONICAL_CELLS))


def _is_new(dimension: Dimension, existing_df: DataFrame) -> Column:
    return (col(dimension.key) > dimension.highest_key(existing_df)).alias("is_new")
