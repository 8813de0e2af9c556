"""Serving layer: load the star schema from the marts and publish its views and dashboard datasets.

Each table is published in a single write, dimensions before the fact table, and every load is
idempotent, so a failed job can simply be rerun.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from compsmith.jobs.concurrency import run_concurrently
from compsmith.operators.rows import union_by_name
from compsmith.plans import catalog_views, dashboard, lookups, star, views
from compsmith.plans.monitoring import aggregate_run_events
from compsmith.plans.star import Dimensions
from compsmith.scratch import materialized
from compsmith.sources import tables
from compsmith.sources.lake import Lake

INDUSTRY_VIEW = "vw_IndustryValuationSummary"
SIZE_VIEW = "vw_CompanySizeValuationSummary"
TREND_VIEW = "vw_ValuationTrendSummary"
RELIABILITY_VIEW = "vw_DataReliabilitySummary"
VIEWS = {
    INDUSTRY_VIEW: views.industry_summary,
    SIZE_VIEW: views.size_summary,
    TREND_VIEW: views.trend_summary,
    RELIABILITY_VIEW: views.reliability_summary,
}
_CATALOG_VIEWS = {
    INDUSTRY_VIEW: catalog_views.INDUSTRY_SUMMARY_SQL,
    SIZE_VIEW: catalog_views.SIZE_SUMMARY_SQL,
    TREND_VIEW: catalog_views.TREND_SUMMARY_SQL,
    RELIABILITY_VIEW: catalog_views.RELIABILITY_SUMMARY_SQL,
}
LATE_LOAD_REASON = "load_date:overtaken"
DASHBOARD_PAGES = {
    tables.OVERVIEW_PAGE: dashboard.overview,
    tables.INDUSTRY_PAGE: dashboard.industry_benchmarking,
    tables.TRENDS_PAGE: dashboard.valuation_trends,
    tables.DEAL_MARKET_PAGE: dashboard.deal_market,
}


def read_dimensions(lake: Lake) -> Dimensions:
    """Read the four dimension tables; any that has not been loaded yet is returned empty."""
    return Dimensions(
        industry=lake.read_or_empty(tables.DIM_INDUSTRY),
        bracket=lake.read_or_empty(tables.DIM_BRACKET),
        year=lake.read_or_empty(tables.DIM_YEAR),
        metric=lake.read_or_empty(tables.DIM_METRIC),
    )


def read_star(lake: Lake) -> tuple[DataFrame, Dimensions]:
    """Read the fact table and its dimensions."""
    return lake.read(tables.FACT), read_dimensions(lake)


def load_industries(
    lake: Lake, staged_df: DataFrame, *rejected_dfs: DataFrame
) -> DataFrame:
    """Load dated industry snapshots into the industry dimension (SCD Type 2).

    Names mapped to multiple groups in one load go to the conflicts table. Late-arriving rows
    superseded by a newer load go to the rejects table, along with the caller's ``rejected_dfs``,
    which must have a ``reject_reason`` column.
    """
    consistent_df, conflicts_df = star.split_industry_conflicts(staged_df)
    loads_df = lake.replace(tables.INDUSTRY_STAGING, consistent_df)
    existing_df = lake.read_or_empty(tables.DIM_INDUSTRY)
    late_df = star.INDUSTRY_DIMENSION.late_loads(existing_df, loads_df).withColumn(
        "reject_reason", lit(LATE_LOAD_REASON)
    )
    dimension_df, *_ = run_concurrently(
        lake.spark,
        lambda: lake.replace(
            tables.DIM_INDUSTRY, star.INDUSTRY_DIMENSION.merge(existing_df, loads_df)
        ),
        lambda: lake.replace(tables.INDUSTRY_CONFLICTS, conflicts_df),
        lambda: lake.replace(
            tables.INDUSTRY_REJECTS, union_by_name([late_df, *rejected_dfs])
        ),
    )
    return dimension_df


def load_brackets(lake: Lake) -> DataFrame:
    """Load the five size brackets into the bracket dimension (SCD Type 1)."""
    staged_df = lake.replace(
        tables.BRACKET_STAGING, lookups.build_bracket_lookup(lake.spark)
    )
    existing_df = lake.read_or_empty(tables.DIM_BRACKET)
    return lake.replace(
        tables.DIM_BRACKET, star.BRACKET_DIMENSION.overwrite(existing_df, staged_df)
    )


def load_years(lake: Lake, years_df: DataFrame) -> DataFrame:
    """Load distinct calendar years into the year dimension (insert-only)."""
    staged_df = lake.replace(tables.YEAR_STAGING, years_df)
    existing_df = lake.read_or_empty(tables.DIM_YEAR)
    return lake.replace(
        tables.DIM_YEAR, star.YEAR_DIMENSION.insert_missing(existing_df, staged_df)
    )


def load_metrics(lake: Lake) -> DataFrame:
    """Load the two metrics into the metric dimension (insert-only)."""
    existing_df = lake.read_or_empty(tables.DIM_METRIC)
    seeded_df = star.METRIC_DIMENSION.insert_missing(
        existing_df, lookups.build_metric_lookup(lake.spark)
    )
    return lake.replace(tables.DIM_METRIC, seeded_df)


def stage_facts(lake: Lake, marts_df: DataFrame) -> DataFrame:
    """Unpivot the unioned marts into typed fact staging; invalid rows go to the rejects table."""
    valid_df, rejected_df = star.split_valid_facts(star.unpivot_marts(marts_df))
    staged_df, _ = run_concurrently(
        lake.spark,
        lambda: lake.replace(tables.FACT_STAGING, valid_df),
        lambda: lake.replace(tables.FACT_REJECTS, rejected_df),
    )
    return staged_df


def load_fact(lake: Lake, staged_df: DataFrame, load_date: date | None) -> DataFrame:
    """Overwrite the fact table, resolving the staged rows against the stored dimensions."""
    return lake.replace(
        tables.FACT, star.build_fact(staged_df, read_dimensions(lake), load_date)
    )


def load_star(lake: Lake, marts_df: DataFrame, industries_df: DataFrame) -> None:
    """Load all four dimensions, rebuild the fact table from the unioned marts and register views.

    ``industries_df`` holds dated industry snapshots; its latest ``load_date`` is used for the fact
    table. Rows that exceed the serving layer's length limits are rejected. ``marts_df`` is read
    several times, so materialize it first.
    """
    valid_df, rejected_df = star.split_valid_industries(industries_df)
    staged_df, load_date, *_ = run_concurrently(
        lake.spark,
        lambda: stage_facts(lake, marts_df),
        lambda: industries_df.agg(F.max("load_date")).first()[0],
        lambda: load_industries(lake, valid_df, rejected_df),
        lambda: load_brackets(lake),
        lambda: load_years(lake, star.get_distinct_years(marts_df)),
        lambda: load_metrics(lake),
    )
    load_fact(lake, staged_df, load_date)
    register_star(lake)


def register_star(lake: Lake) -> None:
    """Register the fact table, dimensions and serving views for SQL queries.

    If the lake has a database, they all persist across sessions.
    """
    lake.register(
        tables.FACT,
        tables.DIM_INDUSTRY,
        tables.DIM_BRACKET,
        tables.DIM_YEAR,
        tables.DIM_METRIC,
    )
    fact_df, dimensions = read_star(lake)
    for name in VIEWS:
        register_view(name, fact_df, dimensions)
        if lake.database:
            lake.publish_view(
                name, _CATALOG_VIEWS[name].format(database=f"`{lake.database}`")
            )


def publish_audit(lake: Lake) -> DataFrame:
    """Aggregate the run events into the audit table and register it."""
    audit_df = lake.replace(
        tables.RUN_AUDIT, aggregate_run_events(lake.read_or_empty(tables.RUN_EVENTS))
    )
    lake.register(tables.RUN_AUDIT)
    return audit_df


def register_view(name: str, fact_df: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Register the named serving view as a temporary view and return it."""
    view_df = VIEWS[name](fact_df, dimensions)
    view_df.createOrReplaceTempView(name)
    return view_df


def refresh_dashboard(lake: Lake) -> DataFrame:
    """Overwrite and register each page's dataset, and return their union with a ``page`` column."""
    with materialized(dashboard.build_benchmarks(*read_star(lake))) as benchmarks_df:
        writes = (
            partial(lake.replace, page, build(benchmarks_df))
            for page, build in DASHBOARD_PAGES.items()
        )
        page_dfs = run_concurrently(lake.spark, *writes)
    lake.register(*DASHBOARD_PAGES)
    return union_by_name(
        df.select(lit(page.name).alias("page"), "*")
        for page, df in zip(DASHBOARD_PAGES, page_dfs, strict=True)
    )
