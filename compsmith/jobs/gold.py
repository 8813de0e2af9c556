"""Gold layer: rebuild and publish the four marts from the canonical table."""

from functools import partial

from pyspark.sql import DataFrame

from compsmith.jobs.concurrency import run_concurrently
from compsmith.plans import marts
from compsmith.sources import tables
from compsmith.sources.lake import Lake
from compsmith.sources.table import Table

MARTS = {
    tables.BENCHMARK_MART: marts.industry_valuation,
    tables.TREND_MART: marts.valuation_trend,
    tables.RANKING_MART: marts.industry_ranking,
    tables.SIZE_MART: marts.bracket_analysis,
}


def publish_mart(lake: Lake, mart: Table) -> DataFrame:
    """Overwrite one mart, register it in the catalog and return the stored table."""
    mart_df = lake.replace(mart, MARTS[mart](lake.read(tables.CANONICAL_CELLS)))
    lake.register(mart)
    return mart_df


def publish_marts(lake: Lake) -> DataFrame:
    """Overwrite and register all four marts, and return their union."""
    run_concurrently(lake.spark, *(partial(publish_mart, lake, mart) for mart in MARTS))
    if missing_marts := {mart.sql_name for mart in MARTS} - lake.listed("gold_*"):
        raise RuntimeError(
            f"Marts are missing from the catalog: {sorted(missing_marts)}"
        )
    return read_marts(lake)


def read_marts(lake: Lake) -> DataFrame:
    """Return the union of the four stored marts."""
    return marts.union_marts({mart: lake.read(mart) for mart in MARTS})
