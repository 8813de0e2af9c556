"""Silver layer, step 1: flatten the landed documents into the staging and lookup tables."""

from datetime import date

from pyspark.sql import DataFrame

from compsmith.functions.industries import GROUP_KEYWORDS, Keywords
from compsmith.jobs.concurrency import run_concurrently
from compsmith.operators.rows import with_row_id
from compsmith.plans import lookups
from compsmith.plans.calendar import filter_by_date
from compsmith.plans.documents import flatten
from compsmith.sources import tables
from compsmith.sources.lake import Lake


def stage_cells(
    lake: Lake, day: date | None = None, keywords: Keywords = GROUP_KEYWORDS
) -> DataFrame:
    """Overwrite staging with the cells for ``day`` (default: all landed dates) and return them.

    Also writes the industry and bracket lookup tables, and a drift report comparing observed and
    expected brackets. Only the merge writes the canonical table, so restaging preserves its history.
    """
    spark = lake.spark
    documents_df = filter_by_date(lake.read_or_empty(tables.LANDED_DOCUMENTS), day)
    cells_df = flatten(documents_df, carry=["landed_at"]).withColumnRenamed(
        "landed_at", "staged_at"
    )
    staged_df = lake.replace(tables.STAGED_CELLS, with_row_id(cells_df, "valuation_id"))
    run_concurrently(
        spark,
        lambda: lake.replace(
            tables.INDUSTRIES, lookups.build_industry_lookup(staged_df, keywords)
        ),
        lambda: lake.replace(tables.BRACKETS, lookups.build_bracket_lookup(spark)),
        lambda: lake.replace(
            tables.BRACKET_DRIFT, lookups.detect_bracket_drift(staged_df)
        ),
    )
    lake.register(tables.STAGED_CELLS, tables.INDUSTRIES, tables.BRACKETS)
    return staged_df
