"""Lookup tables for brackets, metrics and industries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_union, bool_and, col, explode, lit, when

from compsmith.domain import BRACKETS, METRIC_NAMES
from compsmith.functions.industries import (
    GROUP_KEYWORDS,
    Keywords,
    first_matching_group,
)
from compsmith.operators.joins import null_safe_join
from compsmith.operators.rows import literal_rows, with_row_id

_BRACKET_COLUMNS = {
    "ev_bracket": "string",
    "ev_bracket_label": "string",
    "min_ev": "bigint",
    "max_ev": "bigint",
    "bracket_order": "int",
}


def build_bracket_lookup(spark: SparkSession) -> DataFrame:
    """Return the five size brackets with their labels, bounds and sort order (also the id)."""
    brackets = literal_rows(spark, _BRACKET_COLUMNS, BRACKETS)
    return brackets.withColumn("ev_bracket_id", col("bracket_order").cast("bigint"))


def build_metric_lookup(spark: SparkSession) -> DataFrame:
    """Return the two metrics with their codes and display names."""
    columns = {"metric_code": "string", "metric_name": "string"}
    return literal_rows(spark, columns, METRIC_NAMES.items())


def build_industry_lookup(
    cells: DataFrame, keywords: Keywords = GROUP_KEYWORDS
) -> DataFrame:
    """Return the distinct industries in all cells, valid or not, with their keyword-based group."""
    industry_name = col("sub_vertical")
    industries = (
        cells.filter(industry_name.isNotNull())
        .select(industry_name)
        .distinct()
        .withColumns(
            {
                "industry_group": first_matching_group(industry_name, keywords),
                "industry_status": lit("Active"),
            }
        )
    )
    return with_row_id(industries, "industry_id")


def detect_bracket_drift(staged: DataFrame) -> DataFrame:
    """Count cells per batch and bracket, labelling each bracket matched, missing or unexpected."""
    bracket = col("ev_bracket")
    cell_count = col("cells")
    # Add the expected brackets to each observed one so that missing brackets get a zero count.
    observed_and_expected = array_union(
        array("seen"), lit([code for code, *_ in BRACKETS])
    )
    drift_status = (
        when(col("bracket_order").isNull(), "unexpected")
        .when(cell_count == 0, "missing")
        .otherwise("matched")
    )
    bracket_drift = (
        staged.groupBy("ingestion_date", bracket.alias("seen"))
        .count()
        .withColumn("ev_bracket", explode(observed_and_expected))
        .filter(bracket.isNotNull())
        .groupBy("ingestion_date", bracket)
        .agg(
            F.sum(when(bracket == col("seen"), col("count")).otherwise(0)).alias(
                "cells"
            )
        )
        .join(build_bracket_lookup(staged.sparkSession), "ev_bracket", "left")
        .select(
            "ingestion_date", bracket, "ev_bracket_label", "bracket_order", cell_count
        )
        .withColumn("drift", drift_status)
    )
    batch_status = bracket_drift.groupBy("ingestion_date").agg(
        bool_and(col("drift") == "matched").alias("batch_matches")
    )
    return null_safe_join(bracket_drift, batch_status, ["ingestion_date"], "left")
