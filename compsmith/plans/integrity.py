"""Audits of the serving and control tables: constraints, failed lookups and reconciliation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, when, zeroifnull

from compsmith.domain import BUSINESS_KEY, FULL, INCREMENTAL, RUN_STATUSES
from compsmith.operators.constraints import (
    allowed_values,
    count_violations,
    max_length,
    not_null,
    find_orphan_keys,
    count_references,
    find_duplicate_keys,
)
from compsmith.operators.rows import literal_rows, union_by_name
from compsmith.plans import star
from compsmith.plans.star import Dimensions
from compsmith.sources import tables

_CHECK_COLUMNS = {
    "table_name": "string",
    "column_name": "string",
    "check_type": "string",
}
_FOREIGN_KEYS = ("industry_key", "ev_bracket_key", "year_key", "metric_key")


def check_column_constraints(
    staged: DataFrame, registry: DataFrame, events: DataFrame
) -> DataFrame:
    """Count rows checked and violations per not-null, length and allowed-value constraint."""
    staged_checks = [
        not_null("sub_vertical"),
        not_null("metric_type"),
        max_length("sub_vertical", star.MAX_SUB_VERTICAL_LENGTH),
        max_length("ev_bracket", star.MAX_BRACKET_LENGTH),
        max_length("metric_type", star.MAX_METRIC_LENGTH),
    ]
    registry_checks = [
        not_null("load_type"),
        not_null("is_active"),
        max_length("source_name", 100),
        max_length("source_url", 500),
        max_length("target_path", 500),
        allowed_values("load_type", (FULL, INCREMENTAL)),
    ]
    event_checks = [
        max_length("run_id", 50),
        max_length("job_name", 100),
        allowed_values("run_status", RUN_STATUSES),
    ]
    counts_by_table = {
        tables.STAGED_CELLS: count_violations(staged, staged_checks),
        tables.SOURCE_REGISTRY: count_violations(registry, registry_checks),
        tables.RUN_EVENTS: count_violations(events, event_checks),
    }
    return union_by_name(
        counts.select(lit(table.name).alias("table_name"), "*")
        for table, counts in counts_by_table.items()
    )


def check_key_constraints(fact: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Count violating rows and values per primary, unique and foreign key of the star schema."""
    fact_table_name = tables.FACT.name
    industry_table_name = tables.DIM_INDUSTRY.name
    expired_versions = dimensions.industry.filter(~col("is_current"))
    reference_counts = count_references(fact, _FOREIGN_KEYS)
    violations_by_check = {
        (fact_table_name, "valuation_key", "unique"): find_duplicate_keys(
            fact, "valuation_key"
        ),
        (fact_table_name, "industry_key", "current_version"): reference_counts[
            "industry_key"
        ].join(expired_versions, "industry_key", "left_semi"),
        (industry_table_name, "sub_vertical", "one_current"): find_duplicate_keys(
            star.get_current_industries(dimensions.industry), "sub_vertical"
        ),
    }
    for table, dimension, (primary_key, *alternate_keys) in (
        (tables.DIM_INDUSTRY, dimensions.industry, ["industry_key"]),
        (tables.DIM_BRACKET, dimensions.bracket, ["ev_bracket_key", "ev_bracket"]),
        (tables.DIM_YEAR, dimensions.year, ["year_key", "calendar_year"]),
        (
            tables.DIM_METRIC,
            dimensions.metric,
            ["metric_key", "metric_name", "metric_code"],
        ),
    ):
        violations_by_check[fact_table_name, primary_key, "foreign_key"] = (
            find_orphan_keys(reference_counts, dimension, primary_key)
        )
        for column in (primary_key, *alternate_keys):
            violations_by_check[table.name, column, "unique"] = find_duplicate_keys(
                dimension, column
            )

    labeled_violations = (
        violations.select(*map(lit, check), "rows").toDF(*_CHECK_COLUMNS, "rows")
        for check, violations in violations_by_check.items()
    )
    all_checks = literal_rows(fact.sparkSession, _CHECK_COLUMNS, violations_by_check)
    return (
        union_by_name([all_checks, *labeled_violations])
        .groupBy(*_CHECK_COLUMNS)
        .agg(
            zeroifnull(F.sum("rows")).alias("violating_rows"),
            count("rows").alias("violating_values"),
        )
    )


def find_missing_dimension_values(
    cells: DataFrame, dimensions: Dimensions
) -> DataFrame:
    """Find missing dimension values and count the cells a fact load would drop or give null keys."""

    def find_unmatched(
        dimension_name: str, column: str, known_values: DataFrame, effect: str
    ) -> DataFrame:
        return (
            cells.filter(col(column).isNotNull())
            .join(known_values.toDF(column), column, "left_anti")
            .groupBy(column)
            .agg(
                count("*").alias("cells"),
                count_distinct("sub_vertical").alias("sub_verticals"),
            )
            .select(
                lit(dimension_name).alias("dimension_name"),
                col(column).cast("string").alias("missing_value"),
                lit(effect).alias("effect"),
                "cells",
                "sub_verticals",
            )
        )

    industries = star.get_current_industries(dimensions.industry)
    return union_by_name(
        [
            find_unmatched(
                "industry", "sub_vertical", industries.select("sub_vertical"), "dropped"
            ),
            find_unmatched(
                "metric",
                "metric_type",
                dimensions.metric.select("metric_code"),
                "dropped",
            ),
            find_unmatched(
                "bracket",
                "ev_bracket",
                dimensions.bracket.select("ev_bracket"),
                "null_key",
            ),
            find_unmatched(
                "year",
                "source_year",
                dimensions.year.select("calendar_year"),
                "null_key",
            ),
        ]
    )


def reconcile_cells_with_fact(
    cells: DataFrame, fact: DataFrame, dimensions: Dimensions
) -> DataFrame:
    """Compare the canonical median with the fact table median for each business key."""
    fact_medians = (
        star.deduplicate_facts(fact)
        .groupBy(*_FOREIGN_KEYS)
        .agg(F.max("median_value").alias("median_value"), count("*").alias("facts"))
        .join(
            dimensions.industry.select("industry_key", "sub_vertical"), "industry_key"
        )
        .join(dimensions.metric, "metric_key")
        .join(dimensions.bracket, "ev_bracket_key", "left")
        .join(dimensions.year, "year_key", "left")
        .withColumnsRenamed(
            {"metric_code": "metric_type", "calendar_year": "source_year"}
        )
        .select(*BUSINESS_KEY, "median_value", "facts")
    )
    cell_median = col("cell_median")
    status = (
        when(col("fact_rows") == 0, "missing_in_fact")
        .when(cell_median.isNull(), "missing_in_cells")
        .when(
            cell_median.try_cast(tables.SERVING_DECIMAL_TYPE) == col("fact_median"),
            "equal",
        )
        .otherwise("different")
    )
    return (
        union_by_name([cells.select(*BUSINESS_KEY, "median_multiple"), fact_medians])
        .groupBy(*BUSINESS_KEY)
        .agg(
            F.max("median_multiple").alias("cell_median"),
            F.max("median_value").alias("fact_median"),
            zeroifnull(F.sum("facts")).alias("fact_rows"),
        )
        .withColumn("status", status)
    )
