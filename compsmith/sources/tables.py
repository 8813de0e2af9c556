"""Definitions of the input tables and batch job outputs. Streaming jobs define their own outputs.

Tables are always read with these explicit schemas, never with schema inference. Metadata columns
added by jobs are read as null from files that lack them.
"""

from compsmith.sources.table import StorageMode, Table

SERVING_DECIMAL_TYPE = "decimal(10,4)"

KEY_COLUMNS = {
    "sub_vertical": "string",
    "ev_bracket": "string",
    "metric_type": "string",
    "source_year": "int",
}
MEASURE_COLUMNS = {
    "p25": "double",
    "median_multiple": "double",
    "p75": "double",
    "deal_count": "int",
}
CELL_COLUMNS = {
    "valuation_id": "bigint",
    "sub_vertical": "string",
    "ev_bracket": "string",
    "metric_type": "string",
    **MEASURE_COLUMNS,
    "source_year": "int",
    "source_file": "string",
    "ingestion_date": "date",
}

# Bronze: source registry, raw deliveries, landed documents and landing reports.

SOURCE_REGISTRY = Table(
    "source_registry",
    {
        "metadata_id": "bigint",
        "source_name": "string",
        "source_url": "string",
        "target_path": "string",
        "file_type": "string",
        "load_type": "string",
        "is_active": "boolean",
        "created_date": "timestamp",
        "modified_date": "timestamp",
    },
)
DELIVERIES = Table(
    "bronze_files",
    {
        "file_id": "bigint",
        "source_name": "string",
        "source_file": "string",
        "ingestion_date": "date",
        "landed_at": "timestamp",
        "payload": "string",
    },
    StorageMode.LOG,
)
# Each ``part`` holds one landing run's output for one load type, so reruns can leave others intact.
LANDED_DOCUMENTS = Table(
    "landed_documents",
    {
        **DELIVERIES.columns,
        "load_type": "string",
        "deliveries_skipped": "bigint",
        "run_id": "string",
        "part": "string",
    },
    StorageMode.PARTITIONED,
    partition_by=("ingestion_date", "part"),
)
FILE_REPORTS = Table(
    "file_reports",
    {
        "run_id": "string",
        "ingestion_date": "date",
        "source_name": "string",
        "file_path": "string",
        "status": "string",
        "size_bytes": "bigint",
        "cells": "bigint",
        "total_deals": "bigint",
    },
    StorageMode.LOG,
)
LANDING_REPORTS = Table(
    "landing_reports",
    {
        "run_id": "string",
        "validated_at": "timestamp",
        "ingestion_date": "date",
        "expected_sources": "bigint",
        "files_present": "bigint",
        "bracket_documents": "bigint",
        "yearly_documents": "bigint",
        "sub_verticals_count": "bigint",
        "all_files_present": "boolean",
        "status": "string",
    },
    StorageMode.LOG,
)

# Silver: cells from staging through validation to the canonical table.

STAGED_CELLS = Table(
    "staged_cells",
    {**CELL_COLUMNS, "staged_at": "timestamp"},
    registered_as="silver_valuation_multiple_staging",
)
BRACKETS = Table(
    "silver_ev_bracket",
    {
        "ev_bracket": "string",
        "ev_bracket_label": "string",
        "min_ev": "bigint",
        "max_ev": "bigint",
        "bracket_order": "int",
        "ev_bracket_id": "bigint",
    },
)
BRACKET_DRIFT = Table(
    "bracket_drift",
    {
        "ingestion_date": "date",
        "ev_bracket": "string",
        "ev_bracket_label": "string",
        "bracket_order": "int",
        "cells": "bigint",
        "drift": "string",
        "batch_matches": "boolean",
    },
)
INDUSTRIES = Table(
    "silver_industry",
    {
        "sub_vertical": "string",
        "industry_group": "string",
        "industry_status": "string",
        "industry_id": "bigint",
    },
)
VALIDATED_CELLS = Table(
    "validated_cells",
    {
        **CELL_COLUMNS,
        "key_count": "bigint",
        "is_null_valid": "boolean",
        "is_positive_valid": "boolean",
        "is_percentile_valid": "boolean",
        "is_deal_count_valid": "boolean",
        "is_unique_valid": "boolean",
        "is_range_valid": "boolean",
        "is_valid": "boolean",
    },
    registered_as="silver_valuation_multiple_validated",
)
ACCEPTED_CELLS = Table(
    "accepted_cells",
    {**CELL_COLUMNS, "run_id": "string"},
    StorageMode.PARTITIONED,
    partition_by=("ingestion_date",),
)
QUARANTINED_CELLS = Table(
    "quarantined_cells",
    {**CELL_COLUMNS, "failed_rules": "string", "run_id": "string"},
    StorageMode.PARTITIONED,
    partition_by=("ingestion_date",),
)
CANONICAL_CELLS = Table(
    "valuation_cells",
    {**CELL_COLUMNS, "first_ingestion_date": "date"},
    registered_as="silver_valuation_multiple",
)
CELL_HISTORY = Table(
    "cell_history",
    ACCEPTED_CELLS.columns,
    StorageMode.PARTITIONED,
    partition_by=("ingestion_date",),
)
RESTATEMENTS = Table(
    "restatements",
    {
        **KEY_COLUMNS,
        "change_type": "string",
        "old_median": "double",
        "new_median": "double",
        "old_deal_count": "int",
        "new_deal_count": "int",
        "old_ingestion_date": "date",
        "new_ingestion_date": "date",
        "run_id": "string",
        "restated_version": "int",
    },
    StorageMode.PARTITIONED,
    partition_by=("restated_version",),
)
CELL_VERSIONS = Table(
    "cell_versions",
    {
        **KEY_COLUMNS,
        "version": "int",
        **MEASURE_COLUMNS,
        "valid_from": "date",
        "valid_to": "date",
        "sightings": "int",
    },
)

# Gold: the four data marts.

_MEDIAN_COLUMNS = {"median_ev_ebitda": "double", "median_ev_revenue": "double"}

BENCHMARK_MART = Table(
    "gold_industry_valuation",
    {
        "sub_vertical": "string",
        "ev_bracket": "string",
        **_MEDIAN_COLUMNS,
        "p25_ev_ebitda": "double",
        "p75_ev_ebitda": "double",
        "deal_count": "int",
    },
)
TREND_MART = Table(
    "gold_valuation_trend",
    {
        "year": "int",
        "sub_vertical": "string",
        **_MEDIAN_COLUMNS,
        "deal_count": "int",
        "yoy_change": "double",
    },
)
RANKING_MART = Table(
    "gold_industry_ranking",
    {
        "year": "int",
        "industry": "string",
        "median_ev_ebitda": "double",
        "rank": "int",
        "percentile": "double",
        "deal_count": "int",
    },
)
SIZE_MART = Table(
    "gold_ev_bracket_analysis",
    {
        "ev_bracket": "string",
        "sub_vertical": "string",
        **_MEDIAN_COLUMNS,
        "deal_count": "int",
        "valuation_premium": "double",
    },
)

# Serving: typed staging tables and the star schema.

_FACT_MEASURE_COLUMNS = {
    "p25": SERVING_DECIMAL_TYPE,
    "median_value": SERVING_DECIMAL_TYPE,
    "p75": SERVING_DECIMAL_TYPE,
    "deal_count": "int",
    "source_gold_table": "string",
}

STAGED_INDUSTRIES = Table(
    "staged_industries",
    {"sub_vertical": "string", "industry_group": "string", "load_date": "date"},
    StorageMode.LOG,
)
INDUSTRY_STAGING = Table("stg_dim_industry", STAGED_INDUSTRIES.columns)
INDUSTRY_REJECTS = Table(
    "industry_rejects", {**STAGED_INDUSTRIES.columns, "reject_reason": "string"}
)
INDUSTRY_CONFLICTS = Table(
    "industry_conflicts",
    {
        "sub_vertical": "string",
        "load_date": "date",
        "one_group": "string",
        "other_group": "string",
    },
)
BRACKET_STAGING = Table(
    "stg_dim_ev_bracket",
    {
        "ev_bracket": "string",
        "min_ev": "decimal(18,2)",
        "max_ev": "decimal(18,2)",
        "bracket_order": "int",
    },
)
YEAR_STAGING = Table("stg_dim_year", {"calendar_year": "int"})
FACT_STAGING = Table(
    "stg_fact_valuation",
    {
        "sub_vertical": "string",
        "ev_bracket": "string",
        "year": "int",
        "metric_code": "string",
        **_FACT_MEASURE_COLUMNS,
    },
)
FACT_REJECTS = Table(
    "fact_rejects",
    {
        **FACT_STAGING.columns,
        **dict.fromkeys(("p25", "median_value", "p75"), "double"),
        "reject_reason": "string",
    },
)
DIM_INDUSTRY = Table(
    "dim_industry",
    {
        "industry_key": "bigint",
        "sub_vertical": "string",
        "industry_group": "string",
        "effective_from": "date",
        "effective_to": "date",
        "is_current": "boolean",
        "load_date": "date",
    },
    registered_as="DimIndustry",
)
DIM_BRACKET = Table(
    "dim_ev_bracket",
    {"ev_bracket_key": "bigint", **BRACKET_STAGING.columns},
    registered_as="DimEVBracket",
)
DIM_YEAR = Table(
    "dim_year", {"year_key": "bigint", **YEAR_STAGING.columns}, registered_as="DimYear"
)
DIM_METRIC = Table(
    "dim_metric",
    {"metric_key": "bigint", "metric_name": "string", "metric_code": "string"},
    registered_as="DimMetric",
)
FACT = Table(
    "fact_valuation",
    {
        "valuation_key": "bigint",
        "industry_key": "bigint",
        "ev_bracket_key": "bigint",
        "year_key": "bigint",
        "metric_key": "bigint",
        **_FACT_MEASURE_COLUMNS,
        "load_date": "date",
    },
    sorted_by=("industry_key", "ev_bracket_key", "year_key", "metric_key"),
    registered_as="FactValuation",
)

# Executive dashboard: one table per page.

_DASHBOARD_COLUMNS = {
    "metric_name": "string",
    "industry_group": "string",
    "benchmarks": "bigint",
    "deals": "bigint",
    "avg_multiple": "double",
    "weighted_multiple": "double",
}

OVERVIEW_PAGE = Table(
    "dashboard_overview", {**_DASHBOARD_COLUMNS, "industries": "bigint"}
)
INDUSTRY_PAGE = Table(
    "dashboard_industry_benchmarking",
    {**_DASHBOARD_COLUMNS, "sub_vertical": "string", "rank": "bigint"},
)
TRENDS_PAGE = Table(
    "dashboard_valuation_trends",
    {**_DASHBOARD_COLUMNS, "year": "int", "yoy_change_pct": "double"},
)
DEAL_MARKET_PAGE = Table(
    "dashboard_deal_market",
    {
        **_DASHBOARD_COLUMNS,
        "ev_bracket": "string",
        "bracket_order": "int",
        "deal_share_pct": "double",
    },
)

# Operations: run audit logs and metrics.

RUN_EVENTS = Table(
    "run_events",
    {
        "event_id": "bigint",
        "run_id": "string",
        "job_name": "string",
        "event_time": "timestamp",
        "run_status": "string",
        "files_copied": "bigint",
        "records_read": "bigint",
        "records_written": "bigint",
        "records_rejected": "bigint",
        "error_message": "string",
    },
    StorageMode.LOG,
)
RUN_AUDIT = Table(
    "run_audit",
    {
        "run_id": "string",
        "job_name": "string",
        "start_time": "timestamp",
        "end_time": "timestamp",
        "run_status": "string",
        "records_read": "int",
        "records_written": "int",
        "records_rejected": "int",
        "error_message": "string",
        "duration_seconds": "double",
    },
    sorted_by=("job_name", "start_time"),
    registered_as="pipeline_audit",
)
QUALITY_REPORTS = Table(
    "quality_reports",
    {
        "ingestion_date": "date",
        "run_id": "string",
        "dataset_name": "string",
        "execution_timestamp": "timestamp",
        "total_records": "bigint",
        "valid_records": "bigint",
        "invalid_records": "bigint",
        "duplicate_records": "bigint",
        "null_records": "bigint",
        "quality_score": "double",
        "quality_status": "string",
    },
    StorageMode.LOG,
    registered_as="gold_data_quality",
)
HELD_BATCHES = Table("held_batches", QUALITY_REPORTS.columns, StorageMode.LOG)
MERGE_HISTORY = Table(
    "merge_history",
    {
        "run_id": "string",
        "merged_at": "timestamp",
        "ingestion_date": "date",
        "version": "int",
        "rows_inserted": "bigint",
        "rows_updated": "bigint",
        "rows_changed": "bigint",
        "rows_copied": "bigint",
        "rows_output": "bigint",
    },
    StorageMode.LOG,
)
BACKFILLED_FILES = Table(
    "backfilled_files",
    {
        "ingestion_date": "date",
        "source_name": "string",
        "file_id": "bigint",
        "run_id": "string",
    },
    StorageMode.PARTITIONED,
    partition_by=("ingestion_date",),
)
MODEL_SCORES = Table(
    "model_scores",
    {
        "run_id": "string",
        "model": "string",
        "measure": "string",
        "train_rows": "bigint",
        "test_rows": "bigint",
        "model_score": "double",
        "baseline_score": "double",
    },
    StorageMode.LOG,
)
