"""Test the physical plan properties that determine whether the jobs scale to very large data."""

import io
import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import redirect_stdout

import pytest
from pyspark.sql.functions import col, floor, lit, spark_partition_id, when

from compsmith.jobs.bronze import land_documents
from compsmith.jobs.runs import Run
from compsmith.jobs.serving import read_star
from compsmith.models.year_index import year_index
from compsmith.operators.joins import join_summary
from compsmith.operators.ordering import running_totals, sort_balanced, with_previous
from compsmith.operators.rows import repeat_rows
from compsmith.plans.calendar import filter_by_date, filter_by_matching_dates
from compsmith.plans.documents import flatten
from compsmith.plans.views import reliability_summary
from compsmith.queries.catalog import QUERIES
from compsmith.sources import tables
from compsmith.sources.lake import Lake
from tests.support import (
    export_tables,
    make_df,
    march,
    settings,
    values,
    make_yearly_cell,
)
from tests.worked_example import build_example_tables

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
# Make Spark plan and partition small test inputs as it would large ones.
LARGE_INPUT_CONF = NO_BROADCAST_CONF | {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.files.maxPartitionBytes": "1k",
}

EXPECTED_SHUFFLE_COUNTS = {
    "snapshot_parse_check": 0,
    "classification_review": 0,
    "out_of_range_cells": 0,
    "valid_staged_cells": 1,
    "approx_multiple_quantiles": 1,
    "approx_flooding_names": 1,
    "trend_by_metric": 1,
    "multiple_trend_forecast": 1,
    "fact_staging_rejects": 1,
    "cells_as_of": 2,
}


def get_physical_plan(df):
    buffer = io.StringIO()
    untruncated_conf = {"spark.sql.maxMetadataStringLength": "999"}
    with redirect_stdout(buffer), settings(df.sparkSession, untruncated_conf):
        df.explain()
    return buffer.getvalue()


def max_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    partition_sizes = Counter(
        df.select(spark_partition_id(), "*").toArrow()[0].to_pylist()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.fixture
def computed(spark, monkeypatch):
    """Return a list that captures every DataFrame written during the test."""
    written_dfs = []
    dataframe_cls = type(spark.range(0))
    original_write = dataframe_cls.write.fget

    def write_spy(df):
        written_dfs.append(df)
        return original_write(df)

    monkeypatch.setattr(dataframe_cls, "write", property(write_spy))
    return written_dfs


def test_written_and_returned_plans_have_no_python_udfs_or_cross_joins(
    spark, awkward_dir, computed
):
    def run_query(query):
        computed.append(query(spark.newSession(), awkward_dir))

    with ThreadPoolExecutor(6) as pool:
        list(pool.map(run_query, QUERIES.values()))

    assert len(computed) > 2 * len(QUERIES)
    for df in computed:
        assert not re.search(
            "Cartesian|NestedLoop|EvalPython|InPandas|InArrow", get_physical_plan(df)
        )


@pytest.mark.parametrize("name", EXPECTED_SHUFFLE_COUNTS)
def test_shuffle_count(spark, sample_dir, name):
    with settings(spark, LARGE_INPUT_CONF):
        assert (
            get_physical_plan(QUERIES[name](spark, sample_dir)).count("Exchange ")
            == EXPECTED_SHUFFLE_COUNTS[name]
        )


@pytest.mark.parametrize(
    "name",
    [
        "snapshot_parse_check",
        "snapshot_metadata",
        "snapshot_schema_drift",
        "source_freshness",
        "sub_vertical_census",
        "yearly_deal_activity",
    ],
)
def test_documents_are_parsed_once_before_any_shuffle(spark, sample_dir, name):
    with settings(spark, LARGE_INPUT_CONF):
        plan = get_physical_plan(QUERIES[name](spark, sample_dir))
    _, upstream_plan = plan.split("regexp_replace(payload")
    assert "Exchange" not in upstream_plan.partition("FileScan")[0]


def test_bronze_landing_does_not_shuffle_payload(spark, sample_dir, computed):
    QUERIES["bronze_landing"](spark, sample_dir)
    (plan,) = (get_physical_plan(df) for df in computed if "payload" in df.columns)
    assert " Exchange" not in plan
    assert "payload" not in plan.partition("BroadcastExchange")[2]


@pytest.mark.parametrize("name", ["silver_merge", "merge_newer_only"])
def test_merge_writes_cells_once(spark, sample_dir, computed, name):
    QUERIES[name](spark, sample_dir)
    assert sum("median_multiple" in df.schema.simpleString() for df in computed) == 1


def test_star_load_pivots_cells_once(spark, sample_dir, computed):
    QUERIES["serving_star_load"](spark, sample_dir)
    assert sum("valuation_cells" in get_physical_plan(df) for df in computed) == 1


def test_integrity_check_scans_fact_table_once_for_all_foreign_keys(
    spark, sample_dir, computed
):
    report_df = QUERIES["star_integrity_check"](spark, sample_dir)
    (references_df,) = computed
    for df in (references_df, report_df):
        assert get_physical_plan(df).count("fact_valuation.parquet") == 1


def test_year_index_handles_chain_of_1000_linked_years(spark):
    cells = [
        make_yearly_cell(
            2018 + offset + step, 10 * 1.001**step, sub_vertical=str(offset)
        )
        for offset in range(1000)
        for step in (0, 1)
    ]
    index_rows = values(
        year_index(make_df(spark, tables.CANONICAL_CELLS, cells)), "year_index"
    )
    assert [value for (value,) in index_rows] == pytest.approx(
        [100 * 1.001**n for n in range(1001)]
    )


def test_flattening_one_day_prunes_partitions_and_does_not_shuffle(lake):
    export_tables(lake.base, build_example_tables())
    land_documents(lake, Run(), lake.read(tables.DELIVERIES))

    plan = get_physical_plan(
        flatten(filter_by_date(lake.read(tables.LANDED_DOCUMENTS), march(1)))
    )

    assert re.search(r"PartitionFilters: \[[^]]*= 2026-03-01", plan)
    assert "Exchange" not in plan
    matching_dates_df = filter_by_matching_dates(
        lake.read(tables.LANDED_DOCUMENTS), lake.read(tables.DELIVERIES)
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*array_contains", get_physical_plan(matching_dates_df)
    )


def test_validation_pushes_down_date_filter_and_aggregates_before_shuffle(
    spark, sample_dir
):
    pre_shuffle_plan = get_physical_plan(
        QUERIES["cells_as_of"](spark, sample_dir)
    ).rpartition("Exchange ")[2]
    assert re.search(r"HashAggregate.*partial_", pre_shuffle_plan)
    assert "LessThanOrEqual(ingestion_date,2026-03-05)" in pre_shuffle_plan
    assert "staged_at" not in pre_shuffle_plan


def test_sources_to_load_prunes_payload_column(spark, sample_dir):
    assert "payload" not in get_physical_plan(
        QUERIES["sources_to_load"](spark, sample_dir)
    )


def test_hot_key_does_not_skew_partitions(spark):
    row_id = col("id")
    skewed_df = spark.range(0, 80_000, 1, 64).withColumn(
        "key", when(row_id % 2 == 1, row_id)
    )
    bucket = floor(row_id / 100)
    repeat_counts_df = spark.range(1).withColumn("times", lit(1_000_000))

    with settings(spark, LARGE_INPUT_CONF):
        assert max_partition_fraction(skewed_df.repartition("key")) > 0.5
        for result_df in (
            join_summary(
                skewed_df,
                skewed_df.groupBy("key").count(),
                ["key"],
                "count",
                max_broadcast=100,
            ),
            running_totals(
                skewed_df.withColumn("one", lit(1)), ["key"], ["id"], bucket, ["one"]
            ),
            with_previous(skewed_df, ["key"], ["id"], bucket, row_id),
            sort_balanced(skewed_df.select("key"), "key"),
            repeat_rows(repeat_counts_df, "times", "copy"),
        ):
            assert max_partition_fraction(result_df) < 0.25


def test_aqe_splits_skewed_industry_key_in_star_join(spark, sample_dir):
    fact_df, dimensions = read_star(Lake(spark, sample_dir))
    hot_key = dimensions.industry.where("is_current").first().industry_key
    skewed_key = when(col("valuation_key") % 3 == 0, hot_key).otherwise(
        col("industry_key")
    )
    skewed_df = fact_df.repartition(8).withColumn("industry_key", skewed_key)
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }

    with settings(spark, NO_BROADCAST_CONF | skew_join_conf):
        summary_df = reliability_summary(skewed_df, dimensions)
        summary_df.collect()
        assert re.search(
            r"Join\(skew=true\) \[industry_key", get_physical_plan(summary_df)
        )
