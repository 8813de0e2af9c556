"""Tests for batch job outputs, idempotency and failure recovery."""

from datetime import UTC, datetime

import pytest

from compsmith.jobs import merge, serving
from compsmith.jobs.backfill import backfill
from compsmith.jobs.bronze import land_documents, validate_landing
from compsmith.jobs.daily import QualityGateError, run_daily
from compsmith.jobs.gold import MARTS, publish_marts
from compsmith.jobs.quality import check_quality, quarantine_invalid_rows
from compsmith.jobs.runs import Run
from compsmith.plans.calendar import get_report_dates
from compsmith.plans.monitoring import aggregate_run_events
from compsmith.plans.quality import get_valid_cells
from compsmith.plans.registry import active_sources
from compsmith.plans.star import build_mart_measures, unpivot_marts
from compsmith.queries.monitoring import run_health
from compsmith.sources import tables
from compsmith.sources.lake import Lake
from tests.support import (
    SimulatedStorageError,
    assert_same_rows,
    make_cell,
    export_tables,
    make_df,
    march,
    outage,
    values,
)
from tests.worked_example import (
    make_delivery,
    make_json_document,
    build_example_tables,
    make_quartiles,
)


@pytest.fixture
def awkward_lake(spark, tmp_path, awkward_dir):
    return Lake(spark, str(tmp_path), base=awkward_dir)


def make_revised_delivery(file_id, day, median):
    data = {"saas": {"under_5m_ev": {"ev_ebitda": make_quartiles(30, 1, median, 50)}}}
    return make_delivery(file_id, "ma_multiples", make_json_document(data), day)


def get_revised_cell(lake):
    cells_df = lake.read(tables.CANONICAL_CELLS)
    revised_df = cells_df.filter(
        "ev_bracket = 'under_5m_ev' AND metric_type = 'ev_ebitda'"
    )
    (row,) = values(
        revised_df, "median_multiple", "first_ingestion_date", "ingestion_date"
    )
    return row


def test_landing_rerun_reloads_full_sources_and_preserves_other_documents(spark, lake):
    export_tables(
        lake.base,
        build_example_tables(make_delivery(3, "ma_multiples", None, march(2))),
    )
    sources_df = active_sources(lake.read(tables.SOURCE_REGISTRY))
    land_documents(lake, Run(), lake.read(tables.DELIVERIES), sources_df)
    new_deliveries = [
        make_delivery(4, "ma_multiples", "{}"),
        make_delivery(5, "ma_multiples_by_year", "{}"),
        make_delivery(6, "ma_multiples", "{}", march(2)),
    ]

    copied_df = land_documents(
        lake,
        Run(),
        make_df(spark, tables.DELIVERIES, new_deliveries),
        sources_df,
        march(1),
    )

    assert values(copied_df, "file_id", "payload") == [(4, "{}")]
    assert values(lake.read(tables.LANDED_DOCUMENTS), "file_id") == [(2,), (3,), (4,)]
    assert lake.dates(tables.LANDED_DOCUMENTS) == [march(1), march(2)]


def test_landing_rerun_does_not_rewrite_incremental_payloads(spark, lake):
    export_tables(lake.base, build_example_tables())
    deliveries_df = lake.read(tables.DELIVERIES)
    for _ in range(2):
        land_documents(
            lake,
            Run(),
            deliveries_df,
            active_sources(lake.read(tables.SOURCE_REGISTRY)),
        )
    all_versions_df = spark.read.parquet(lake.folder(tables.LANDED_DOCUMENTS))
    assert values(all_versions_df, "file_id") == [(1,), (1,), (2,)]

    land_documents(lake, Run(), deliveries_df)
    assert values(lake.read(tables.LANDED_DOCUMENTS), "load_type") == [
        ("FULL",),
        ("FULL",),
    ]


def test_landing_validation_passes_only_when_every_source_is_readable(lake):
    export_tables(
        lake.base, build_example_tables(make_revised_delivery(3, march(2), 9))
    )
    sources_df = active_sources(lake.read(tables.SOURCE_REGISTRY))
    land_documents(lake, Run(), lake.read(tables.DELIVERIES), sources_df)

    validation_df = validate_landing(lake, Run(), sources_df)

    assert values(validation_df, "*") == [
        (march(1), 2, 2, 1, 1, 3, True, "PASSED"),
        (march(2), 2, 1, 1, 0, 1, False, "FAILED"),
    ]


def test_second_daily_run_updates_matched_cells_and_preserves_others(spark, lake):
    export_tables(
        lake.base, build_example_tables(make_revised_delivery(3, march(2), 9))
    )

    runs = [run_daily(lake, march(1)), run_daily(lake, march(2))]

    run_metrics = [
        (run.files_copied, run.records_read, run.records_written, run.records_rejected)
        for run in runs
    ]
    assert run_metrics == [(2, 11, 10, 1), (1, 1, 1, 0)]
    assert get_revised_cell(lake) == (9, march(1), march(2))
    history_df = lake.read(tables.MERGE_HISTORY).drop(
        "run_id", "merged_at", "ingestion_date"
    )
    assert values(history_df, "*") == [(1, 10, 0, 0, 0, 10), (2, 0, 1, 1, 9, 10)]
    assert values(
        run_health(spark, lake.root), "runs", "success_rate", "records_read"
    ) == [(2, 1, 12)]
    assert (
        values(lake.read(tables.BRACKET_DRIFT), "drift")
        == [("matched",)] + [("missing",)] * 4
    )

    expected_counts = {
        tables.STAGED_CELLS: 1,
        tables.VALIDATED_CELLS: 1,
        tables.INDUSTRIES: 1,
        tables.BRACKETS: 5,
        tables.QUALITY_REPORTS: 2,
        tables.CANONICAL_CELLS: 10,
        **dict(zip(MARTS, (3, 6, 5, 3), strict=True)),
    }
    assert {
        table: spark.table(table.sql_name).count() for table in expected_counts
    } == expected_counts


def test_daily_run_without_deliveries_is_recorded_and_leaves_cells_unchanged(lake):
    export_tables(
        lake.base, build_example_tables() | {tables.CANONICAL_CELLS: [make_cell()]}
    )
    start_date = datetime.now(UTC).date()

    run_daily(lake)

    reports_df = lake.read(tables.QUALITY_REPORTS)
    assert start_date <= reports_df.first().ingestion_date <= datetime.now(UTC).date()
    assert values(reports_df, "total_records", "quality_score", "quality_status") == [
        (0, None, "FAILED")
    ]
    assert values(lake.read(tables.LANDING_REPORTS), "files_present", "status") == [
        (0, "FAILED")
    ]
    assert values(lake.read(tables.BENCHMARK_MART), "median_ev_ebitda") == [(5,)]


def test_enforced_quality_gate_fails_run_and_is_audited(lake):
    export_tables(lake.base, build_example_tables())

    with pytest.raises(QualityGateError):
        run_daily(lake, march(1), enforce_quality=True)

    (audit,) = aggregate_run_events(lake.read(tables.RUN_EVENTS)).collect()
    assert (audit.run_status, audit.records_read, audit.records_written) == (
        "FAILED",
        11,
        None,
    )
    assert "90.91" in audit.error_message
    assert not lake.has(tables.CANONICAL_CELLS)
    assert not lake.has(tables.BENCHMARK_MART)


@pytest.mark.parametrize(
    "table",
    [tables.CANONICAL_CELLS, tables.QUALITY_REPORTS, tables.BACKFILLED_FILES],
    ids=lambda table: table.name,
)
def test_backfill_resumes_after_any_write_failure(lake, table):
    export_tables(
        lake.base,
        build_example_tables(
            make_revised_delivery(3, march(2), 9),
            make_delivery(4, "ma_multiples", "", march(3)),
        ),
    )
    land_documents(lake, Run(), lake.read(tables.DELIVERIES))

    with outage(table, after=1), pytest.raises(SimulatedStorageError):
        backfill(lake, Run(), dates_per_step=1)
    assert lake.dates(tables.BACKFILLED_FILES) == [march(1)]
    cells_df = backfill(lake, Run())

    assert cells_df.count() == 10
    assert get_revised_cell(lake) == (9, march(1), march(2))
    assert values(
        lake.read(tables.QUALITY_REPORTS), "ingestion_date", "total_records"
    ) == [
        (march(1), 11),
        (march(2), 1),
        (march(3), 0),
    ]
    assert values(lake.read(tables.BACKFILLED_FILES), "file_id") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]


def test_backfill_of_older_range_preserves_newer_values(lake):
    export_tables(
        lake.base, build_example_tables(make_revised_delivery(3, march(2), 9))
    )
    land_documents(lake, Run(), lake.read(tables.DELIVERIES))

    assert backfill(lake, Run(), start=march(2)).count() == 1
    assert backfill(lake, Run(), end=march(1)).count() == 10
    assert get_revised_cell(lake) == (9, march(1), march(2))


def test_backfill_processes_late_arriving_document(spark, lake):
    for file_id, median, redo in ((1, 7, False), (2, 9, False), (2, 9, True)):
        land_documents(
            lake,
            Run(),
            make_df(
                spark,
                tables.DELIVERIES,
                [make_revised_delivery(file_id, march(1), median)],
            ),
        )
        backfill(lake, Run(), redo=redo)
        assert get_revised_cell(lake) == (median, march(1), march(1))


def test_quality_history_keeps_earlier_runs(lake):
    export_tables(
        lake.base,
        {
            tables.STAGED_CELLS: [
                make_cell(),
                make_cell(),
                make_cell(ingestion_date=march(2)),
            ]
        },
    )
    for _ in range(2):
        assert values(check_quality(lake, Run()), "quality_score") == [(0,), (100,)]
    assert lake.read(tables.QUALITY_REPORTS).count() == 4
    assert lake.read(tables.VALIDATED_CELLS).count() == 3


def test_quarantine_is_cleared_for_corrected_date(spark, lake):
    invalid_cells = [
        make_cell(deal_count=1, ingestion_date=march(day)) for day in (1, 2)
    ]
    export_tables(lake.base, {tables.STAGED_CELLS: invalid_cells})
    assert quarantine_invalid_rows(lake, Run()).count() == 2

    lake.replace(
        tables.STAGED_CELLS,
        make_df(spark, tables.STAGED_CELLS, [make_cell(ingestion_date=march(2))]),
    )
    assert quarantine_invalid_rows(lake, Run()).isEmpty()

    assert values(lake.read(tables.QUARANTINED_CELLS), "ingestion_date") == [
        (march(1),)
    ]
    assert values(lake.read(tables.ACCEPTED_CELLS), "ingestion_date") == [(march(2),)]


def test_merge_is_idempotent(awkward_lake):
    staged_df = awkward_lake.read(tables.STAGED_CELLS)
    second_run = Run()

    first_df = merge.merge_batches(
        awkward_lake, Run(), get_valid_cells(staged_df), get_report_dates(staged_df)
    )
    second_df = merge.merge_batches(
        awkward_lake,
        second_run,
        get_valid_cells(staged_df),
        get_report_dates(staged_df),
    )

    assert_same_rows(second_df, first_df)
    history_df = second_run.rows_in(awkward_lake, tables.MERGE_HISTORY)
    assert values(history_df, "version", "rows_inserted") == [
        (version, 0) for version in range(9, 17)
    ]


def test_quality_gate_records_held_batches(lake):
    staged_cells = [
        make_cell(),
        make_cell(sub_vertical="thin", deal_count=1),
        make_cell(sub_vertical="b", ingestion_date=march(2)),
    ]
    export_tables(lake.base, {tables.STAGED_CELLS: staged_cells})

    assert values(merge.merge_passing_batches(lake, Run()), "sub_vertical") == [("b",)]
    assert values(
        lake.read(tables.HELD_BATCHES), "ingestion_date", "quality_score"
    ) == [(march(1), 50)]


def test_facts_from_cells_match_facts_from_published_marts(awkward_lake):
    facts_df = unpivot_marts(
        build_mart_measures(awkward_lake.read(tables.CANONICAL_CELLS))
    )
    assert_same_rows(facts_df, unpivot_marts(publish_marts(awkward_lake)))


def test_rows_violating_staging_schema_are_rejected_with_reason(spark, lake):
    cells = [
        make_cell(p75=999_999.99995),
        make_cell(sub_vertical="x" * 101, metric_type="ev_revenue"),
    ]

    staged_df = serving.stage_facts(
        lake, build_mart_measures(make_df(spark, tables.CANONICAL_CELLS, cells))
    )

    assert values(staged_df, "source_gold_table") == [("gold_ev_bracket_analysis",)]
    assert values(lake.read(tables.FACT_REJECTS), "reject_reason") == [
        ("p75:fits_type",),
        ("sub_vertical:max_length",),
        ("sub_vertical:max_length",),
    ]


def test_star_load_restarts_without_duplicates(spark, awkward_lake):
    def run_star_load():
        marts = build_mart_measures(awkward_lake.read(tables.CANONICAL_CELLS))
        serving.load_star(
            awkward_lake, marts, awkward_lake.read(tables.STAGED_INDUSTRIES)
        )

    dimensions = (
        tables.DIM_INDUSTRY,
        tables.DIM_BRACKET,
        tables.DIM_YEAR,
        tables.DIM_METRIC,
    )
    original_dfs = {
        table: awkward_lake.read(table) for table in (*dimensions, tables.FACT)
    }
    with outage(tables.FACT), pytest.raises(SimulatedStorageError):
        run_star_load()
    assert_same_rows(awkward_lake.read(tables.FACT), original_dfs[tables.FACT])
    post_failure_dfs = {table: awkward_lake.read(table) for table in dimensions}

    run_star_load()

    for table in dimensions:
        assert_same_rows(awkward_lake.read(table), post_failure_dfs[table])
        key_columns = list(table.columns)[:2]
        original_keys = values(original_dfs[table], *key_columns)
        assert (
            values(post_failure_dfs[table], *key_columns)[: len(original_keys)]
            == original_keys
        )
    assert (
        spark.table(serving.RELIABILITY_VIEW).count()
        == awkward_lake.read(tables.FACT).count()
    )
    conflicts_df = awkward_lake.read(tables.INDUSTRY_CONFLICTS)
    assert (
        conflicts_df.count()
        == conflicts_df.filter("one_group <> other_group").count()
        > 0
    )


def make_staged_industries(spark, *rows):
    columns = tables.STAGED_INDUSTRIES.columns
    return make_df(
        spark, tables.STAGED_INDUSTRIES, (dict(zip(columns, row)) for row in rows)
    )


def test_late_industry_rows_are_rejected_and_replayed_rows_are_ignored(spark, lake):
    on_time_rows = [("a", "Energy", march(3)), ("a", "Consumer", march(5))]
    first_df = serving.load_industries(
        lake, make_staged_industries(spark, *on_time_rows)
    )
    late_row = ("a", "Other", march(2))

    second_df = serving.load_industries(
        lake, make_staged_industries(spark, *on_time_rows, late_row)
    )

    assert_same_rows(second_df, first_df)
    assert values(lake.read(tables.INDUSTRY_REJECTS), "*") == [
        (*late_row, serving.LATE_LOAD_REASON)
    ]


def test_industry_rows_over_max_length_are_rejected_without_new_scd_version(
    spark, lake
):
    valid_row = ("saas", "g" * 50, march(1))
    too_long_rows = [("saas", "g" * 51, march(2)), ("x" * 101, "Energy", march(1))]
    marts = build_mart_measures(make_df(spark, tables.CANONICAL_CELLS, [make_cell()]))

    serving.load_star(
        lake, marts, make_staged_industries(spark, valid_row, *too_long_rows)
    )

    versions_df = lake.read(tables.DIM_INDUSTRY)
    assert values(versions_df, "sub_vertical", "industry_group", "effective_from") == [
        valid_row
    ]
    assert values(lake.read(tables.INDUSTRY_REJECTS), "reject_reason") == [
        ("industry_group:max_length",),
        ("sub_vertical:max_length",),
    ]
    assert values(lake.read(tables.FACT), "load_date") == [(march(2),)] * 2
