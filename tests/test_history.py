"""Tests for point-in-time snapshots and for repairs after late-arriving documents."""

import pytest

from compsmith.domain import BUSINESS_KEY, MEASURES
from compsmith.jobs.backfill import backfill, get_pending_dates, repair
from compsmith.jobs.bronze import land_documents
from compsmith.jobs.daily import run_daily
from compsmith.jobs.history import get_canonical_snapshots
from compsmith.jobs.runs import Run
from compsmith.plans.quality import get_latest_reports
from compsmith.queries import canonical, end_to_end
from compsmith.sources import tables
from compsmith.sources.lake import Lake
from tests.support import (
    SimulatedStorageError,
    make_cell,
    export_tables,
    make_df,
    march,
    outage,
    values,
)
from tests.worked_example import make_delivery, make_json_document, make_quartiles

CELL_COLUMNS = (*BUSINESS_KEY, *MEASURES, "ingestion_date")


def make_medians_delivery(
    file_id, day, medians_by_sub_vertical, source="first", hours=1
):
    data = {
        sub_vertical: {"under_5m_ev": {"ev_ebitda": make_quartiles(30, 1, median, 50)}}
        for sub_vertical, median in medians_by_sub_vertical.items()
    }
    delivery = make_delivery(
        file_id, "ma_multiples", make_json_document(data), march(day), hours
    )
    return delivery | {"source_name": source}


ON_TIME_DELIVERIES = [
    make_medians_delivery(1, 1, {"reverts": 5, "vanishes": 5, "stays": 5}),
    make_medians_delivery(2, 2, {"reverts": 6, "corrected": 6}, hours=3),
    make_medians_delivery(3, 3, {"redated": 7}),
]
LATE_DELIVERIES = [
    make_medians_delivery(4, 1, {"vanishes": 5}, source="second", hours=4),
    make_medians_delivery(5, 2, {"reverts": 6}, source="second", hours=30),
    make_medians_delivery(6, 2, {"reverts": 6, "corrected": 9}, hours=4),
    make_medians_delivery(7, 4, {"redated": 7, "new": 8}, hours=4),
]
EXPECTED_RESTATEMENTS = [
    ("corrected", "revised", 6, 9, march(2)),
    ("new", "added", None, 8, march(4)),
    ("redated", "redated", 7, 7, march(4)),
    ("reverts", "revised", 6, 5, march(1)),
    ("vanishes", "withdrawn", 5, None, None),
]
RESTATEMENT_COLUMNS = (
    "sub_vertical",
    "change_type",
    "old_median",
    "new_median",
    "new_ingestion_date",
)


def test_as_of_queries_reproduce_each_daily_snapshot(spark, lake):
    deliveries = [
        make_medians_delivery(1, 1, {"a": 5, "b": 5}),
        make_medians_delivery(2, 2, {"a": 6}),
        make_medians_delivery(3, 3, {"a": 0}),
    ]
    registry = [{"metadata_id": 1, "source_name": "first"}]
    existing_cells = [make_cell(sub_vertical="b", ingestion_date=march(9))]
    export_tables(
        lake.base,
        {
            tables.SOURCE_REGISTRY: registry,
            tables.DELIVERIES: deliveries,
            tables.CANONICAL_CELLS: existing_cells,
        },
    )
    snapshots_by_date = {}
    for day in map(march, (1, 2, 2, 3)):
        run_daily(lake, day)
        snapshots_by_date[day] = values(
            lake.read(tables.CANONICAL_CELLS), *CELL_COLUMNS
        )

    for day, cells in snapshots_by_date.items():
        assert values(get_canonical_snapshots(lake, day), *CELL_COLUMNS) == cells
        assert (
            values(canonical.cells_as_of(spark, lake.root, day), *CELL_COLUMNS) == cells
        )
    assert values(
        get_canonical_snapshots(lake), "sub_vertical", "as_of_date", "change_type"
    ) == [
        ("a", march(1), "added"),
        ("a", march(2), "revised"),
        ("a", march(3), "unchanged"),
        ("b", march(1), "revised"),
        ("b", march(2), "unchanged"),
        ("b", march(3), "unchanged"),
    ]
    changes_df = canonical.batch_changes(spark, lake.root)
    assert values(changes_df, "ingestion_date", "sub_vertical", "change_type") == [
        (march(2), "a", "revised"),
        (march(2), "b", "removed"),
        (march(3), "a", "removed"),
    ]
    versions_df = canonical.cell_version_history(spark, lake.root)
    assert values(versions_df, "sub_vertical", "median_multiple") == [
        ("a", 5),
        ("a", 6),
        ("b", 5),
    ]


def test_resumed_backfill_matches_fresh_backfill_after_late_documents(
    spark, lake, tmp_path
):
    fresh_lake = Lake(spark, str(tmp_path / "fresh"))
    land_documents(
        fresh_lake,
        Run(),
        make_df(spark, tables.DELIVERIES, ON_TIME_DELIVERIES + LATE_DELIVERIES),
    )
    land_documents(lake, Run(), make_df(spark, tables.DELIVERIES, ON_TIME_DELIVERIES))
    backfill(lake, Run())
    land_documents(lake, Run(), make_df(spark, tables.DELIVERIES, LATE_DELIVERIES))
    assert get_pending_dates(lake) == [march(1), march(2), march(4)]

    def backfill_and_collect(target_lake, **options):
        cells = values(
            backfill(target_lake, Run(), **options),
            *CELL_COLUMNS,
            "first_ingestion_date"
        )
        reports_df = get_latest_reports(target_lake.read(tables.QUALITY_REPORTS))
        return cells, values(
            reports_df, "ingestion_date", "total_records", "valid_records"
        )

    cells, reports = backfill_and_collect(lake, dates_per_step=1)
    assert (cells, reports) == backfill_and_collect(fresh_lake)
    assert reports == [
        (march(1), 4, 2),
        (march(2), 3, 1),
        (march(3), 1, 1),
        (march(4), 2, 2),
    ]
    assert get_pending_dates(lake) == []


def test_repair_recovers_from_write_failures_without_duplicate_restatements(
    spark, lake
):
    land_documents(lake, Run(), make_df(spark, tables.DELIVERIES, ON_TIME_DELIVERIES))
    original_cells = values(backfill(lake, Run()), *CELL_COLUMNS)
    land_documents(lake, Run(), make_df(spark, tables.DELIVERIES, LATE_DELIVERIES))

    with outage(tables.CANONICAL_CELLS), pytest.raises(SimulatedStorageError):
        repair(lake, Run())
    assert values(lake.read(tables.CANONICAL_CELLS), *CELL_COLUMNS) == original_cells
    with outage(tables.BACKFILLED_FILES), pytest.raises(SimulatedStorageError):
        repair(lake, Run())
    repair(lake, Run())

    repaired_version = lake.current(tables.CANONICAL_CELLS)
    assert repair(lake, Run()).isEmpty()
    assert lake.current(tables.CANONICAL_CELLS) == repaired_version
    assert (
        values(lake.read(tables.RESTATEMENTS), *RESTATEMENT_COLUMNS)
        == EXPECTED_RESTATEMENTS
    )


def test_delivery_at_cutoff_is_on_time(spark, tmp_path):
    data_dir = export_tables(
        tmp_path, {tables.DELIVERIES: ON_TIME_DELIVERIES + LATE_DELIVERIES}
    )
    assert (
        values(end_to_end.late_document_repair(spark, data_dir), *RESTATEMENT_COLUMNS)
        == EXPECTED_RESTATEMENTS
    )
