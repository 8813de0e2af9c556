"""Test query edge cases against hand-computed results."""

from decimal import Decimal

import pytest

from compsmith.queries.catalog import QUERIES
from compsmith.sources import tables
from tests.support import (
    make_cell,
    export_tables,
    utc_timestamp,
    march,
    values,
    make_yearly_cell,
)
from tests.worked_example import make_delivery, make_json_document


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that runs the named query on the given input tables."""
    return lambda query_name, inputs: QUERIES[query_name](
        spark, export_tables(tmp_path, inputs)
    )


def make_industry_rows(*names):
    return [
        {
            "industry_key": key,
            "sub_vertical": name,
            "industry_group": "Energy",
            "is_current": True,
        }
        for key, name in enumerate(names)
    ]


def build_benchmark_star_schema(medians_by_industry):
    """Build the benchmark mart's EV/EBITDA facts and dimensions for small, mid and large brackets."""
    brackets = ("small", "mid", "large")
    facts = [
        {
            "industry_key": industry_key,
            "ev_bracket_key": -order,
            "metric_key": 1,
            "median_value": Decimal(median),
            "deal_count": 10 * (order + 1),
            "source_gold_table": tables.BENCHMARK_MART.name,
        }
        for industry_key, medians in enumerate(medians_by_industry.values())
        for order, median in enumerate(medians)
        if median is not None
    ]
    return {
        tables.FACT: facts,
        tables.DIM_INDUSTRY: make_industry_rows(*medians_by_industry),
        tables.DIM_BRACKET: [
            {"ev_bracket_key": -order, "ev_bracket": name, "bracket_order": order}
            for order, name in enumerate(brackets)
        ],
        tables.DIM_METRIC: [
            {"metric_key": 1, "metric_code": "ev_ebitda", "metric_name": "E"}
        ],
    }


# A single cell with medians 5, 5, invalid, 6, 5. March 3 has no valid row and March 5 has no batch.
TIME_SERIES_TABLES = {
    tables.STAGED_CELLS: [
        make_cell(ingestion_date=march(day), median_multiple=median)
        for day, median in {1: 5.0, 2: 5.0, 3: 9.0, 4: 6.0, 6: 5.0}.items()
    ]
}


def test_as_of_query_returns_latest_prior_record(answer):
    cells_df = answer("cells_as_of", TIME_SERIES_TABLES)
    assert values(cells_df, "median_multiple", "ingestion_date") == [(6, march(4))]


def test_invalid_row_does_not_close_version_and_reverted_value_opens_new_one(answer):
    versions_df = answer("cell_version_history", TIME_SERIES_TABLES)
    assert values(
        versions_df, "version", "median_multiple", "valid_to", "sightings"
    ) == [
        (1, 5, march(4), 2),
        (2, 6, march(6), 1),
        (3, 5, None, 1),
    ]


def test_batch_without_valid_rows_marks_all_cells_removed(answer):
    changes_df = answer("batch_changes", TIME_SERIES_TABLES)
    assert values(
        changes_df, "ingestion_date", "change_type", "old_median", "new_median"
    ) == [
        (march(3), "removed", 5, None),
        (march(4), "added", None, 6),
        (march(6), "revised", 6, 5),
    ]


def test_stale_cells_are_absent_or_invalid_and_days_stale_is_never_negative(answer):
    latest_batch = {"ingestion_date": march(8)}
    staged_rows = [
        make_cell(),
        make_cell(deal_count=9, **latest_batch),
        make_cell(sub_vertical="fresh", **latest_batch),
    ]
    staged_rows.append(make_cell(sub_vertical="never valid", deal_count=9))
    canonical_rows = [
        make_cell(ingestion_date=march(7)),
        make_cell(sub_vertical="ahead", ingestion_date=march(20)),
    ]
    stale_df = answer(
        "stale_cells",
        {tables.STAGED_CELLS: staged_rows, tables.CANONICAL_CELLS: canonical_rows},
    )
    assert values(
        stale_df, "sub_vertical", "last_confirmed", "days_stale", "reason"
    ) == [
        ("ahead", march(20), 0, "absent"),
        ("saas", march(1), 7, "invalid"),
    ]


def test_trailing_window_spans_exactly_168_hours(answer):
    def make_report(run_id, valid_records, **offset):
        return {
            "run_id": run_id,
            "dataset_name": "d",
            "execution_timestamp": utc_timestamp(march(1), **offset),
            "total_records": 10,
            "valid_records": valid_records,
        }

    reports = [
        make_report("a", 0),
        make_report("a", 0),
        make_report("b", 10, hours=168),
        make_report("c", 5, days=7),
    ]
    reports.append(make_report("d", 9, hours=168, microseconds=1))
    history_df = answer("quality_history", {tables.QUALITY_REPORTS: reports})
    assert values(history_df, "run_id", "recency", "trailing_score") == [
        ("a", 4, 0),
        ("b", 2, 50),
        ("c", 2, 50),
        ("d", 1, 80),
    ]


@pytest.mark.parametrize(
    "years, last", [('[2015, 2020, "2026"]', 2026), ('"n/a"', None)]
)
def test_metadata_fields_are_parsed_independently(answer, years, last):
    payload = (
        r'{"data": {}, "schema_version": 1.10, "min_cell_n": 10.0, "license": "café |", '
        f'"source": {{"|a": [2.0, "3|"]}}, "year_range": {years}}}'
    )
    metadata_df = answer(
        "snapshot_metadata",
        {tables.DELIVERIES: [make_delivery(1, "ma_multiples", payload)]},
    )
    assert values(
        metadata_df, "schema_version", "min_cell_n", "license", "source", "year_to"
    ) == [("1.10", None, "café |", '{"|a":[2.0,"3|"]}', last)]


def test_schema_drift_counts_null_valued_keys_and_uses_only_latest_deliveries(answer):
    def make_entry_delivery(file_id, day, entry):
        return make_delivery(
            file_id, "ma_multiples", make_json_document({"a": {"x": entry}}), march(day)
        )

    deliveries = [
        make_entry_delivery(1, 1, {"gone": 1}),
        make_entry_delivery(2, 1, {"m": {"n": None}}),
    ]
    deliveries.append(
        make_entry_delivery(3, 2, {"m": {"n": 1}, "M": {"n": 1}, "text": '{"k": 1}'})
    )
    drift_df = answer("snapshot_schema_drift", {tables.DELIVERIES: deliveries})
    assert values(
        drift_df, "field_level", "field_name", "occurrences", "first_seen"
    ) == [
        ("cell", "n", 3, march(1)),
        ("entry", "M", 1, march(2)),
        ("entry", "m", 2, march(1)),
        ("entry", "text", 1, march(2)),
        ("top", "data", 2, march(1)),
        ("top", "schema_version", 2, march(1)),
    ]


def test_deal_size_is_weighted_by_deal_count_excluding_missing_sizes(answer):
    entries = {
        "a": {"n_deals": 1, "median_deal_value_m": 10, "ev_ebitda": {}},
        "b": {"n_deals": "3", "median_deal_value_m": "30", "ev_revenue": None},
        "Other": {"n_deals": 5, "median_deal_value_m": "n/a"},
        "other-x": {"n_deals": 99, "median_deal_value_m": 1},
    }
    payload = make_json_document(
        {name: {"2020": entry, "unknown": entry} for name, entry in entries.items()}
    )
    inputs = {tables.DELIVERIES: [make_delivery(1, "ma_multiples_by_year", payload)]}
    assert values(answer("yearly_deal_activity", inputs), "*") == [
        (march(1), 2020, 3, 2, 9, 25)
    ]


def test_size_patterns_skip_missing_brackets_and_count_ties_as_neither_rise_nor_fall(
    answer,
):
    medians = {
        "up": (2, None, 5),
        "tie": (0, 3, 3),
        "down": (8, 4, 2),
        "lone": (1, None, None),
    }
    assert values(
        answer("size_consistency", build_benchmark_star_schema(medians)).drop(
            "industry_group"
        ),
        "*",
    ) == [
        ("down", 3, 0, 2, "falling", 0.25),
        ("tie", 3, 1, 0, "mixed", None),
        ("up", 2, 1, 0, "rising", 2.5),
    ]


def test_dashboard_metrics_are_weighted_by_deal_count(answer):
    pages_df = answer(
        "dashboard_page_extracts",
        build_benchmark_star_schema({"a": (2, None, 6), "b": (7, None, None)}),
    )
    overview_df = pages_df.filter(
        "page = 'dashboard_overview' AND industry_group IS NULL"
    )
    assert values(
        overview_df, "industries", "deals", "avg_multiple", "weighted_multiple"
    ) == [(2, 50, 5, 5.4)]
    assert values(pages_df.dropna(subset="rank"), "sub_vertical", "rank") == [
        ("a", 2),
        ("b", 1),
    ]
    deal_shares = values(
        pages_df.dropna(subset="deal_share_pct"), "ev_bracket", "deal_share_pct"
    )
    assert deal_shares == [("large", 60), ("small", 40)]


def test_median_of_even_count_averages_two_middle_values(answer):
    cells = [
        make_yearly_cell(2020, 1, sub_vertical="a"),
        make_yearly_cell(2021, 2, sub_vertical="a"),
    ]
    cells += [
        make_yearly_cell(2020, 5, sub_vertical="b"),
        make_yearly_cell(2020, 50, sub_vertical="unknown"),
    ]
    cells.append(make_yearly_cell(2021, 11, sub_vertical="b", deal_count=20))
    inputs = {
        tables.CANONICAL_CELLS: cells,
        tables.DIM_INDUSTRY: make_industry_rows("a", "b"),
    }
    cube_df = answer("market_overview_cube", inputs).filter("industry_group IS NULL")
    assert values(
        cube_df, "segment", "industries", "weighted_multiple", "median_of_medians"
    ) == [
        (None, 2, 6, 3.5),
        ("2020", 2, 3, 3),
        ("2021", 2, 8, 6.5),
    ]


def test_cell_exactly_on_iqr_fence_is_not_an_outlier(answer):
    # Q1 is 10.5 and Q3 is 15.5, so the 1.5 * IQR fences are 3 and 23.
    medians = dict(zip("abcdef", (3, 10, 12, 14, 16, 23.5), strict=True))
    cells = [
        make_yearly_cell(2020, median, sub_vertical=name)
        for name, median in medians.items()
    ]
    inputs = {
        tables.CANONICAL_CELLS: cells,
        tables.DIM_INDUSTRY: make_industry_rows(*medians),
    }
    outliers_df = answer("peer_outlier_cells", inputs)
    assert values(
        outliers_df, "sub_vertical", "peers", "peer_q1", "peer_q3", "side"
    ) == [("f", 6, 10.5, 15.5, "high")]


def test_forecast_extrapolates_doubling_series_with_missing_year(answer):
    cells = [
        make_yearly_cell(year, median)
        for year, median in {2018: 1, 2019: 2, 2021: 8}.items()
    ]
    cells += [
        make_yearly_cell(year, 5, sub_vertical="too short") for year in (2018, 2019)
    ]
    forecast_df = answer("multiple_trend_forecast", {tables.CANONICAL_CELLS: cells})
    (row,) = values(
        forecast_df, "years", "growth_factor", "forecast_year", "forecast_multiple"
    )
    assert row == pytest.approx((3, 2, 2022, 16))
