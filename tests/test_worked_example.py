"""Check every layer of the worked example against hand-computed results."""

import pytest

from compsmith.jobs.backfill import run_initial_load
from compsmith.jobs.runs import Run
from compsmith.jobs.serving import read_star
from compsmith.plans import integrity, marts, views
from compsmith.plans.star import deduplicate_facts
from compsmith.sources import tables
from compsmith.sources.lake import Lake
from tests.support import make_df, values
from tests.worked_example import build_example_tables


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    lake = Lake(spark, str(tmp_path_factory.mktemp("example")))
    run_initial_load(
        lake,
        Run(),
        make_df(spark, tables.DELIVERIES, build_example_tables()[tables.DELIVERIES]),
    )
    return lake


def filter_saas(df):
    return df.filter("sub_vertical = 'saas'")


def test_low_deal_count_fails_quality_check_but_valid_cells_are_merged(loaded):
    report_df = loaded.read(tables.QUALITY_REPORTS)
    assert values(report_df, "total_records", "quality_score", "quality_status") == [
        (11, 90.91, "FAILED")
    ]
    assert loaded.read(tables.CANONICAL_CELLS).count() == 10


def test_benchmark_mart_prefers_the_ebitda_deal_count(loaded):
    assert values(loaded.read(tables.BENCHMARK_MART), "*") == [
        ("dental-practice", "under_5m_ev", None, 0.8, None, None, 10),
        ("saas", "5m_25m_ev", 12, None, 9, 15, 15),
        ("saas", "under_5m_ev", 8, 2, 6, 10, 12),
    ]


def test_yoy_change_is_null_after_gaps_and_compares_across_metrics_by_default(loaded):
    mixed_metric_df = filter_saas(loaded.read(tables.TREND_MART))
    same_metric_df = filter_saas(
        marts.valuation_trend(loaded.read(tables.CANONICAL_CELLS), same_metric=True)
    )
    assert values(mixed_metric_df, "year", "yoy_change") == [
        (2018, None),
        (2019, 25),
        (2020, -80),
        (2022, None),
    ]
    assert values(same_metric_df, "year", "yoy_change") == [
        (2018, None),
        (2019, 25),
        (2020, None),
        (2022, None),
    ]


def test_ranking_gives_ties_the_same_rank_and_skips_the_next(loaded):
    assert values(
        loaded.read(tables.RANKING_MART), "year", "industry", "rank", "percentile"
    ) == [
        (2018, "saas", 1, 100),
        (2019, "dental-practice", 1, 100),
        (2019, "saas", 1, 100),
        (2019, "trucking", 3, 0),
        (2022, "saas", 1, 100),
    ]


def test_size_premium_is_relative_to_the_industry_mean(loaded):
    premiums = values(
        loaded.read(tables.SIZE_MART), "sub_vertical", "valuation_premium"
    )
    assert premiums == [("dental-practice", None), ("saas", -20), ("saas", 20)]


def test_star_schema_is_complete_and_passes_integrity_checks(loaded):
    fact_df, dimensions = read_star(loaded)
    assert (
        fact_df.count() == views.reliability_summary(fact_df, dimensions).count() == 19
    )
    assert values(dimensions.industry, "industry_group") == [
        ("Healthcare",),
        ("Industrial",),
        ("Technology",),
    ]
    assert values(dimensions.metric, "metric_key", "metric_name") == [
        (1, "EV/EBITDA"),
        (2, "EV/Revenue"),
    ]
    assert (
        values(integrity.check_key_constraints(fact_df, dimensions), "violating_rows")
        == [(0,)] * 15
    )

    cells_df = loaded.read(tables.CANONICAL_CELLS)
    assert integrity.find_missing_dimension_values(cells_df, dimensions).isEmpty()
    assert (
        values(
            integrity.reconcile_cells_with_fact(cells_df, fact_df, dimensions), "status"
        )
        == [("equal",)] * 10
    )


def test_industry_view_counts_deals_once_per_mart_unless_deduplicated(loaded):
    fact_df, dimensions = read_star(loaded)
    summary_df = filter_saas(views.industry_summary(fact_df, dimensions))
    deduplicated_summary_df = filter_saas(
        views.industry_summary(deduplicate_facts(fact_df), dimensions)
    )
    assert values(summary_df, "*") == [("saas", "Technology", 11.5, 8, 15, 7, 122)]
    assert values(deduplicated_summary_df, "*") == [
        ("saas", "Technology", 11.5, 8, 15, 7, 61)
    ]


def test_trend_view_sets_yoy_change_only_on_first_duplicate_row(loaded):
    trend_df = views.trend_summary(*read_star(loaded))
    assert trend_df.count() == 10
    assert values(trend_df.dropna(), "sub_vertical", "year", "yoy_change_pct") == [
        ("saas", 2019, 25)
    ]


def test_views_support_ev_revenue_metric(loaded):
    star = read_star(loaded)
    # The bracket cell (2.0) is in two marts; the yearly cell (2.5) is unranked, so it is in one.
    summary_df = filter_saas(views.industry_summary(*star, "ev_revenue"))
    assert values(summary_df, "avg_median_ev_revenue") == [(6.5 / 3,)]
    assert values(
        filter_saas(views.size_summary(*star, "ev_revenue")), "avg_median_ev_revenue"
    ) == [(2,)]
    assert values(
        views.trend_summary(*star, "ev_revenue"), "year", "median_ev_revenue"
    ) == [(2020, 2.5)]
