"""Test row order, empty input handling and documentation across the built-in queries."""

from pathlib import Path

import pytest

from compsmith.queries.catalog import QUERIES
from tests.awkward import generate_edge_case_tables
from tests.support import export_tables


def by_rank(row):
    return (row["rank"] is None, row["rank"])


SORT_KEYS = {
    "highest_multiples": by_rank,
    "lowest_multiples": by_rank,
    "widest_spread": by_rank,
    "strongest_size_premium": by_rank,
    "largest_increase": by_rank,
    "largest_decline": by_rank,
    "best_supported": by_rank,
    "thinnest_samples": by_rank,
    "multiple_by_bracket": lambda row: row["bracket_order"],
    "trend_since_2018": lambda row: (row["sub_vertical"], row["year"]),
    "quality_history": lambda row: -row["execution_timestamp"].timestamp(),
}
EMPTY_INPUT_ROW_COUNTS = {
    "column_constraint_check": 14,
    "daily_run_restart": 3,
    "dim_bracket_scd1": 5,
    "serving_catalog_publish": 80,
    "star_integrity_check": 15,
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return export_tables(
        tmp_path_factory.mktemp("empty"),
        {table: [] for table in generate_edge_case_tables(0)},
    )


@pytest.mark.parametrize("name", SORT_KEYS)
def test_query_returns_sorted_rows(result_on, awkward_dir, name):
    keys = [SORT_KEYS[name](row) for row in result_on(awkward_dir).to_pylist()]
    assert keys == sorted(keys)


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(result_on, empty_dir, name):
    assert result_on(empty_dir).num_rows == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


def test_every_query_is_documented():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [
        name
        for name, query in QUERIES.items()
        if not query.__doc__ or f"`{name}`" not in readme
    ] == []
