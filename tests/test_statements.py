"""Test each query that has a reference SQL statement against it, on clean and edge-case data."""

import pytest

from compsmith.queries.catalog import QUERIES
from compsmith.queries.statements import list_statement_names
from tests.support import assert_same_rows, database, run_sql_statement

STATEMENTS = {name: name for name in list_statement_names() if name in QUERIES}
STATEMENTS["stream_industry_scd2"] = "dim_industry_scd2"

# The reference SQL cannot reproduce generated keys, so only check they are unique and non-null.
SURROGATE_KEYS = {
    "bronze_to_silver": "valuation_id",
    "dim_bracket_scd1": "ev_bracket_key",
    "dim_industry_scd2": "industry_key",
    "dim_year_insert": "year_key",
    "fact_rebuild": "valuation_key",
    "industry_classification": "industry_id",
    "stream_industry_scd2": "industry_key",
}
# Run metadata columns only need to be non-null.
RUN_METADATA_COLUMNS = {"data_quality_run": ["run_id", "execution_timestamp"]}


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(result_on, data_dir, name):
    result = result_on(data_dir)
    expected = run_sql_statement(database(data_dir), STATEMENTS[name])
    assert expected.num_rows > 0

    if surrogate_key := SURROGATE_KEYS.get(name):
        assert len(result[surrogate_key].drop_null().unique()) == expected.num_rows
        result = result.drop_columns(surrogate_key)
    for column in RUN_METADATA_COLUMNS.get(name, []):
        assert result[column].null_count == 0
        result = result.drop_columns(column)
    assert_same_rows(result, expected)
