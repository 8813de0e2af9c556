"""Tests for the tables and views that a lake publishes to the Spark catalog."""

import pyarrow as pa
import pytest

from compsmith.jobs import serving
from compsmith.queries.star import serving_catalog_publish
from compsmith.sources.lake import Lake
from tests.support import assert_same_rows, database, records, run_sql_statement

STATEMENT_NAMES_BY_VIEW = {
    serving.INDUSTRY_VIEW: "industry_summary_view",
    serving.SIZE_VIEW: "size_summary_view",
    serving.TREND_VIEW: "trend_summary_view",
    serving.RELIABILITY_VIEW: "reliability_summary_view",
    "pipeline_audit": "run_audit",
}


def expected_column_profile(column):
    non_null_values = column.drop_null().to_pylist()
    is_string = column.type == pa.string()
    is_numeric = (
        bool(non_null_values)
        and not is_string
        and not pa.types.is_timestamp(column.type)
    )
    return {
        "row_count": len(column),
        "null_count": column.null_count,
        "distinct_values": len(set(non_null_values)) if is_string else None,
        "absolute_sum": (
            pytest.approx(float(sum(map(abs, non_null_values)))) if is_numeric else None
        ),
    }


def test_views_and_audit_are_queryable_from_another_session(
    spark, tmp_path, awkward_dir
):
    lake = Lake(
        spark.newSession(), str(tmp_path), base=awkward_dir, database="published"
    )
    for _ in range(2):
        serving.register_star(lake)
        serving.publish_audit(lake)

    reader_session = spark.newSession()
    connection = database(awkward_dir)
    assert reader_session.sql("SHOW TABLES IN published").count() == 10
    for view_name, statement_name in STATEMENT_NAMES_BY_VIEW.items():
        assert_same_rows(
            reader_session.table(f"published.{view_name}"),
            run_sql_statement(connection, statement_name),
        )


def test_column_profiles_reflect_star_schema_reload(spark, awkward_dir):
    profiles = {
        (row.pop("phase"), row.pop("object_name"), row.pop("column_name")): row
        for row in records(serving_catalog_publish(spark, awkward_dir))
    }

    connection = database(awkward_dir)
    expected = {
        ("before", name): run_sql_statement(connection, sql)
        for name, sql in STATEMENT_NAMES_BY_VIEW.items()
    }
    assert len(profiles) == 2 * sum(table.num_columns for table in expected.values())
    view_columns = expected["before", serving.RELIABILITY_VIEW].column_names
    reloaded = run_sql_statement(connection, "serving_star_load").select(view_columns)
    for phase_and_view, table in (
        expected | {("after", serving.RELIABILITY_VIEW): reloaded}
    ).items():
        for name in table.column_names:
            assert profiles[*phase_and_view, name] == expected_column_profile(
                table[name]
            )
