"""Compare multi-layer jobs with each layer's reference SQL, executed in sequence."""

import pytest

from compsmith.jobs.gold import read_marts
from compsmith.jobs.restart_drill import run_restart_drill
from compsmith.queries import end_to_end
from compsmith.queries.statements import statement
from compsmith.sources import tables
from compsmith.sources.lake import Lake
from tests.support import (
    assert_same_rows,
    database,
    records,
    run_sql_statement,
    to_arrow,
    values,
)


def replace_with_query_result(connection, table_name, query):
    """Materialize the query result and register it as ``table_name``."""
    connection.register(table_name, connection.sql(query).to_arrow_table())


def stage_documents(connection):
    cells_sql = statement("bronze_to_silver")
    replace_with_query_result(
        connection,
        "staged_cells",
        f"SELECT 0::BIGINT AS valuation_id, *, 0 AS staged_at FROM ({cells_sql})",
    )


def replay_history(connection):
    stage_documents(connection)
    connection.register("valuation_cells", to_arrow(tables.CELL_COLUMNS, []))
    replace_with_query_result(connection, "valuation_cells", statement("silver_merge"))


@pytest.fixture
def latest_day(data_dir):
    """Return a database connection with the latest date's documents landed, staged and merged."""
    connection = database(data_dir)
    latest_date_filter = (
        "ingestion_date = (SELECT max(ingestion_date) FROM bronze_files)"
    )
    replace_with_query_result(
        connection,
        "landed",
        f"SELECT * FROM ({statement('bronze_landing')}) WHERE {latest_date_filter}",
    )
    replace_with_query_result(
        connection,
        "bronze_files",
        "SELECT * FROM bronze_files SEMI JOIN landed USING (file_id)",
    )
    stage_documents(connection)
    replace_with_query_result(connection, "merge_counts", statement("merge_metrics"))
    replace_with_query_result(connection, "valuation_cells", statement("silver_merge"))
    return connection


def test_daily_run(spark, data_dir, latest_day):
    assert_same_rows(
        end_to_end.daily_valuation_run(spark, data_dir),
        run_sql_statement(latest_day, "silver_to_gold"),
    )


def test_restarted_run_matches_uninterrupted_run(spark, tmp_path, data_dir, latest_day):
    (report,) = run_sql_statement(latest_day, "data_quality_run").to_pylist()
    batch_counts = (report["total_records"], report["invalid_records"])
    file_count, full_load_count = latest_day.sql(
        "SELECT count(*), count_if(load_type = 'FULL') FROM landed"
    ).fetchall()[0]
    rows_inserted, rows_updated, rows_output = latest_day.sql(
        "SELECT rows_inserted, rows_updated, rows_output FROM merge_counts"
    ).fetchall()[0]
    lake = Lake(spark, str(tmp_path), base=data_dir)

    audit_df = run_restart_drill(lake, report["ingestion_date"])

    assert values(audit_df.drop("run_id", "error_message"), "*") == [
        (1, "FAILED", file_count, *batch_counts, 0, 0, rows_output - rows_inserted),
        (
            2,
            "SUCCEEDED",
            full_load_count,
            *batch_counts,
            rows_inserted,
            rows_updated,
            rows_output,
        ),
        (
            3,
            "SUCCEEDED",
            full_load_count,
            *batch_counts,
            0,
            rows_inserted + rows_updated,
            rows_output,
        ),
    ]
    assert [bool(row["error_message"]) for row in records(audit_df)] == [
        True,
        False,
        False,
    ]
    previous_runs_df = (
        Lake(spark, data_dir).read(tables.QUALITY_REPORTS).select("run_id")
    )
    assert values(lake.read(tables.QUALITY_REPORTS), "run_id") == values(
        previous_runs_df.union(audit_df.select("run_id").distinct()), "*"
    )
    assert_same_rows(read_marts(lake), run_sql_statement(latest_day, "silver_to_gold"))


def test_backfill_replay(spark, data_dir):
    connection = database(data_dir)
    stage_documents(connection)
    expected = connection.sql(f"""
        SELECT sub_vertical, ev_bracket, metric_type, source_year, p25, median_multiple, p75,
               deal_count, arg_min(source_file, ingestion_date) OVER same_key AS source_file,
               min(ingestion_date) OVER same_key AS first_ingestion_date, ingestion_date
        FROM ({statement("keyed_valid_cells")})
        WINDOW same_key AS (PARTITION BY cell)
        QUALIFY ingestion_date = max(ingestion_date) OVER same_key
        """)
    assert_same_rows(
        end_to_end.backfill_replay(spark, data_dir), expected.to_arrow_table()
    )


def test_initial_load_populates_industry_summary_view(spark, data_dir):
    connection = database(data_dir)
    replay_history(connection)
    expected = connection.sql(f"""
        SELECT sub_vertical, industry_group, avg(median_value) AS avg_median_ev_ebitda,
               min(median_value) AS min_median_ev_ebitda, max(median_value) AS max_median_ev_ebitda,
               max(median_value) - min(median_value) AS valuation_spread,
               sum(deal_count)::BIGINT AS total_deal_count
        FROM ({statement("fact_staging_unpivot")})
        JOIN ({statement("industry_classification")}) USING (sub_vertical)
        WHERE metric_code = 'ev_ebitda'
        GROUP BY ALL
        """)

    summary_df = end_to_end.snapshot_to_industry_summary(spark, data_dir)

    assert_same_rows(summary_df, expected.to_arrow_table())
    means = [row["avg_median_ev_ebitda"] for row in records(summary_df)]
    assert means == sorted(means, reverse=True)
