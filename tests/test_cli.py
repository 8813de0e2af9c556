"""End-to-end CLI test that builds a new lake from raw JSON files."""

import csv

from compsmith.cli import main
from compsmith.session import DEFAULT_SPARK_CONF
from tests.support import settings
from tests.worked_example import DATA_BY_BRACKET, DATA_BY_YEAR, make_json_document


def test_cli_ingests_json_files_and_serves_queries(spark, tmp_path, capsys):
    lake_dir, inbox_dir, report_dir = (
        str(tmp_path / name) for name in ("lake", "inbox", "report")
    )
    for day, name, data in (
        (1, "multiples-by-year", DATA_BY_YEAR),
        (2, "multiples", DATA_BY_BRACKET),
    ):
        partition_dir = tmp_path / "inbox" / "feeds" / f"ingestion_date=2026-03-0{day}"
        partition_dir.mkdir(parents=True)
        (partition_dir / f"{name}.json").write_text(make_json_document(data))
    top_industry_sql = (
        "SELECT concat(sub_vertical, ' from ', total_deal_count, ' deals') "
        "FROM vw_IndustryValuationSummary ORDER BY valuation_spread DESC LIMIT 1"
    )

    timezone_key = "spark.sql.session.timeZone"
    with settings(spark, {timezone_key: DEFAULT_SPARK_CONF[timezone_key]}):
        main(["register", lake_dir, "multiples-by-year", "retired"])
        main(
            [
                "register",
                lake_dir,
                "ma_multiples",
                "--url",
                "https://feeds.invalid/multiples.json",
            ]
        )
        main(["register", lake_dir, "retired", "--off"])
        main(["backfill", lake_dir, "--inbox", inbox_dir, "--end", "2026-03-01"])
        main(["daily", lake_dir, "--inbox", inbox_dir, "--date", "2026-03-02"])
        main(
            [
                "sql",
                lake_dir,
                "SELECT concat(count(*), ' ranked') FROM gold_industry_ranking",
            ]
        )
        main(["serve", lake_dir, "--database", "serving"])
        main(["stream", lake_dir, "runs", lake_dir])
        main(["query", lake_dir, "source_freshness"])
        main(["sql", lake_dir, top_industry_sql])
        main(
            ["sql", lake_dir, "SELECT concat(count(*), ' audited') FROM pipeline_audit"]
        )
        main(
            [
                "query",
                lake_dir,
                "cells_as_of",
                "--date",
                "2026-03-01",
                "--output",
                f"{report_dir}-past",
            ]
        )
        main(["as-of", lake_dir, "--output", f"{report_dir}-states"])
        main(
            [
                "repair",
                lake_dir,
                "--inbox",
                inbox_dir,
                "--output",
                f"{report_dir}-restated",
            ]
        )
        main(
            [
                "query",
                lake_dir,
                "active_sources",
                "--output",
                report_dir,
                "--format",
                "csv",
            ]
        )

    stdout = capsys.readouterr().out
    assert "files_copied=1, records_read=5" in stdout
    assert "|multiples-by-year|1|2026-03-01|1|1|" in stdout.replace(" ", "")
    assert "|5 ranked" in stdout and "|3 audited" in stdout
    expected_counts = {"past": 6, "states": 6 + 10, "restated": 0}
    assert {
        name: spark.read.parquet(f"{report_dir}-{name}").count()
        for name in expected_counts
    } == expected_counts
    assert spark.table("serving.FactValuation").count() == 19
    assert "saas from 122 deals" in stdout
    assert (tmp_path / "lake" / "hourly_run_activity").exists()
    (csv_path,) = (tmp_path / "report").glob("*.csv")
    source_names = {
        row["source_name"] for row in csv.DictReader(csv_path.read_text().splitlines())
    }
    assert source_names == {"ma_multiples", "multiples-by-year"}
