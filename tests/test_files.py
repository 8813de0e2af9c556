"""Tests for discovering and ingesting raw JSON files via the source registry."""

from compsmith.jobs.files import ingest_files
from compsmith.jobs.runs import Run
from compsmith.plans.registry import active_sources
from compsmith.sources import tables
from compsmith.sources.json_folders import read_json_folders
from tests.support import make_df, march, values
from tests.worked_example import DATA_BY_BRACKET, DATA_BY_YEAR, make_json_document

FIRST_DAY_PARTITION = "ingestion_date=2026-03-01"


def make_source_registry(spark, locations):
    rows = [
        {
            "metadata_id": metadata_id,
            "source_name": name,
            "target_path": folder,
            "source_url": url,
        }
        for metadata_id, (name, (folder, url)) in enumerate(locations.items())
    ]
    return make_df(spark, tables.SOURCE_REGISTRY, rows)


def write_files(root, file_contents):
    for path, text in file_contents.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(text.encode())
    return str(root)


def test_read_json_folders_preserves_payloads_and_filters_by_date(spark, tmp_path):
    file_contents = {
        f"feeds/{FIRST_DAY_PARTITION}/multiples.json": '{\r\n "data": {"café": {}}\n}\n',
        f"feeds/{FIRST_DAY_PARTITION}/multiples-by-year.json": '{"data": {',
        f"feeds/{FIRST_DAY_PARTITION}/empty.json": "",
        f"feeds/{FIRST_DAY_PARTITION}/notes.txt": "not a document",
        "us/100% east/ingestion_date=2026-03-02/east coast.json": "{}",
    }
    locations = {
        "ma_multiples": (
            "feeds",
            "https://feeds.invalid/v1/multiples.json?next=/a#top",
        ),
        "ma_multiples_by_year": ("feeds", "multiples-by-year.json"),
        "empty": ("feeds", "empty.json"),
        "east": ("us/100% east", "east coast.json"),
    }
    root = write_files(tmp_path, file_contents)
    sources_df = active_sources(make_source_registry(spark, locations))

    first_day_df = read_json_folders(sources_df, root, [march(1)])

    assert values(first_day_df, "source_name", "source_file", "payload") == [
        ("ma_multiples", "ma_multiples", '{\r\n "data": {"café": {}}\n}\n'),
        ("ma_multiples_by_year", "ma_multiples_by_year", '{"data": {'),
    ]
    all_dates_df = read_json_folders(sources_df, root)
    assert values(all_dates_df, "ingestion_date", "source_name")[-1] == (
        march(2),
        "east",
    )
    assert read_json_folders(sources_df, root, [march(3)]).isEmpty()
    assert read_json_folders(sources_df, str(tmp_path / "absent")).isEmpty()


def test_ingest_reports_status_of_every_expected_file_without_failing(
    spark, lake, tmp_path
):
    file_contents = {
        f"in/{FIRST_DAY_PARTITION}/a.json": make_json_document(DATA_BY_BRACKET),
        f"in/{FIRST_DAY_PARTITION}/b.json": make_json_document(DATA_BY_YEAR),
        f"in/{FIRST_DAY_PARTITION}/c.json": "[]",
        f"in/{FIRST_DAY_PARTITION}/twice.json": make_json_document(DATA_BY_BRACKET),
    }
    locations = {name: ("in", f"{name}.json") for name in "abcd"}
    locations |= {
        "e": ("in", "twice.json"),
        "f": ("in", "x/twice.json"),
        "g": ("in/../in", "a.json"),
    }
    locations |= {"h": ("in", "https://feeds.invalid/"), "i": (None, "a.json")}
    layouts = [
        {"source_name": "a", "source_file": "ma_multiples"},
        {"source_name": "b", "source_file": "ma_multiples_by_year"},
    ]
    layouts = make_df(spark, tables.DELIVERIES, layouts).select(
        "source_name", "source_file"
    )
    root = write_files(tmp_path / "inbox", file_contents)

    report_df = ingest_files(
        lake, Run(), make_source_registry(spark, locations), layouts, root, [march(1)]
    )

    assert values(
        report_df, "source_name", "status", "size_bytes", "cells", "total_deals"
    ) == [
        ("a", "ok", len(make_json_document(DATA_BY_BRACKET)), 5, 66),
        ("b", "ok", len(make_json_document(DATA_BY_YEAR)), 6, 74),
        ("c", "unreadable", 2, 0, 0),
        ("d", "missing", 0, 0, 0),
        *((name, "bad_path", 0, 0, 0) for name in "efghi"),
    ]
    assert values(report_df, "source_name", "file_path")[0] == (
        "a",
        f"in/{FIRST_DAY_PARTITION}/a.json",
    )
    assert lake.read(tables.STAGED_CELLS).count() == 11


def test_small_files_do_not_create_one_task_per_file(spark, tmp_path):
    locations = {str(index): (f"feeds/{index}", "a.json") for index in range(400)}
    file_contents = {
        f"{folder}/{FIRST_DAY_PARTITION}/{name}": "{}"
        for folder, name in locations.values()
    }
    root = write_files(tmp_path, file_contents)
    sources_df = active_sources(make_source_registry(spark, locations))
    sc = spark.sparkContext

    sc.setLocalProperty("spark.jobGroup.id", "many files")
    source_names = values(
        read_json_folders(sources_df, root, [march(1)]), "source_name"
    )
    sc.setLocalProperty("spark.jobGroup.id", None)

    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("many files"))
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    assert source_names == sorted((name,) for name in locations)
    assert max(stage.numTasks for stage in stages if stage) <= max(
        8, sc.defaultParallelism
    )


def test_direct_read_and_directory_listing_return_same_deliveries(spark, tmp_path):
    file_contents = {
        f"in/{FIRST_DAY_PARTITION}/{name}": name * size
        for name, size in zip("abc", (2**23, 5, 0))
    }
    root = write_files(
        tmp_path / "100% inbox",
        file_contents | {f"in/{FIRST_DAY_PARTITION}/folder/a": "{}"},
    )
    file_names = ("a", "b", "c", "folder", "absent", "long" * 100, "nul\0")
    locations = {name: ("in", name) for name in file_names} | {
        "below": (f"in/{FIRST_DAY_PARTITION}/b", "a")
    }
    sources_df = active_sources(make_source_registry(spark, locations))

    direct_rows, listed_rows = (
        values(read_json_folders(sources_df, root, dates), *tables.DELIVERIES.columns)
        for dates in ([march(1), march(1), march(2)], None)
    )

    assert len(direct_rows) == 2 and direct_rows == listed_rows


def test_reads_files_with_dot_or_underscore_prefix(spark, tmp_path):
    file_names = [".a.json", "_b.json"]
    root = write_files(
        tmp_path, {f"in/{FIRST_DAY_PARTITION}/{name}": "{}" for name in file_names}
    )
    sources_df = active_sources(
        make_source_registry(spark, {name: ("in", name) for name in file_names})
    )
    assert values(
        read_json_folders(sources_df, root, [march(1)]), "source_name"
    ) == list(zip(file_names))
