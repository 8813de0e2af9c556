"""Streaming jobs match the batch result regardless of micro-batch boundaries or restarts."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from compsmith.sources import tables
from compsmith.sources.lake import Lake
from compsmith.streaming.cells import (
    LIVE_SCORES,
    merge_continuously,
    score_continuously,
)
from compsmith.streaming.documents import (
    STREAMED_CELLS,
    UNREADABLE_DOCUMENTS,
    flatten_continuously,
)
from compsmith.streaming.industries import version_continuously
from compsmith.streaming.ledger import StateStore
from compsmith.streaming.run_monitor import HOURLY_ACTIVITY, monitor_continuously
from compsmith.streaming.runner import await_queries, read_stream
from tests.support import (
    assert_same_rows,
    make_cell,
    database,
    export_tables,
    make_df,
    utc_timestamp,
    march,
    outage,
    run_sql_statement,
    to_arrow,
    values,
)

# Maps the name of each stream's reference SQL statement to (job, input table, output table).
STATEFUL_STREAMS = {
    "stream_quality_scores": (score_continuously, tables.STAGED_CELLS, LIVE_SCORES),
    "stream_silver_upsert": (
        merge_continuously,
        tables.STAGED_CELLS,
        tables.CANONICAL_CELLS,
    ),
    "dim_industry_scd2": (
        version_continuously,
        tables.STAGED_INDUSTRIES,
        tables.DIM_INDUSTRY,
    ),
    "stream_run_monitor": (monitor_continuously, tables.RUN_EVENTS, HOURLY_ACTIVITY),
}


class FileStreamSource:
    """A test input directory in which each Parquet file is read as one micro-batch."""

    def __init__(self, lake, table):
        self.lake, self.table = lake, table
        self.source = Lake(lake.spark, f"{lake.root}-arrivals")
        self.folder = Path(self.source.folder(table))
        self.folder.mkdir(parents=True)

    def drop(self, *rows):
        file_index = len(list(self.folder.iterdir()))
        pq.write_table(
            to_arrow(self.table.columns, rows), self.folder / f"{file_index}.parquet"
        )
        return self

    def run(self, job, **options):
        await_queries(
            job(
                read_stream(self.source, self.table, max_batch_bytes=1),
                self.lake,
                **options,
            )
        )


def split_into_random_batches(data_dir, table):
    rows = pq.read_table(Path(data_dir) / f"{table.name}.parquet").to_pylist()
    random.Random(1).shuffle(rows)
    return rows[0::3], rows[1::3], rows[2::3]


@pytest.mark.parametrize("name", STATEFUL_STREAMS)
def test_out_of_order_stream_matches_batch_result_after_restart(
    spark, tmp_path, awkward_dir, name
):
    job, input_table, output_table = STATEFUL_STREAMS[name]
    lake = Lake(spark, str(tmp_path / "lake"), base=awkward_dir)
    first_batch, second_batch, third_batch = split_into_random_batches(
        awkward_dir, input_table
    )
    source = FileStreamSource(lake, input_table).drop(*first_batch).drop(*second_batch)

    with outage(output_table, after=1), pytest.raises(
        StreamingQueryException, match="Cannot write"
    ):
        source.run(job)
    source.drop(*third_batch).run(job)

    expected = run_sql_statement(database(awkward_dir), name)
    assert_same_rows(lake.read(output_table).select(expected.column_names), expected)


@pytest.mark.parametrize("name", STATEFUL_STREAMS)
def test_micro_batch_replay_is_idempotent_after_failure_before_commit(
    spark, tmp_path, awkward_dir, monkeypatch, name
):
    job, input_table, output_table = STATEFUL_STREAMS[name]
    lake = Lake(spark, str(tmp_path / "lake"), base=awkward_dir)
    stream_df = read_stream(Lake(spark, awkward_dir), input_table)
    original_replace = Lake.replace

    def replace_then_fail(lake, table, df):
        result = original_replace(lake, table, df)
        if table is output_table:
            raise RuntimeError("Stopped before the commit.")
        return result

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        patch.setattr(Lake, "replace", replace_then_fail)
        await_queries(job(stream_df, lake))
    await_queries(job(stream_df, lake))

    expected = run_sql_statement(database(awkward_dir), name)
    assert_same_rows(lake.read(output_table).select(expected.column_names), expected)


def test_documents_are_flattened_or_quarantined_exactly_once_across_restarts(
    lake, awkward_dir
):
    first_batch, second_batch, third_batch = split_into_random_batches(
        awkward_dir, tables.DELIVERIES
    )
    source = FileStreamSource(lake, tables.DELIVERIES)

    source.drop(*first_batch).run(flatten_continuously)
    source.drop(*second_batch).drop(*third_batch).run(flatten_continuously)
    source.run(flatten_continuously)

    connection = database(awkward_dir)
    assert_same_rows(
        lake.read(STREAMED_CELLS),
        run_sql_statement(connection, "stream_bronze_flatten"),
    )
    parse_results = run_sql_statement(connection, "snapshot_parse_check").to_pylist()
    parse_failures = sorted(
        (row["file_id"], row["parse_status"])
        for row in parse_results
        if row["parse_status"] != "ok"
    )
    assert (
        values(lake.read(UNREADABLE_DOCUMENTS), "file_id", "parse_status")
        == parse_failures
    )


def test_read_stream_raises_when_source_is_missing(lake):
    with pytest.raises(FileNotFoundError):
        read_stream(lake, tables.RUN_EVENTS)


def test_snapshot_table_streams_only_its_current_version(spark, lake):
    for _ in range(2):
        lake.replace(
            tables.STAGED_CELLS, make_df(spark, tables.STAGED_CELLS, [make_cell()])
        )
    await_queries(score_continuously(read_stream(lake, tables.STAGED_CELLS), lake))
    assert values(lake.read(LIVE_SCORES), "total_records", "valid_records") == [(1, 1)]


def test_late_duplicate_retracts_merged_cell(lake):
    export_tables(lake.base, {tables.CANONICAL_CELLS: [make_cell(deal_count=11)]})
    updated_cell = make_cell(deal_count=22, ingestion_date=march(2))
    new_cell = make_cell(sub_vertical="new")
    source = FileStreamSource(lake, tables.STAGED_CELLS)

    source.drop(updated_cell, new_cell).run(merge_continuously)
    assert values(lake.read(tables.CANONICAL_CELLS), "deal_count") == [(10,), (22,)]

    source.drop(updated_cell, new_cell).run(merge_continuously)
    assert values(lake.read(tables.CANONICAL_CELLS), "deal_count") == [(11,)]


def test_scd2_surrogate_keys_are_stable_and_not_reused_after_retraction(lake):
    def ingest_and_read_versions(industry_group, day):
        source.drop(
            {
                "sub_vertical": "a",
                "industry_group": industry_group,
                "load_date": march(day),
            }
        )
        source.run(version_continuously)
        return values(
            lake.read(tables.DIM_INDUSTRY),
            "industry_key",
            "industry_group",
            "effective_to",
        )

    source = FileStreamSource(lake, tables.STAGED_INDUSTRIES)
    assert ingest_and_read_versions("Energy", 5) == [(1, "Energy", None)]
    assert ingest_and_read_versions("Other", 2) == [
        (1, "Energy", None),
        (2, "Other", march(5)),
    ]
    assert ingest_and_read_versions("Consumer", 2) == [(1, "Energy", None)]
    assert ingest_and_read_versions("Financial", 9) == [
        (1, "Energy", march(9)),
        (3, "Financial", None),
    ]


def test_run_monitor_counts_late_events_and_ignores_duplicates(lake):
    source = FileStreamSource(lake, tables.RUN_EVENTS)
    for day in (20, 1, 20):
        source.drop(
            {
                "event_id": day,
                "event_time": utc_timestamp(march(day)),
                "run_status": "RUNNING",
            }
        )
        source.run(monitor_continuously)
    assert values(lake.read(HOURLY_ACTIVITY), "started") == [(1,), (1,)]


def test_streams_track_staging_overwrites_across_dates_reruns_and_restarts(
    spark, lake, tmp_path
):
    source_lake = Lake(spark, str(tmp_path / "source"))
    day1_fields, day2_fields = (
        {"ingestion_date": march(day), "deal_count": 10 * day} for day in (1, 2)
    )
    staging_snapshots = (
        [make_cell(sub_vertical=name, **day1_fields) for name in "ab"],
        [make_cell(sub_vertical=name, **day2_fields) for name in "abcdd"],
        [make_cell(sub_vertical=name, **day2_fields) for name in "ad"],
    )
    for cells in staging_snapshots:
        source_lake.replace(
            tables.STAGED_CELLS, make_df(spark, tables.STAGED_CELLS, cells)
        )
        staged_df = read_stream(source_lake, tables.STAGED_CELLS)
        await_queries(
            score_continuously(staged_df, lake) + merge_continuously(staged_df, lake)
        )

    assert values(lake.read(LIVE_SCORES), "total_records", "valid_records") == [
        (2, 2),
        (2, 2),
    ]
    assert values(lake.read(tables.CANONICAL_CELLS), "sub_vertical", "deal_count") == [
        ("a", 20),
        ("b", 10),
        ("d", 20),
    ]


def test_micro_batch_without_retractions_reads_only_its_date_partition(lake):
    source = FileStreamSource(lake, tables.STAGED_CELLS)
    source.drop(make_cell(), make_cell(sub_vertical="b", ingestion_date=march(2))).run(
        merge_continuously
    )
    # Corrupt the first date's state file so that any read of that partition fails.
    (state_file,) = Path(lake.root, "merge_ledger").glob(
        "slice=2026-03-01*/*/*/*.parquet"
    )
    state_file.write_text("not Parquet")

    source.drop(make_cell(deal_count=22, ingestion_date=march(2))).run(
        merge_continuously
    )

    assert values(lake.read(tables.CANONICAL_CELLS), "deal_count") == [(10,), (22,)]


def test_state_partition_is_compacted_at_max_entries(spark, lake):
    state_store = StateStore(
        "counters", {"id": "bigint", "value": "bigint"}, ["id"], max_entries=3
    )
    for batch_id in range(5):
        updates_df = spark.range(batch_id, batch_id + 2).selectExpr(
            "id", f"{batch_id} AS value"
        )
        entries = state_store.entries(lake, batch_id, ["only"])
        state_store.file(
            lake, entries, batch_id, updates_df.selectExpr("*", "'only' AS slice")
        )

    entries = state_store.entries(lake, 5, ["only"])
    assert len(entries["only"]) == 2
    assert values(state_store.read(lake, entries), "id", "value") == [
        (n, min(n, 4)) for n in range(6)
    ]
