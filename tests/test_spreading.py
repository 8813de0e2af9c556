"""Test that large inputs are repartitioned according to row count without changing results."""

import pytest
from pyspark.sql.functions import input_file_name, spark_partition_id

from compsmith.jobs.merge import merge_passing_batches
from compsmith.jobs.runs import Run
from compsmith.operators import spreading
from compsmith.plans import quality
from compsmith.sources import tables
from compsmith.sources.lake import Lake
from compsmith.streaming.cells import LIVE_SCORES, score_continuously
from compsmith.streaming.runner import await_queries, read_stream
from tests.support import make_cell, make_df, march, settings, values

ROWS_PER_TASK = 400
CELLS = [
    make_cell(valuation_id=day, sub_vertical=str(n), ingestion_date=march(day))
    for n in range(1000)
    for day in (1, 2)
]


@pytest.fixture(autouse=True)
def small_tasks(spark, monkeypatch):
    """Lower the rows-per-task target and set far too few shuffle partitions for the test data."""
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", ROWS_PER_TASK)
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        yield


def append_staged_cells(lake, cells):
    staged_df = make_df(lake.spark, tables.STAGED_CELLS, cells).coalesce(1)
    staged_df.write.parquet(f"{lake.base}/staged_cells.parquet", "append")


def max_partition_row_count(df, partition_col):
    return max(
        count
        for _, count in df.select(partition_col.alias("_"))
        .groupBy("_")
        .count()
        .collect()
    )


def test_quality_gated_merge_bounds_rows_per_task(lake):
    append_staged_cells(lake, CELLS)

    merged_df = merge_passing_batches(lake, Run())

    assert values(merged_df, "valuation_id", "ingestion_date") == [(1, march(2))] * 1000
    assert (
        2 * max_partition_row_count(merged_df, input_file_name()) < 1.25 * ROWS_PER_TASK
    )


def test_score_stream_bounds_rows_written_per_task(spark, lake):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    source = Lake(session, lake.base)
    target = Lake(session, lake.root)

    for cells in (CELLS, CELLS[:1200]):
        append_staged_cells(lake, cells)
        await_queries(
            score_continuously(read_stream(source, tables.STAGED_CELLS), target)
        )

    scores = values(
        lake.read(LIVE_SCORES), "total_records", "valid_records", "duplicate_records"
    )
    assert scores == [(1600, 400, 1200)] * 2
    ledger_df = spark.read.parquet(f"{lake.root}/score_ledger")
    assert (
        2 * max_partition_row_count(ledger_df, input_file_name()) < 1.25 * ROWS_PER_TASK
    )


def test_valid_cells_are_repartitioned_and_hot_keys_are_aggregated_before_shuffle(
    spark, monkeypatch
):
    hot_key_cells = [make_cell(sub_vertical="flood")] * 3000 + [
        make_cell(sub_vertical=None)
    ] * 1000
    staged_df = make_df(spark, tables.STAGED_CELLS, CELLS + CELLS[:2] + hot_key_cells)
    original_spread_by = spreading.spread_by
    shuffled_row_counts = []

    def spread_by_spy(df, keys, count):
        shuffled_row_counts.append(df.count())
        return original_spread_by(df, keys, count)

    monkeypatch.setattr(spreading, "spread_by", spread_by_spy)
    valid_df = quality.get_valid_cells(staged_df)
    counts_df = quality.count_from_key_stats(quality.aggregate_key_stats(staged_df))

    expected_df = make_df(spark, tables.STAGED_CELLS, CELLS[2:])
    assert values(valid_df, *valid_df.columns) == values(expected_df, *valid_df.columns)
    assert max_partition_row_count(valid_df, spark_partition_id()) < ROWS_PER_TASK
    assert shuffled_row_counts == [len(CELLS) + 4] * 2
    assert values(counts_df, "total_records", "duplicate_records", "null_records") == [
        (1001, 2, 0),
        (5001, 4002, 1000),
    ]
