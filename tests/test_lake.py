"""Tests for reading, replacing, appending to and registering lake tables."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from compsmith.scratch import materialize, materialized, scratch_folder
from compsmith.sources.table import StorageMode, Table
from tests.support import export_tables, make_df, march, values

SNAPSHOT = Table("numbers", {"id": "bigint"}, registered_as="gold_numbers")
LOG = Table("journal", {"id": "bigint"}, StorageMode.LOG)
DATE_PARTITIONED_TABLE = Table(
    "dated", {"day": "date", "id": "bigint"}, StorageMode.PARTITIONED, ("day",)
)


def test_missing_table_raises_except_with_read_or_empty(lake):
    with pytest.raises(FileNotFoundError, match="numbers"):
        lake.read(SNAPSHOT)
    assert lake.read_or_empty(SNAPSHOT).dtypes == [("id", "bigint")]
    assert not lake.has(SNAPSHOT)


def test_table_can_be_replaced_from_itself_without_modifying_base(lake):
    export_tables(lake.base, {SNAPSHOT: [{"id": 1}]})

    for _ in range(2):
        lake.replace(SNAPSHOT, lake.read(SNAPSHOT).withColumn("id", col("id") + 1))

    assert values(lake.read(SNAPSHOT), "id") == [(3,)]
    assert values(replace(lake, root=lake.base).read(SNAPSHOT), "id") == [(1,)]
    assert [Path(folder).name for folder in lake.superseded(SNAPSHOT)] == [
        "version=00000001"
    ]


def test_partial_write_is_not_visible_to_readers(spark, lake):
    lake.replace(SNAPSHOT, spark.range(1))
    failing_expr = when(col("id") == 7, raise_error("disk full")).otherwise(col("id"))

    with pytest.raises(PySparkException, match="disk full"):
        lake.replace(SNAPSHOT, spark.range(8).withColumn("id", failing_expr))

    assert lake.read(SNAPSHOT).count() == 1
    lake.replace(SNAPSHOT, spark.range(2))
    assert lake.read(SNAPSHOT).count() == 2


def test_append_preserves_exported_and_previously_appended_rows(spark, lake):
    export_tables(lake.root, {LOG: [{"id": 7}]})
    lake.append(LOG, spark.range(1))
    lake.append(LOG, spark.range(1))
    assert values(lake.read(LOG), "id") == [(0,), (0,), (7,)]


@pytest.mark.parametrize("database", [None, "journals"])
def test_registered_log_includes_base_rows_after_append(spark, lake, database):
    lake = replace(lake, database=database)
    export_tables(lake.base, {LOG: [{"id": 7}]})
    lake.append(LOG, spark.range(1))
    lake.register(LOG)
    assert values(spark.table(".".join(filter(None, [database, "journal"]))), "id") == [
        (0,),
        (7,),
    ]


def test_append_does_not_commit_temporary_files_from_aborted_append(spark, lake):
    uncommitted_dir = Path(
        lake.folder(LOG), "_temporary", "0", "task_202603010000_0001_m_000000"
    )
    export_tables(uncommitted_dir, {LOG: [{"id": 7}]})
    lake.append(LOG, spark.range(1))
    assert values(lake.read(LOG), "id") == [(0,)]


def test_replace_partitions_preserves_other_partitions(spark, lake):
    lake.replace_partitions(
        DATE_PARTITIONED_TABLE,
        make_df(
            spark,
            DATE_PARTITIONED_TABLE,
            [{"day": march(n), "id": n} for n in (1, 2, 3)],
        ),
    )
    original_df = lake.read(DATE_PARTITIONED_TABLE)
    revised_df = make_df(spark, DATE_PARTITIONED_TABLE, [{"day": march(2), "id": 20}])
    failing_df = revised_df.withColumn("id", raise_error("disk full"))

    lake.replace_partitions(
        DATE_PARTITIONED_TABLE, revised_df, even_if_empty=[march(3)]
    )
    with pytest.raises(PySparkException, match="disk full"):
        lake.replace_partitions(
            DATE_PARTITIONED_TABLE, failing_df, even_if_empty=[march(1)]
        )

    assert values(lake.read(DATE_PARTITIONED_TABLE), "day", "id") == [
        (march(1), 1),
        (march(2), 20),
    ]
    assert values(original_df, "id") == [(1,), (2,), (3,)]
    superseded_partitions = [
        Path(folder).name for folder in lake.superseded(DATE_PARTITIONED_TABLE)
    ]
    assert superseded_partitions == ["day=2026-03-02", "day=2026-03-03"]


@pytest.mark.parametrize("database", [None, "valuation"])
def test_registered_table_points_to_latest_version(spark, lake, database):
    lake = replace(lake, database=database)
    for row_count in (1, 2):
        lake.replace(SNAPSHOT, spark.range(row_count))
        lake.register(SNAPSHOT)
        assert (
            spark.table(".".join(filter(None, [database, "gold_numbers"]))).count()
            == row_count
        )
    assert lake.listed("gold_num*") == {"gold_numbers"}


def test_materialize_writes_to_shared_scratch_directory(spark):
    materialized_df = materialize(spark.range(3))
    shared_dir = scratch_folder(spark).rpartition("/")[0].removeprefix("file:")
    assert materialized_df.count() == 3
    assert all(shared_dir in path for path in materialized_df.inputFiles())


def test_materialized_context_deletes_only_its_own_scratch_files(spark):
    retained_df = materialize(spark.range(3))
    with materialized(spark.range(5)) as temp_df:
        files = [Path(path.removeprefix("file://")) for path in temp_df.inputFiles()]
        assert files and all(path.exists() for path in files)
    assert not any(path.exists() for path in files)
    assert retained_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    sc = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(sparkContext=sc, conf={}))

    configured_session = SimpleNamespace(
        sparkContext=sc, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert scratch_folder(configured_session).startswith("hdfs:///shared/compsmith-")
