"""Shared scratch storage for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from compsmith.folders import resolve_hadoop_path


def scratch_folder(spark: SparkSession) -> str:
    """A new path under ``spark.checkpoint.dir``.

    Where that is unset, a local session falls back to a temporary folder. On a cluster no such
    folder is shared between machines, so the setting is required.
    """
    spark_context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or spark_context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if spark_context.master.partition("[")[0] != "local":
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        spark_context.setCheckpointDir(tempfile.mkdtemp(prefix="compsmith-"))
        checkpoint_dir = spark_context.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/compsmith-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute the DataFrame once, write it to scratch storage and read it back.

    This truncates the lineage and gives Spark accurate size statistics for broadcast decisions.
    The files are not deleted, since the result may be read at any later time.
    """
    return _write_and_reload(rows, scratch_folder(rows.sparkSession))


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the scratch directory when the context exits."""
    scratch_dir = scratch_folder(rows.sparkSession)
    materialized_df = _write_and_reload(rows, scratch_dir)
    try:
        yield materialized_df
    finally:
        file_system, path = resolve_hadoop_path(rows.sparkSession, scratch_dir)
        file_system.delete(path, True)


def _write_and_reload(rows: DataFrame, output_dir: str) -> DataFrame:
    rows.write.parquet(output_dir, mode="errorifexists")
    return rows.sparkSession.read.schema(rows.schema).parquet(output_dir)
