"""Versioned table folders for atomic, non-destructive overwrites.

Each write goes to the table's next ``version=<number>`` subfolder and is committed once Spark
writes the ``_SUCCESS`` marker there. Partial writes are therefore never visible, and a job can read
the data it is overwriting.
"""

import posixpath
from collections.abc import Sequence

from pyspark.sql import SparkSession

from compsmith.folders import glob, glob_exists


def next_version_path(spark: SparkSession, folder: str) -> str:
    """Return the next version's path, numbered after all existing ones, committed or not."""
    existing_paths = glob(spark, f"{folder}/version=*")
    next_version = (
        int(existing_paths[-1].rpartition("=")[2]) + 1 if existing_paths else 1
    )
    return f"{folder}/version={next_version:08d}"


def list_current_folders(
    spark: SparkSession, folder: str, partition_by: Sequence[str]
) -> list[str]:
    """List the latest committed folder of each partition, or of the table if unpartitioned."""
    if partition_by:
        return [
            versions[-1]
            for versions in _list_partition_versions(spark, folder, partition_by)
        ]
    newest_first = reversed(glob(spark, f"{folder}/version=*"))
    return next(
        ([path] for path in newest_first if glob_exists(spark, f"{path}/_SUCCESS")), []
    )


def list_superseded_folders(
    spark: SparkSession, folder: str, partition_by: Sequence[str]
) -> list[str]:
    """List the committed folders that have been superseded by newer versions."""
    return [
        path
        for versions in _list_partition_versions(spark, folder, partition_by)
        for path in versions[:-1]
    ]


def _list_partition_versions(
    spark: SparkSession, folder: str, partition_by: Sequence[str]
) -> list[list[str]]:
    """List each partition's committed folders, from oldest to newest."""
    committed_paths = {
        posixpath.dirname(path) for path in glob(spark, f"{folder}/version=*/_SUCCESS")
    }
    pattern = posixpath.join(
        folder, "version=*", *(f"{column}=*" for column in partition_by)
    )
    versions_by_partition: dict[tuple[str, ...], list[str]] = {}
    for path in glob(spark, pattern) if committed_paths else ():
        version_path, *partition = path.rsplit("/", len(partition_by))
        if version_path in committed_paths:
            versions_by_partition.setdefault(tuple(partition), []).append(path)
    return [
        versions_by_partition[partition] for partition in sorted(versions_by_partition)
    ]
