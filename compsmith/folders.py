"""Path utilities for Hadoop-compatible file systems."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    sc = spark.sparkContext
    path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(sc._jsc.hadoopConfiguration()), path


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths matching a Hadoop glob pattern, or an empty list if none exist."""
    file_system, path = resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    )


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a Hadoop glob pattern."""
    file_system, path = resolve_hadoop_path(spark, pattern)
    return bool(file_system.globStatus(path))


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path as Spark reports it: absolute and including the scheme."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString().rstrip("/")


def make_directory(spark: SparkSession, location: str) -> None:
    """Create a directory and any missing parents."""
    file_system, path = resolve_hadoop_path(spark, location)
    file_system.mkdirs(path)
