"""A data lake of Parquet tables under a root folder.

Jobs write each table to ``<root>/<name>/``. External data can be imported by placing a plain
Parquet file or folder at ``<root>/<name>.parquet``. Each table supports one writer at a time, and
writes never delete files from earlier writes.
"""

import logging
import posixpath
import secrets
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from compsmith.folders import glob, make_directory
from compsmith.operators.rows import literal_rows, union_by_name
from compsmith.scratch import scratch_folder
from compsmith.sources.table import StorageMode, Table
from compsmith.sources.versions import (
    list_current_folders,
    next_version_path,
    list_superseded_folders,
)

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Lake:
    """Reads and writes declared tables under ``root``.

    Tables missing from ``root`` are read from ``base``, a read-only fallback root. Log tables are
    read from both, so appending to one does not shadow the rows in ``base``.
    Tables are registered in the catalog ``database`` if set, otherwise as temporary views.
    """

    spark: SparkSession
    root: str
    base: str | None = None
    database: str | None = None

    @classmethod
    def scratch(cls, spark: SparkSession, base: str | None = None) -> Self:
        """Create an empty scratch lake for running jobs against ``base`` without modifying it."""
        return cls(spark, scratch_folder(spark), base)

    def folder(self, table: Table) -> str:
        """Return the table's output folder in this lake."""
        return posixpath.join(self.root, table.name)

    def current(self, table: Table) -> list[str]:
        """List the folders of the latest snapshot or partitions committed to this lake."""
        return list_current_folders(self.spark, self.folder(table), table.partition_by)

    def superseded(self, table: Table) -> list[str]:
        """List the superseded snapshot or partition folders, which a retention job may expire."""
        return list_superseded_folders(
            self.spark, self.folder(table), table.partition_by
        )

    def dates(self, table: Table) -> list[date]:
        """List the dates of a date-partitioned table committed to this lake, in ascending order."""
        partition_names = (
            folder.split("/")[-len(table.partition_by)]
            for folder in self.current(table)
        )
        return sorted(
            {date.fromisoformat(name.partition("=")[2]) for name in partition_names}
        )

    def has(self, table: Table) -> bool:
        """Return whether the table exists in ``root`` or ``base``."""
        return bool(self._locate(table))

    def read(self, table: Table) -> DataFrame:
        """Read the current version of the table. Later writes do not affect the result."""
        paths = self._locate(table)
        if not paths:
            raise FileNotFoundError(
                f"No table {table.name} in {' or '.join(self._roots())}."
            )
        return self._scan(table, paths)

    def read_or_empty(self, table: Table) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist."""
        paths = self._locate(table)
        return (
            self._scan(table, paths)
            if paths
            else literal_rows(self.spark, table.columns)
        )

    def inherited(self, table: Table) -> DataFrame:
        """Read a snapshot table as it was before this lake's first write; empty if it was absent."""
        paths = glob(self.spark, f"{self.folder(table)}.parquet")
        if paths or not self.base:
            return (
                self._scan(table, paths)
                if paths
                else literal_rows(self.spark, table.columns)
            )
        return Lake(self.spark, self.base).read_or_empty(table)

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Atomically overwrite a snapshot table's data and schema, and return the stored rows."""
        version_path = next_version_path(self.spark, self.folder(table))
        self._write(table, df, version_path)
        return self._scan(table, [version_path])

    def replace_partitions(
        self, table: Table, df: DataFrame, even_if_empty: Iterable[date | Sequence] = ()
    ) -> None:
        """Atomically overwrite the partitions present in ``df`` or listed in ``even_if_empty``.

        Each ``even_if_empty`` item is a date, or a sequence with one value per partition column.
        """
        version_path = next_version_path(self.spark, self.folder(table))
        for partition in even_if_empty:
            values = [partition] if isinstance(partition, date) else partition
            segments = (
                f"{column}={value}" for column, value in zip(table.partition_by, values)
            )
            make_directory(self.spark, posixpath.join(version_path, *segments))
        self._write(table, df, version_path)

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows to a log table."""
        self._write(table, df, self.folder(table))

    def register(self, *tables: Table) -> None:
        """Register the current version of each table so that SQL can query it by name.

        Partitioned tables have no single location, so they always become temporary views.
        """
        for table in tables:
            if self.database and not table.partition_by:
                self._register_in_catalog(table)
            else:
                self.read(table).createOrReplaceTempView(table.sql_name)

    def publish_view(self, name: str, query: str) -> None:
        """Create or replace a view in ``database``, visible to all sessions sharing the catalog."""
        location = posixpath.join(self.root, "catalog").replace("'", r"\'")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{location}'"
        )
        self.spark.sql(f"CREATE OR REPLACE VIEW `{self.database}`.`{name}` AS {query}")

    def listed(self, pattern: str = "*") -> set[str]:
        """Return the registered table names that match a pattern such as ``gold_*``."""
        database_clause = f"IN `{self.database}`" if self.database else ""
        rows = self.spark.sql(
            f"SHOW TABLES {database_clause} LIKE '{pattern}'"
        ).collect()
        return {row.tableName for row in rows}

    def _roots(self) -> list[str]:
        return list(dict.fromkeys(str(root) for root in (self.root, self.base) if root))

    def _locate(self, table: Table) -> list[str]:
        folders = [posixpath.join(root, table.name) for root in self._roots()]
        if table.storage is StorageMode.LOG:
            patterns = (
                f"{folder}{suffix}" for folder in folders for suffix in ("", ".parquet")
            )
            return [path for pattern in patterns for path in glob(self.spark, pattern)]
        for folder in folders:
            paths = list_current_folders(self.spark, folder, table.partition_by)
            if not paths and table.storage is StorageMode.SNAPSHOT:
                paths = glob(self.spark, f"{folder}.parquet")
            if paths:
                return paths
        return []

    def _scan(self, table: Table, paths: list[str]) -> DataFrame:
        reader = self.spark.read.schema(table.schema)
        if table.storage is StorageMode.PARTITIONED:
            table_folder = paths[0].rpartition("/version=")[0]
            df = reader.option("basePath", table_folder).parquet(*paths)
        else:
            df = union_by_name(map(reader.parquet, paths))
        # Restore the declared column order, since Spark moves partition columns to the end.
        return df.select(*table.columns) if table.partition_by else df

    def _write(self, table: Table, df: DataFrame, folder: str) -> None:
        df = table.conform(df)
        if table.sorted_by:
            df = df.sortWithinPartitions(*table.sorted_by)
        options = {
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
            # With the default attempt ID, the commit would also publish any files left in the
            # folder by an earlier write that was killed.
            "mapreduce.job.application.attempt.id": 1 + secrets.randbits(30),
        }
        df.write.options(**options).partitionBy(*table.partition_by).parquet(
            folder, "append"
        )
        _log.info("Wrote %s", folder)

    def _register_in_catalog(self, table: Table) -> None:
        """Register a view over the files, since other sessions would cache a stale table location."""

        def build_select(path: str) -> str:
            stored_columns = self.spark.read.parquet(path).columns
            select_exprs = (
                f"CAST({f'`{name}`' if name in stored_columns else 'NULL'} AS {data_type}) AS `{name}`"
                for name, data_type in table.columns.items()
            )
            return f"SELECT {', '.join(select_exprs)} FROM parquet.`{path.replace('`', '``')}`"

        self.publish_view(
            table.sql_name, " UNION ALL ".join(map(build_select, self._locate(table)))
        )
