"""State management for streams in which a late row can retract an earlier result.

These streams accept arbitrarily late data, so no watermark could bound Spark's state store.
Instead, state is kept in an append-only *ledger* table, partitioned by ``slice`` (such as a date).
A micro-batch lists and reads only the partitions it touches, and appends the new state of the keys
it changes. Reads take the latest entry per key, so replaying a micro-batch, which appends the same
rows again, is idempotent.
"""

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct

from compsmith.folders import glob
from compsmith.operators.joins import null_safe_join
from compsmith.operators.rows import literal_rows, union_by_name
from compsmith.sources.lake import Lake
from compsmith.sources.table import StorageMode, Table

_ENTRY_PATH_PATTERN = re.compile(
    r"/slice=([^/]+)/whole=(true|false)/batch_id=([0-9]+)\Z"
)


@dataclass(frozen=True)
class StateStore:
    """Keyed state for one stream: one row of ``columns`` per distinct value of ``keys``.

    Once a slice has ``max_entries`` entries to read, the next write compacts it into a snapshot.
    """

    name: str
    columns: Mapping[str, str]
    keys: Sequence[str]
    max_entries: int = 16

    @property
    def table(self) -> Table:
        """The ledger table that stores the state entries."""
        partition_columns = {
            "slice": "string",
            "whole": "boolean",
            "batch_id": "bigint",
        }
        return Table(
            self.name,
            {**self.columns, **partition_columns},
            StorageMode.LOG,
            tuple(partition_columns),
        )

    def entries(
        self, lake: Lake, before_batch_id: int, slices: Iterable[str]
    ) -> dict[str, list[str]]:
        """Return, per slice, the entry paths that make up its state before ``before_batch_id``.

        ``slices`` are names or glob patterns.
        """
        table_path = lake.folder(self.table)
        paths = (
            path
            for name in slices
            for path in glob(lake.spark, f"{table_path}/slice={name}/*/*")
        )
        paths_by_slice: dict[str, list[str]] = {}
        for match in sorted(
            map(_ENTRY_PATH_PATTERN.search, paths), key=lambda match: int(match[3])
        ):
            name, is_snapshot, batch_id = match.groups()
            if int(batch_id) < before_batch_id:
                previous_paths = (
                    [] if is_snapshot == "true" else paths_by_slice.get(name, [])
                )
                paths_by_slice[name] = [*previous_paths, match.string]
        return paths_by_slice

    def slices(self, lake: Lake) -> list[str]:
        """Return the names of all slices in sorted order."""
        paths = glob(lake.spark, f"{lake.folder(self.table)}/slice=*")
        return [path.rpartition("=")[2] for path in paths]

    def read(
        self,
        lake: Lake,
        entries: Mapping[str, list[str]],
        filter_keys_df: DataFrame | None = None,
    ) -> DataFrame:
        """Read the latest state per key from ``entries``, including its ``slice``.

        If given, ``filter_keys_df`` restricts the result to rows that match its key columns.
        """
        paths = [path for slice_paths in entries.values() for path in slice_paths]
        if not paths:
            return literal_rows(lake.spark, {**self.columns, "slice": "string"})
        reader = lake.spark.read.schema(self.table.schema)
        state_df = reader.option("basePath", lake.folder(self.table)).parquet(*paths)
        if filter_keys_df is not None:
            state_df = null_safe_join(
                state_df, filter_keys_df, filter_keys_df.columns, "left_semi"
            )
        value_columns = [
            name for name in (*self.columns, "slice") if name not in self.keys
        ]
        latest_df = state_df.groupBy(*self.keys).agg(
            max_by(struct(*value_columns), "batch_id").alias("last")
        )
        return latest_df.select(*self.keys, "last.*")

    def file(
        self,
        lake: Lake,
        entries: Mapping[str, list[str]],
        batch_id: int,
        updates_df: DataFrame,
    ) -> None:
        """Append the new state in ``updates_df``, compacting slices that reached ``max_entries``.

        ``updates_df`` must include ``slice``; ``entries`` are the existing entries of those slices.
        """
        to_compact = {
            name: paths
            for name, paths in entries.items()
            if len(paths) >= self.max_entries
        }
        if to_compact:
            updated_keys_df = updates_df.select(*self.keys)
            unchanged_df = null_safe_join(
                self.read(lake, to_compact), updated_keys_df, self.keys, "left_anti"
            )
            updates_df = union_by_name([updates_df, unchanged_df])
        partition_values = {
            "whole": col("slice").isin(*to_compact),
            "batch_id": lit(batch_id),
        }
        lake.append(self.table, updates_df.withColumns(partition_values))


def list_slices(df: DataFrame) -> list[str]:
    """Return the sorted distinct ``slice`` values. They are dates, so few enough to collect."""
    return sorted(name for (name,) in df.select("slice").distinct().collect())


def get_baseline_snapshot(lake: Lake, table: Table) -> DataFrame:
    """Return the table as it was before the stream changed it, as a fallback after a retraction."""
    baseline_table = Table(f"{table.name}_before_stream", table.columns)
    if lake.has(baseline_table):
        return lake.read(baseline_table)
    return lake.replace(baseline_table, lake.read_or_empty(table))


def apply_batch_deltas(
    totals_df: DataFrame, key: str, batch_id: int, deltas_df: DataFrame
) -> DataFrame:
    """Add a micro-batch's deltas to stored totals, skipping keys already at or past ``batch_id``."""
    applied_df = totals_df.filter(col("batch_id") >= batch_id)
    pending_df = deltas_df.join(applied_df, key, "left_anti").withColumn(
        "batch_id", lit(batch_id)
    )
    sums = (F.sum(name).alias(name) for name in deltas_df.columns if name != key)
    return (
        union_by_name([totals_df, pending_df])
        .groupBy(key)
        .agg(*sums, F.max("batch_id").alias("batch_id"))
    )
