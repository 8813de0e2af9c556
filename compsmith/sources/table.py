"""Table definition: name, schema and storage mode."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from enum import Enum, auto
from typing import Self

from pyspark.sql import DataFrame


class StorageMode(Enum):
    """How a table is written, which determines its folder layout."""

    SNAPSHOT = auto()
    """Fully overwritten; each write creates a new version subfolder."""

    PARTITIONED = auto()
    """Overwritten per partition; each is a ``column=value`` folder inside a version folder."""

    LOG = auto()
    """Append-only."""


@dataclass(frozen=True, eq=False)
class Table:
    """A table's folder name, schema (column names to SQL types) and storage mode.

    Each snapshot file is sorted by the lookup columns in ``sorted_by``, so that Parquet statistics
    enable data skipping in place of an index.
    """

    name: str
    columns: Mapping[str, str]
    storage: StorageMode = StorageMode.SNAPSHOT
    partition_by: tuple[str, ...] = ()
    sorted_by: tuple[str, ...] = ()
    registered_as: str | None = None

    @property
    def sql_name(self) -> str:
        """The name under which the table is registered for SQL queries."""
        return self.registered_as or self.name

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )

    def extended(self, **columns: str) -> Self:
        """Return a copy with job-specific metadata columns, which other readers do not load."""
        return replace(self, columns={**self.columns, **columns})

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the table's columns in schema order and cast them to their declared types."""
        return df.selectExpr(
            *(
                f"CAST(`{name}` AS {data_type}) AS `{name}`"
                for name, data_type in self.columns.items()
            )
        )
