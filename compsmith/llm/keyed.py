"""Row keys and internal column names for operator input tables.

All operators follow these rules:

- Each input row produces one output row, so an empty table produces an empty result.
- Ids are integers and need not be unique. Rows with the same id tie in the ordering.
- Null ids sort last.
- Other columns pass through regardless of their names, except that a result column replaces an
  input column of the same name.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, nullif, struct, xxhash64

KEY_TYPE = "struct<id: bigint, content: bigint>"

_NULL_ID_SENTINEL = 2**63 - 1


class KeyedTable:
    """A table whose columns are renamed to avoid collisions with an operator's own columns.

    In ``rows``, the id column is renamed to ``id``, each column in ``roles`` is renamed to its
    role, and the rest are named by position. The added ``key`` column contains the id and a hash
    of the role columns. It is never null, sorts by id, and is equal only for rows that are
    indistinguishable to the operator.
    """

    def __init__(self, df: DataFrame, id_column: str, **roles: str) -> None:
        self._names = df.columns
        self._working = [f"_{position}" for position in range(len(self._names))]
        for role, name in {"id": id_column, **roles}.items():
            if name not in self._names:
                raise ValueError(f"No column {name!r} among {self._names}.")
            self._working[self._names.index(name)] = role
        key = make_key(col("id"), xxhash64(lit(0), *roles))
        self.rows = df.toDF(*self._working).withColumn("key", key)

    def restore(self, df: DataFrame, **result_columns: Column) -> DataFrame:
        """Select the input columns under their original names, followed by ``result_columns``."""
        passthrough_columns = (
            col(internal_name).alias(name)
            for internal_name, name in zip(self._working, self._names)
            if name.lower() not in result_columns
        )
        return df.select(
            *passthrough_columns,
            *(value.alias(name) for name, value in result_columns.items()),
        )


def make_key(row_id: Column, content_hash: Column) -> Column:
    """Build a key of exactly ``KEY_TYPE``, since casting it in a join would lose partitioning."""
    return struct(
        coalesce(row_id.cast("bigint"), lit(_NULL_ID_SENTINEL)), content_hash
    ).cast(KEY_TYPE)


def id_from_key(key: Column) -> Column:
    """Extract the original, possibly null, id from a key."""
    return nullif(key["id"], lit(_NULL_ID_SENTINEL))
