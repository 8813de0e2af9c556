"""Upserts on nullable keys that merge any number of batches in one shuffle.

The target has one row per key, and the source at most one per key and batch, so the rows per key
are bounded by the number of batches. Columns that are neither keys nor ``updated`` are insert-only
and keep their original value; the ``batch`` column is always updated. Rows are never deleted.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    concat,
    count,
    count_if,
    first,
    inline,
    lag,
    lead,
    lit,
    raise_error,
    struct,
    to_json,
    when,
)

from compsmith.operators.rows import union_by_name
from compsmith.operators.spreading import spread_by


@dataclass(frozen=True)
class Upsert:
    """An upsert that matches on ``keys``, overwrites ``updated`` and orders by ``batch``."""

    keys: Sequence[str]
    updated: Sequence[str]
    batch: str

    def apply(self, target_df: DataFrame, source_df: DataFrame) -> DataFrame:
        """Merge the source batches into the target in order; matched rows are always updated."""
        return self.merged(self.trace(target_df, source_df))

    def trace(
        self, target_df: DataFrame, source_df: DataFrame, estimated_rows: int = 0
    ) -> DataFrame:
        """Return the merged table with each key's history in ``steps``, used for merge metrics.

        Each step has the batch and the ``action``: ``stored`` for a target row, and ``inserted``,
        ``changed`` or ``confirmed`` for a source row. A duplicate key within a batch fails the job,
        since the result would be nondeterministic. ``estimated_rows``, the approximate combined row
        count of both tables, determines the number of shuffle partitions.
        """
        is_source = col("_incoming")
        key_window = Window.partitionBy(*self.keys).orderBy(is_source, self.batch)

        def matches_previous_row(*columns: str) -> Column:
            return lag(struct(*columns)).over(key_window).eqNullSafe(struct(*columns))

        duplicate_error = concat(
            lit("Key occurs twice in a batch: "), to_json(struct(*self.keys))
        )
        is_final = when(
            matches_previous_row("_incoming", self.batch), raise_error(duplicate_error)
        ).otherwise(lead(is_source).over(key_window).isNull())
        action = (
            when(~is_source, "stored")
            .when(lag(is_source).over(key_window).isNull(), "inserted")
            .when(matches_previous_row(*self.updated), "confirmed")
            .otherwise("changed")
        )
        insert_only_values = {
            column: first(column).over(key_window) for column in self._kept(target_df)
        }
        full_key_window = key_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        steps = collect_list(struct(self.batch, col("_action").alias("action")))
        return (
            spread_by(
                _union_target_and_source(target_df, source_df),
                self.keys,
                estimated_rows,
            )
            .withColumns(
                {**insert_only_values, "_action": action, "_is_final": is_final}
            )
            .withColumn("steps", steps.over(full_key_window))
            .filter("_is_final")
            .select(*target_df.columns, "steps")
        )

    def merged(self, trace_df: DataFrame) -> DataFrame:
        """Return the merged table from a trace by dropping its ``steps`` column."""
        return trace_df.drop("steps")

    def counts(self, trace_df: DataFrame, batches_df: DataFrame) -> DataFrame:
        """Return merge metrics with one row per batch, numbered from 1 in ``version``.

        ``batches_df`` has the batch column and lists the batches to report even if they are empty.
        """
        action = col("action")
        source_batch = when(action != "stored", col(self.batch))
        actions_df = trace_df.select(inline("steps")).select(
            source_batch.alias(self.batch), action
        )
        batch_counts_df = (
            union_by_name([actions_df, batches_df.select(self.batch)])
            .groupBy(self.batch)
            .agg(
                count_if(action.isin("stored", "inserted")).alias("_added"),
                count_if(action == "inserted").alias("rows_inserted"),
                count_if(action.isin("changed", "confirmed")).alias("rows_updated"),
                count_if(action == "changed").alias("rows_changed"),
            )
        )
        # Only one row per batch remains. Existing target rows form a null batch, which sorts first.
        cumulative_window = Window.orderBy(self.batch)
        total_rows = F.sum("_added").over(cumulative_window)
        return batch_counts_df.select(
            self.batch,
            count(self.batch).over(cumulative_window).cast("int").alias("version"),
            "rows_inserted",
            "rows_updated",
            "rows_changed",
            (total_rows - col("rows_inserted") - col("rows_updated")).alias(
                "rows_copied"
            ),
            total_rows.alias("rows_output"),
        ).filter(col(self.batch).isNotNull())

    def apply_newer(
        self, target_df: DataFrame, source_df: DataFrame, lowest: Sequence[str] = ()
    ) -> DataFrame:
        """Keep the latest batch per key regardless of arrival order, preferring the source on ties.

        Columns in ``lowest`` take their minimum over all of a key's rows. ``outcome`` is
        ``inserted``, ``updated``, ``protected`` (the source had only older rows) or ``untouched``.
        """
        is_source = col("_incoming")
        insert_only_cols = [
            column for column in self._kept(target_df) if column not in lowest
        ]
        aggregated_df = (
            _union_target_and_source(target_df, source_df)
            .groupBy(*self.keys)
            .agg(
                F.max(struct(self.batch, is_source, *self.updated)).alias("_winner"),
                F.min(struct(is_source, self.batch, *insert_only_cols)).alias("_first"),
                bool_or(is_source).alias("_offered"),
                *(F.min(column).alias(column) for column in lowest),
            )
        )
        outcome = (
            when(col("_first._incoming"), "inserted")
            .when(col("_winner._incoming"), "updated")
            .when(col("_offered"), "protected")
            .otherwise("untouched")
        )
        field_paths = {
            column: f"_winner.{column}" for column in (self.batch, *self.updated)
        }
        field_paths |= {column: f"_first.{column}" for column in insert_only_cols}
        return aggregated_df.select(
            *(field_paths.get(column, column) for column in target_df.columns),
            outcome.alias("outcome"),
        )

    def _kept(self, target_df: DataFrame) -> list[str]:
        merge_cols = {*self.keys, *self.updated, self.batch}
        return [column for column in target_df.columns if column not in merge_cols]


def _union_target_and_source(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
    existing_df = target_df.withColumn("_incoming", lit(False))
    return existing_df.unionByName(
        source_df.select(*target_df.columns, lit(True).alias("_incoming"))
    )
