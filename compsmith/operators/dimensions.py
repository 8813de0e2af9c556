"""Dimension loads: insert-only, SCD Type 1 and SCD Type 2.

Existing rows always keep their surrogate keys. New keys continue from the maximum existing key
without gaps, and are deterministic regardless of input partitioning.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    desc_nulls_last,
    lag,
    lead,
    lit,
    struct,
    when,
)

from compsmith.functions.predicates import all_of
from compsmith.operators.ordering import with_sequence_number
from compsmith.operators.rows import union_by_name


@dataclass(frozen=True)
class Dimension:
    """A dimension with a surrogate ``key`` and a non-null ``natural_key``.

    If the dimension ``grows`` with the data, surrogate keys are assigned in parallel. For small
    dimensions, such as calendar years, they are assigned in natural key order.
    """

    key: str
    natural_key: str
    grows: bool = field(default=True, kw_only=True)

    def highest_key(self, target_df: DataFrame) -> Column:
        """Return the maximum surrogate key as a scalar subquery, or 0 if the dimension is empty."""
        return target_df.agg(coalesce(F.max(self.key), lit(0))).scalar()

    def with_new_keys(self, df: DataFrame, max_key: Column) -> DataFrame:
        """Assign surrogate keys starting at ``max_key + 1``. The rows must be distinct."""
        if not self.grows:
            row_number = F.row_number().over(Window.orderBy(self.natural_key))
            return df.withColumn(self.key, row_number + max_key)
        numbered_df = with_sequence_number(df, df.columns, self.key)
        return numbered_df.withColumn(self.key, col(self.key) + max_key)

    def insert_missing(self, target_df: DataFrame, staged_df: DataFrame) -> DataFrame:
        """Insert new members only. ``staged_df`` must have one row per natural key."""
        return target_df.unionByName(self._new_members(target_df, staged_df))

    def overwrite(self, target_df: DataFrame, staged_df: DataFrame) -> DataFrame:
        """Apply an SCD Type 1 load, in which nulls also overwrite existing values.

        ``staged_df`` must have one row per natural key.
        """
        unmatched_df = target_df.join(staged_df, self.natural_key, "left_anti")
        updated_df = staged_df.join(
            target_df.select(self.natural_key, self.key), self.natural_key
        )
        return union_by_name(
            [unmatched_df, updated_df, self._new_members(target_df, staged_df)]
        )

    def _new_members(self, target_df: DataFrame, staged_df: DataFrame) -> DataFrame:
        new_members_df = staged_df.join(target_df, self.natural_key, "left_anti")
        return self.with_new_keys(new_members_df, self.highest_key(target_df))


@dataclass(frozen=True)
class VersionedDimension(Dimension):
    """An SCD Type 2 dimension, in which a change to the ``tracked`` columns creates a new version.

    A version is valid from ``effective_from`` (inclusive) to ``effective_to`` (exclusive), and
    ``is_current`` marks a member's open version. ``load_date`` identifies the load that created a
    version and may be null for imported versions.
    """

    tracked: Sequence[str]

    def split_conflicts(self, staged_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Deduplicate by natural key and ``load_date``, returning consistent loads and conflicts.

        Each conflict includes two of the differing values, as ``one_value`` and ``other_value``.
        """
        group_keys = [self.natural_key, "load_date"]
        tracked_values = struct(*self.tracked)
        loads_df = staged_df.groupBy(*group_keys).agg(
            F.min(tracked_values).alias("one_value"),
            F.max(tracked_values).alias("other_value"),
        )
        is_consistent = col("one_value") == col("other_value")
        return loads_df.filter(is_consistent).select(
            *group_keys, "one_value.*"
        ), loads_df.filter(~is_consistent)

    def apply_loads(self, target_df: DataFrame, loads_df: DataFrame) -> DataFrame:
        """Apply conflict-free loads in date order and return all versions; new ones have null keys.

        All loads are applied in one shuffle, with at most one row per member and load. Loads older
        than the one that created a member's current version are skipped, which makes reruns
        idempotent. Use ``late_loads`` to find skipped loads that contained new data.
        """
        is_existing = col(self.key).isNotNull()
        load_date = col("load_date")
        tracked_values = struct(*self.tracked)
        history_window = Window.partitionBy(self.natural_key).orderBy(
            desc_nulls_last(self.key), load_date
        )

        is_stale = load_date < F.max(when(is_existing, load_date)).over(history_window)
        is_unchanged = (
            lag(tracked_values).over(history_window).eqNullSafe(tracked_values)
        )
        effective_to = lead("effective_from").over(history_window)
        versions_df = (
            union_by_name(
                [
                    target_df.filter("is_current"),
                    loads_df.withColumn("effective_from", load_date),
                ]
            )
            .withColumn("_skip", is_stale.eqNullSafe(True))
            .filter(~col("_skip"))
            .withColumn("_skip", is_unchanged)
            .filter(~col("_skip"))
            .withColumns(
                {"effective_to": effective_to, "is_current": effective_to.isNull()}
            )
            .drop("_skip")
        )
        return target_df.filter(~col("is_current")).unionByName(versions_df)

    def late_loads(self, target_df: DataFrame, loads_df: DataFrame) -> DataFrame:
        """Return late-arriving loads that do not match the version in effect on their load date."""
        versions_df = target_df.select(
            self.natural_key, struct(*target_df.columns).alias("version")
        )
        version = col("version")
        load_date = col("load_date")
        is_stale = version["is_current"] & (load_date < version["load_date"])
        is_expired = (version["effective_to"] <= load_date).eqNullSafe(True)
        values_match = all_of(
            version[name].eqNullSafe(col(name)) for name in self.tracked
        )
        matches_history = (
            values_match & (version["effective_from"] <= load_date) & ~is_expired
        )
        return (
            loads_df.join(versions_df, self.natural_key)
            .groupBy(*loads_df.columns)
            .agg((bool_or(is_stale) & ~bool_or(matches_history)).alias("_late"))
            .filter("_late")
            .drop("_late")
        )

    def fill_keys(self, versions_df: DataFrame, max_key: Column) -> DataFrame:
        """Assign surrogate keys starting at ``max_key + 1`` to the versions that have none."""
        has_key = col(self.key).isNotNull()
        new_versions_df = self.with_new_keys(
            versions_df.filter(~has_key).drop(self.key), max_key
        )
        return versions_df.filter(has_key).unionByName(new_versions_df)

    def merge(self, target_df: DataFrame, loads_df: DataFrame) -> DataFrame:
        """Apply an SCD Type 2 merge of conflict-free loads and return the full dimension."""
        return self.fill_keys(
            self.apply_loads(target_df, loads_df), self.highest_key(target_df)
        )
