"""Joins on keys that may be null or heavily skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    spark_partition_id,
    struct,
    when,
)

from compsmith.functions.predicates import all_of
from compsmith.scratch import materialize

MAX_BROADCAST_KEYS = 200_000


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join, keeping the left key columns."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    join_condition = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    )
    return left_df.join(
        right_df.withColumnsRenamed(key_aliases), join_condition, how
    ).drop(*key_aliases.values())


def join_summary(
    df: DataFrame,
    summary_df: DataFrame,
    keys: Sequence[str],
    size: str,
    max_broadcast: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Left-join a one-row-per-key ``summary_df`` onto the rows that it was aggregated from.

    ``size`` names the summary column holding each key's row count. The summary is eagerly
    materialized, and broadcast if it has at most ``max_broadcast`` keys. Otherwise only the hot
    keys are broadcast: those with more than ``1 / max_broadcast`` of the rows, so they always fit
    the limit. Their rows are then salted to avoid skew in the shuffle join for the other keys.
    """
    summary_df = materialize(summary_df)
    key_count, row_count = summary_df.agg(count("*"), F.sum(size)).first()
    if key_count <= max_broadcast:
        return null_safe_join(df, broadcast(summary_df), keys, "left")

    values = struct(*(column for column in summary_df.columns if column not in keys))
    hot_keys_df = summary_df.filter(col(size) > row_count / max_broadcast).select(
        *keys, values.alias("_hot")
    )
    all_keys_df = summary_df.select(
        *keys, lit(-1).alias("_salt"), values.alias("_other")
    )

    # Salt with the partition ID because, unlike a random salt, it is stable across task retries.
    salt = when(col("_hot").isNotNull(), spark_partition_id()).otherwise(-1)
    salted_df = null_safe_join(df, broadcast(hot_keys_df), keys, "left").withColumn(
        "_salt", salt
    )
    return (
        null_safe_join(salted_df, all_keys_df, [*keys, "_salt"], "left")
        .withColumn("_found", coalesce("_hot", "_other"))
        .select(*df.columns, "_found.*")
    )


def with_key_count(df: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
    """Add the number of rows that share each row's key, treating nulls as equal."""
    duplicates_df = (
        df.groupBy(*keys).agg(count("*").alias(output_col)).filter(col(output_col) > 1)
    )
    return join_summary(df, duplicates_df, keys, size=output_col).fillna(
        {output_col: 1}
    )
