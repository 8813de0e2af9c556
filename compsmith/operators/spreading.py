"""Shuffles by key that scale the partition count with the row count to bound memory per task."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

ROWS_PER_TASK = 500_000
# Sample size per ROWS_PER_TASK rows, used to detect hot keys that would fill a fifth of a task.
_DRAWS_PER_TASK = 100


def spread_by(rows: DataFrame, keys: Sequence[str], count: int) -> DataFrame:
    """Repartition by ``keys``, unless the estimated row ``count`` fits in a single task.

    After repartitioning, an aggregation or window over the same keys needs no further shuffle.
    """
    if count <= ROWS_PER_TASK:
        return rows
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(
        max(shuffle_partitions, math.ceil(count / ROWS_PER_TASK)), *keys
    )


def aggregate_by_key(
    rows: DataFrame, keys: Sequence[str], combine: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``combine``, an aggregation by ``keys`` that must also accept its own output as input.

    When keys rarely repeat, map-side aggregation holds a whole input split in memory and saves
    nothing, so for large inputs only hot keys are pre-aggregated. The input is eagerly counted and
    sampled to detect those keys; sampling does not affect the result. Materialize the input first
    if it is expensive to compute.
    """
    if rows.isStreaming or (count := rows.count()) <= ROWS_PER_TASK:
        return combine(rows)
    key_hash = xxhash64(*keys)
    sample_counts_df = (
        rows.sample(_DRAWS_PER_TASK / ROWS_PER_TASK, seed=0).groupBy(key_hash).count()
    )
    if hot_hashes := [
        key
        for key, _ in sample_counts_df.filter(
            col("count") >= _DRAWS_PER_TASK / 5
        ).collect()
    ]:
        preaggregated_df = combine(rows.filter(key_hash.isin(hot_hashes)))
        rows = preaggregated_df.unionByName(
            rows.filter(~key_hash.isin(hot_hashes)).select(*preaggregated_df.columns)
        )
    return combine(spread_by(rows, keys, count))
