"""Helpers to create, union, number, repartition and replicate rows."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    struct,
)

_COPIES_PER_CHUNK = 10_000


def literal_rows(
    spark: SparkSession,
    schema: Mapping[str, str],
    rows: Iterable[Sequence[object]] = (),
) -> DataFrame:
    """Create a small or empty DataFrame of literals; ``schema`` maps column names to SQL types.

    Unlike ``createDataFrame``, this starts no Python worker, and the optimizer knows the size.
    """
    fields = ", ".join(f"`{name}`: {data_type}" for name, data_type in schema.items())
    values = array(*(struct(*map(lit, row)) for row in rows))
    typed_values = values.cast(f"array<struct<{fields}>>")
    return (
        spark.range(0, 1, numPartitions=1)
        .filter(size(typed_values) > 0)
        .select(inline(typed_values))
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_row_id(df: DataFrame, output_col: str) -> DataFrame:
    """Prepend a unique ID column without a shuffle.

    The IDs have gaps and depend on the partitioning, so materialize the result before using them.
    """
    return df.select((monotonically_increasing_id() + 1).alias(output_col), "*")


def repartition_to_cores(df: DataFrame) -> DataFrame:
    """Repartition a file scan with too few splits so that expensive work can use all cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if 2 * df.rdd.getNumPartitions() < num_cores else df
    )


def repeat_rows(df: DataFrame, times: str, index: str) -> DataFrame:
    """Explode each row into ``times`` (at least 1) copies, numbered from 0 in ``index``.

    Large counts are split into chunks that are exploded by different tasks.
    """
    last_index = col(times) - 1
    chunk_start = col("_start")
    chunk_starts = sequence(lit(0), last_index, lit(_COPIES_PER_CHUNK))
    chunks_df = df.withColumn("_start", explode(chunk_starts))
    indices = sequence(
        chunk_start, least(chunk_start + (_COPIES_PER_CHUNK - 1), last_index)
    )
    return (
        chunks_df.repartition(*chunks_df.columns)
        .withColumn(index, explode(indices))
        .drop("_start")
    )
