"""Exact running totals, ranks, lags and quantiles over groups of any size.

A plain window sorts each group in one task, and ``percentile`` holds each group in one task's
memory. These operators split the sort range into buckets (the ``_slice`` column), process them in
parallel and combine the results using one summary row per bucket. No window partition holds more
than one bucket of a group, or one row per bucket.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    desc_nulls_last,
    floor,
    lag,
    last,
    lit,
    log1p,
    pmod,
    row_number,
    signum,
    spark_partition_id,
    when,
    xxhash64,
)

from compsmith.functions.predicates import any_of
from compsmith.operators.joins import join_summary, null_safe_join
from compsmith.operators.rows import union_by_name
from compsmith.scratch import materialize

# Values are bucketed on a log scale. At resolution r, a bucket's relative width is about 1 / r,
# and all values from 0 to a million fall into 14 * r buckets, regardless of the row count.
_RANK_RESOLUTION = 2**12
_HISTOGRAM_RESOLUTION = 2**10
_ZOOM_RESOLUTION = 2**22
_HASH_SLICES = 16_384


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    bucket: Column,
    weights: Sequence[str],
    descending: bool = False,
) -> DataFrame:
    """Add ``w_before`` (sum of preceding rows) and ``w_all`` (group total) for each weight ``w``.

    Within each ``by`` group, rows are ordered by ``bucket`` and then by ``order_by``, nulls last.
    The order of ties is nondeterministic, so aggregate them first where that matters.
    """
    direction = desc_nulls_last if descending else asc_nulls_last
    bucketed_df = df.withColumn("_slice", bucket)

    group_window = Window.partitionBy(*by).orderBy(direction("_slice"))
    preceding_buckets = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_buckets = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = (
        bucketed_df.groupBy(*by, "_slice")
        .agg(*(F.sum(w).alias(w) for w in weights))
        .select(
            *by,
            "_slice",
            lit(True).alias("_is_offset"),
            *(
                coalesce(F.sum(w).over(preceding_buckets), lit(0)).alias(w)
                for w in weights
            ),
            *(F.sum(w).over(all_buckets).alias(f"{w}_all") for w in weights),
        )
    )

    # Union each offset in as the first row of its bucket to avoid a join.
    preceding_rows = (
        Window.partitionBy(*by, "_slice")
        .orderBy(desc_nulls_last("_is_offset"), *map(direction, order_by))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        union_by_name([bucketed_df, offsets_df])
        .withColumns(
            {f"{w}_before": F.sum(w).over(preceding_rows) for w in weights}
            | {f"{w}_all": F.max(f"{w}_all").over(preceding_rows) for w in weights}
        )
        .filter(col("_is_offset").isNull())
        .drop("_slice", "_is_offset")
    )


def with_rank(
    df: DataFrame,
    value: Column,
    by: Sequence[str] = (),
    descending: bool = False,
    group_size: str | None = None,
) -> DataFrame:
    """Add ``rank``, the 1-based rank of the numeric ``value`` within each ``by`` group.

    Ties share a rank and leave a gap. A null value has a null rank. If ``group_size`` is given, a
    column of that name holds the group's row count. The distinct values are ranked eagerly and
    ``df`` is then read a second time, so materialize it first if it is expensive to compute.
    """
    values_df = df.withColumn("_value", value)
    counts_df = values_df.groupBy(*by, "_value").agg(F.count("*").alias("_rows"))
    bucket = _value_bucket(_RANK_RESOLUTION)
    cumulative_df = running_totals(
        counts_df, by, ["_value"], bucket, ["_rows"], descending
    )
    ranks_df = cumulative_df.select(
        *by,
        "_value",
        "_rows",
        when(col("_value").isNotNull(), col("_rows_before") + 1).alias("rank"),
        *([col("_rows_all").alias(group_size)] if group_size else []),
    )
    return join_summary(values_df, ranks_df, [*by, "_value"], size="_rows").drop(
        "_value", "_rows"
    )


def with_previous(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    bucket: Column,
    value: Column,
) -> DataFrame:
    """Add ``previous``, the ``value`` of the preceding row, or null for a group's first row.

    Within each ``by`` group, rows are ordered by the non-null ``bucket`` and then by ``order_by``.
    """
    is_first = col("_is_first")
    bucket_window = Window.partitionBy(*by, "_slice").orderBy(*order_by)
    full_bucket_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Only each bucket's first row enters the cross-bucket partition, with the bucket's last value.
    boundary_window = Window.partitionBy(*by, when(~is_first, col("_slice"))).orderBy(
        "_slice"
    )
    previous = when(is_first, lag("_last").over(boundary_window)).otherwise(
        col("previous")
    )
    return (
        df.withColumn("_slice", bucket)
        .withColumns(
            {
                "previous": lag(value).over(bucket_window),
                "_is_first": row_number().over(bucket_window) == 1,
                "_last": last(value).over(full_bucket_window),
            }
        )
        .withColumn("previous", previous)
        .drop("_slice", "_is_first", "_last")
    )


def exact_quantiles(
    df: DataFrame, value: Column, by: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return the named quantiles and ``group_size``, the count n of non-null values, per group.

    Quantile q is interpolated linearly at position q * (n - 1) of the sorted values. An eager first
    pass builds a histogram to find the buckets that contain those positions. The second pass
    shuffles only the distinct values of these few buckets, and sorts them using finer buckets.
    """
    values_df = (
        df.select(*by, value.alias("_value"))
        .filter(col("_value").isNotNull())
        .withColumn("_slice", _value_bucket(_HISTOGRAM_RESOLUTION))
    )
    count, offset = col("count"), col("_before")
    positions = {name: (col("group_size") - 1) * q for name, q in quantiles.items()}

    def contains_position(position: Column) -> Column:
        return (offset <= ceil(position)) & (floor(position) < offset + count)

    def interpolate(position: Column) -> Column:
        lower = F.max(when(offset <= floor(position), col("_value")))
        upper = F.max(when(offset <= ceil(position), col("_value")))
        return lower + (upper - lower) * F.max(position % 1)

    group_window = Window.partitionBy(*by)
    quantile_buckets_df = (
        values_df.groupBy(*by, "_slice")
        .count()
        .withColumn(
            "_before", F.sum(count).over(group_window.orderBy("_slice")) - count
        )
        .withColumn("group_size", F.sum(count).over(group_window))
        .filter(any_of(map(contains_position, positions.values())))
        .drop("count")
    )
    candidates_df = (
        null_safe_join(values_df, materialize(quantile_buckets_df), [*by, "_slice"])
        .groupBy(*by, "group_size", "_before", "_value")
        .count()
    )
    fine_bucket = _value_bucket(_ZOOM_RESOLUTION)
    return (
        running_totals(
            candidates_df, [*by, "_before"], ["_value"], fine_bucket, ["count"]
        )
        .withColumn("_before", offset + col("count_before"))
        .groupBy(*by, "group_size")
        .agg(
            *(interpolate(position).alias(name) for name, position in positions.items())
        )
    )


def with_sequence_number(
    df: DataFrame, unique_key: Sequence[str], output_col: str
) -> DataFrame:
    """Number the rows from 1 without gaps, in an order that depends only on ``unique_key``."""
    bucket = pmod(xxhash64(*unique_key), lit(_HASH_SLICES))
    cumulative_df = running_totals(
        df.withColumn("_one", lit(1)), (), unique_key, bucket, ["_one"]
    )
    return cumulative_df.select(*df.columns, (col("_one_before") + 1).alias(output_col))


def sort_balanced(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort by ``order_by`` and then by all columns, splitting even identical rows across tasks."""
    salted_df = df.withColumn("_origin", spark_partition_id())
    return salted_df.orderBy(*order_by, *salted_df.columns).drop("_origin")


def _value_bucket(resolution: int) -> Column:
    """Return a log-scale bucket ID that is monotonically non-decreasing in ``_value``."""
    value = col("_value").cast("double")
    return floor(signum(value) * log1p(F.abs(value)) * resolution)
