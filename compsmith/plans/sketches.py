"""Low-cost approximate data profiles with bounded error.

Each task reduces its rows to fixed-size sketches, and only the sketches are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    call_function,
    ceil,
    col,
    count,
    element_at,
    expr,
    greatest,
    inline,
    lit,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from compsmith.domain import BUSINESS_KEY
from compsmith.functions.numbers import percentile_from_top
from compsmith.operators.joins import null_safe_join
from compsmith.scratch import materialize

_QUANTILES = {"q01": 0.01, "q25": 0.25, "q50": 0.5, "q75": 0.75, "q99": 0.99}
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# Theta sketches keep the 2 ** 14 smallest hashes: exact up to that count, then about 1/130 relative error.
_DISTINCT_SKETCH_BITS = 14
# The error in a heavy hitter's count is at most about 0.1% of its batch size.
_MAX_TRACKED_NAMES = 2_000
# Each cohort is split into 2 ** 8 equal-frequency buckets, so percentile error is under half a point.
_BUCKET_BITS = 8
_COHORT_COLUMNS = ("metric_type", "ev_bracket", "source_year")


def estimate_median_quantiles(staged_df: DataFrame) -> DataFrame:
    """Estimate five quantiles of the median multiple per batch and metric, including invalid rows."""
    quantiles = percentile_approx(
        "median_multiple", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        staged_df.filter(col("median_multiple").isNotNull())
        .groupBy("ingestion_date", "metric_type")
        .agg(
            count("*").alias("cells"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def estimate_batch_coverage(staged_df: DataFrame) -> DataFrame:
    """Estimate distinct industries and business keys per batch, and cumulative distinct keys to date.

    Theta sketches can be merged across batches, and depend only on the set of values seen.
    """

    def build_sketch(value: Column) -> Column:
        return theta_sketch_agg(value, _DISTINCT_SKETCH_BITS)

    sub_vertical = col("sub_vertical")
    batch_sketches_df = staged_df.groupBy("ingestion_date").agg(
        count("*").alias("total_records"),
        build_sketch(when(sub_vertical.isNotNull(), xxhash64(sub_vertical))).alias(
            "names"
        ),
        build_sketch(_null_safe_hash(BUSINESS_KEY)).alias("keys"),
    )
    cumulative_sketch = theta_union_agg("keys", _DISTINCT_SKETCH_BITS).over(
        Window.orderBy("ingestion_date")
    )
    return batch_sketches_df.select(
        "ingestion_date",
        "total_records",
        theta_sketch_estimate("names").alias("sub_verticals"),
        theta_sketch_estimate("keys").alias("business_keys"),
        theta_sketch_estimate(cumulative_sketch).alias("business_keys_to_date"),
    )


def find_heavy_hitters(staged_df: DataFrame, min_share: float = 0.015) -> DataFrame:
    """Return the industries estimated to account for at least ``min_share`` of their batch's rows."""
    # At most 1 / min_share industries can reach the threshold, so the top-k list includes them all.
    num_candidates = int(1 / min_share) + 1
    max_tracked = max(num_candidates, _MAX_TRACKED_NAMES)
    top_k = call_function(
        "approx_top_k", "sub_vertical", lit(num_candidates), lit(max_tracked)
    )
    return (
        staged_df.groupBy("ingestion_date")
        .agg(count("*").alias("batch_rows"), top_k.alias("frequent"))
        .select("*", inline("frequent").alias("sub_vertical", "estimated_rows"))
        .filter(col("sub_vertical").isNotNull())
        .filter(col("estimated_rows") >= col("batch_rows") * min_share)
        .select("ingestion_date", "sub_vertical", "batch_rows", "estimated_rows")
    )


def estimate_cohort_percentiles(cells: DataFrame) -> DataFrame:
    """Estimate each cell's percentile within its cohort (same metric and bracket or year).

    A first pass computes the boundaries that split each cohort's medians into equal-frequency
    buckets. Each cell is then assigned to a bucket without sorting the cells. Results are exact for
    cohorts of up to 256 cells.
    """
    num_buckets = 2**_BUCKET_BITS
    fractions = expr(
        f"array({', '.join(f'{bucket / num_buckets}D' for bucket in range(1, num_buckets + 1))})"
    )
    cohorts_df = cells.groupBy(*_COHORT_COLUMNS).agg(
        count("*").alias("field_size"),
        percentile_approx("median_multiple", fractions, _QUANTILE_ACCURACY).alias(
            "cuts"
        ),
    )
    bucketed_df = null_safe_join(
        cells, materialize(cohorts_df), _COHORT_COLUMNS, "left"
    )

    bucket_index = col("cuts_passed")
    cohort_size = col("field_size")
    bucketed_df = bucketed_df.withColumn("cuts_passed", lit(0))
    # Binary search over the boundaries, unrolled so it is included in whole-stage code generation.
    for step in (*(2**bit for bit in reversed(range(_BUCKET_BITS))), 1):
        should_advance = element_at("cuts", bucket_index + step) <= col(
            "median_multiple"
        )
        bucketed_df = bucketed_df.withColumn(
            "cuts_passed",
            when(should_advance, bucket_index + step).otherwise(bucket_index),
        )
    count_at_or_below = greatest(ceil(bucket_index * cohort_size / num_buckets), lit(1))
    percentile = percentile_from_top(cohort_size - count_at_or_below, cohort_size)
    return bucketed_df.select(
        *BUSINESS_KEY, "median_multiple", cohort_size, percentile.alias("percentile")
    )


def _null_safe_hash(columns: Sequence[str]) -> Column:
    """Hash columns with null flags. Spark skips nulls, so (x, null) and (null, x) would otherwise collide."""
    return xxhash64(*columns, *(col(column).isNull() for column in columns))
