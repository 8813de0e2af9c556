"""Test that the approximate profiles stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, date_add, exp, lit, pmod, sin, when

from compsmith.domain import BUSINESS_KEY
from compsmith.plans.sketches import estimate_batch_coverage
from compsmith.queries import quality
from compsmith.queries.insights import approx_industry_percentile
from compsmith.sources.lake import Lake
from compsmith.sources.tables import CANONICAL_CELLS, STAGED_CELLS
from tests.support import make_cell, march, records, values


@pytest.fixture(scope="module")
def large_dir(spark, tmp_path_factory):
    """Write two batches with too many distinct names and values for any sketch to be exact."""
    lake = Lake(spark, str(tmp_path_factory.mktemp("large")))
    row_id = col("id")
    hash_bucket = pmod(F.hash(row_id), lit(1000))
    sub_vertical = (
        when(hash_bucket < 22, "just-over-2-percent")
        .when(hash_bucket < 31, "just-under-1-percent")
        .when(hash_bucket < 360, None)
        .otherwise(concat(lit("name-"), row_id % 90_001))
    )
    columns = {
        name: lit(value) for name, value in make_cell(first_ingestion_date=None).items()
    } | {
        "sub_vertical": sub_vertical,
        "median_multiple": when(row_id % 5 == 0, 5.0).otherwise(exp(sin(row_id) * 3)),
        "ingestion_date": date_add(lit(march(1)), (row_id % 2).cast("int")),
    }
    cells_df = spark.range(0, 140_000, 1, 9).withColumns(columns)
    lake.replace(STAGED_CELLS, cells_df)
    lake.replace(CANONICAL_CELLS, cells_df.withColumn("sub_vertical", row_id))
    return lake.root


@pytest.fixture(params=["sample_dir", "awkward_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def group_rows(df, keys, *columns):
    groups = defaultdict(list)
    for row in values(df, *keys, *columns):
        groups[row[: len(keys)]].append(
            row[len(keys) :] if len(columns) > 1 else row[-1]
        )
    return groups


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    staged_df = (
        Lake(spark, data_dir).read(STAGED_CELLS).dropna(subset="median_multiple")
    )
    groups = group_rows(staged_df, ["ingestion_date", "metric_type"], "median_multiple")

    actual = values(quality.approx_multiple_quantiles(spark, data_dir), "*")

    assert [row[:3] for row in actual] == [
        (*key, len(medians)) for key, medians in groups.items()
    ]
    for day, metric, n, *estimates in actual:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip(
            (0.01, 0.25, 0.5, 0.75, 0.99), estimates, strict=True
        ):
            medians, tolerance = groups[day, metric], 0.005 * n + 1
            min_rank = bisect_left(medians, estimate) + 1
            max_rank = bisect_right(medians, estimate)
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * n <= max_rank + tolerance


def test_coverage_estimates_are_within_five_percent(spark, data_dir):
    batches = group_rows(
        Lake(spark, data_dir).read(STAGED_CELLS), ["ingestion_date"], *BUSINESS_KEY
    )

    actual = values(quality.approx_batch_coverage(spark, data_dir), "*")

    seen_keys = set()
    for (day, total, *estimates), (batch_key, rows) in zip(
        actual, batches.items(), strict=True
    ):
        seen_keys.update(rows)
        exact_counts = [
            len({row[0] for row in rows} - {None}),
            len(set(rows)),
            len(seen_keys),
        ]
        assert (day, total) == (*batch_key, len(rows))
        assert estimates == pytest.approx(exact_counts, rel=0.05)


def test_coverage_estimates_are_unaffected_by_duplicates_and_repartitioning(
    spark, large_dir
):
    staged_df = Lake(spark, large_dir).read(STAGED_CELLS)
    baseline_df = estimate_batch_coverage(staged_df)
    doubled_df = estimate_batch_coverage(staged_df.union(staged_df).repartition(5))
    assert values(baseline_df.drop("total_records"), "*") == values(
        doubled_df.drop("total_records"), "*"
    )


def test_reports_all_heavy_hitters_and_no_rare_names(spark, data_dir):
    batches = group_rows(
        Lake(spark, data_dir).read(STAGED_CELLS), ["ingestion_date"], "sub_vertical"
    )

    actual = values(quality.approx_flooding_names(spark, data_dir), "*")

    for (day,), names in batches.items():
        counts, batch_size = Counter(name for name in names if name is not None), len(
            names
        )
        reported = {row[1]: row[2:] for row in actual if row[0] == day}
        assert {
            name for name, count in counts.items() if count >= 0.02 * batch_size
        } <= reported.keys()
        for name, (batch_rows, estimate) in reported.items():
            assert batch_rows == batch_size
            assert counts[name] >= 0.01 * batch_size
            assert abs(estimate - counts[name]) <= 0.01 * batch_size


def test_percentiles_are_within_one_point_and_monotonic_in_median(spark, data_dir):
    group_keys = ["metric_type", "ev_bracket", "source_year"]
    medians_by_group = group_rows(
        Lake(spark, data_dir).read(CANONICAL_CELLS), group_keys, "median_multiple"
    )

    result_df = approx_industry_percentile(spark, data_dir)

    actual_by_group = group_rows(
        result_df, group_keys, "median_multiple", "percentile", "field_size"
    )
    assert actual_by_group.keys() == medians_by_group.keys()
    for key, medians in medians_by_group.items():
        n = len(medians)
        actual_medians, percentiles, group_sizes = map(
            list, zip(*actual_by_group[key], strict=True)
        )
        exact_percentiles = [
            100 - (n - bisect_right(medians, median)) / max(n - 1, 1) * 100
            for median in medians
        ]
        assert (actual_medians, set(group_sizes)) == (medians, {n})
        assert (
            max(abs(a - b) for a, b in zip(percentiles, exact_percentiles, strict=True))
            <= 1
        )
        assert percentiles == sorted(percentiles)
        assert len(set(actual_by_group[key])) == len(set(medians))
    assert all(0 <= row["percentile"] <= 100 for row in records(result_df))
