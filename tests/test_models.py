"""Test the fitted models against dense reference solutions and held-out industries."""

import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, crc32, encode, when

from compsmith.models.ebitda_estimate import estimate_ebitda
from compsmith.models.group_classifier import predict_groups
from compsmith.models.peer_clusters import cluster_industries
from compsmith.models.year_index import year_index
from compsmith.queries import insights
from compsmith.sources.lake import Lake
from compsmith.sources.tables import CANONICAL_CELLS, DIM_INDUSTRY, STAGED_CELLS
from tests.support import assert_same_rows, make_cell, make_df, values, make_yearly_cell


def held_out():
    return crc32(encode("sub_vertical", "utf-8")) % 5 == 0


def test_year_index_matches_weighted_least_squares_solution(spark, data_dir):
    cells_pdf = (
        Lake(spark, data_dir)
        .read(CANONICAL_CELLS)
        .dropna(subset="source_year")
        .toPandas()
    )
    expected, industry_counts = {}, {}
    for metric, metric_pdf in cells_pdf.groupby("metric_type"):
        year_dummies = pd.get_dummies(metric_pdf.source_year).drop(columns=2018)
        design = np.hstack([year_dummies, pd.get_dummies(metric_pdf.sub_vertical)])
        scale = np.sqrt(metric_pdf.deal_count.to_numpy())
        effects, *_ = np.linalg.lstsq(
            design * scale[:, None], np.log(metric_pdf.median_multiple) * scale
        )
        expected[metric, 2018] = 100
        expected |= {
            (metric, year): 100 * np.exp(effects[n])
            for n, year in enumerate(year_dummies)
        }
        industry_counts |= {
            (metric, year): size
            for year, size in metric_pdf.source_year.value_counts().items()
        }

    actual = values(insights.mix_adjusted_year_index(spark, data_dir), "*")

    assert {row[:2]: row[2] for row in actual} == industry_counts
    assert {row[:2]: row[3] for row in actual} == pytest.approx(expected, rel=1e-9)


def test_year_index_chains_linked_years_and_is_null_for_unlinked_years(spark):
    series = {
        "a": {2018: 4, 2019: 8},
        "b": {2019: 10, 2020: 5},
        "c": {2022: 3, 2023: 4},
    }
    cells = [
        make_yearly_cell(year, median, sub_vertical=name)
        for name, medians in series.items()
        for year, median in medians.items()
    ]
    cells.append(make_yearly_cell(2019, 1, metric_type="ev_revenue"))

    index_df = year_index(make_df(spark, CANONICAL_CELLS, cells))

    actual = [row[2] for row in values(index_df, "metric_type", "year", "year_index")]
    assert actual == pytest.approx([100, 200, 100, None, None, None])


def test_ebitda_estimates_beat_baseline_on_held_out_industries(spark, sample_dir):
    estimates_pdf = insights.estimate_missing_ebitda(spark, sample_dir).toPandas()

    labelled_pdf = estimates_pdf.dropna(subset="actual_ev_ebitda")
    is_test = labelled_pdf.sub_vertical.map(
        lambda name: zlib.crc32(name.encode()) % 5 == 0
    )
    assert list(labelled_pdf.split) == [
        "test" if is_held_out else "train" for is_held_out in is_test
    ]
    assert set(estimates_pdf.drop(labelled_pdf.index).split) == {"missing"}
    log_actual = np.log(labelled_pdf.actual_ev_ebitda)
    model_mae = (
        (np.log(labelled_pdf.estimated_ev_ebitda) - log_actual)[is_test].abs().mean()
    )
    baseline_mae = (log_actual[~is_test].mean() - log_actual[is_test]).abs().mean()
    assert model_mae <= 0.8 * baseline_mae
    (reported_scores,) = values(
        spark.table("model_scores"), "model_score", "baseline_score"
    )
    assert reported_scores == pytest.approx((model_mae, baseline_mae))


def test_held_out_targets_do_not_leak_into_estimates(spark, data_dir):
    lake = Lake(spark, data_dir)
    cells_df = lake.read(CANONICAL_CELLS)
    industries_df = lake.read(DIM_INDUSTRY)
    is_target = held_out() & (col("metric_type") == "ev_ebitda")
    altered_df = cells_df.withColumn(
        "median_multiple", when(is_target, 55.0).otherwise(col("median_multiple"))
    )

    before_df, after_df = (
        estimate_ebitda(df, industries_df).drop("actual_ev_ebitda")
        for df in (cells_df, altered_df)
    )

    assert_same_rows(after_df, before_df)
    in_range_df = before_df.where(col("estimated_ev_ebitda").between(0.5, 60))
    assert in_range_df.count() == cells_df.where("metric_type = 'ev_revenue'").count()


@pytest.mark.parametrize(
    "ebitda_cells", [[], [make_cell()]], ids=["no example", "one example"]
)
def test_estimates_handle_zero_or_one_training_example(spark, ebitda_cells):
    cells_df = make_df(
        spark, CANONICAL_CELLS, [make_cell(metric_type="ev_revenue"), *ebitda_cells]
    )
    (estimate,) = estimate_ebitda(cells_df, make_df(spark, DIM_INDUSTRY, [])).collect()
    assert 0.5 <= estimate.estimated_ev_ebitda <= 60


def test_group_classifier_beats_baseline_on_held_out_names(spark, sample_dir):
    pdf = insights.learned_industry_group(spark, sample_dir).toPandas()

    train_pdf = pdf[pdf.split == "train"]
    test_pdf = pdf[pdf.split == "test"]
    accuracy = (test_pdf.predicted_group == test_pdf.stored_group).mean()
    baseline_accuracy = (
        test_pdf.stored_group == train_pdf.stored_group.mode()[0]
    ).mean()
    assert accuracy >= baseline_accuracy + 0.3
    assert pdf.sub_vertical.is_unique
    assert list(pdf.split == "new") == list(pdf.stored_group.isna())
    (reported_scores,) = values(
        spark.table("model_scores"), "model_score", "baseline_score"
    )
    assert reported_scores == pytest.approx((accuracy, baseline_accuracy))


def test_held_out_labels_do_not_leak_into_predictions(spark, data_dir):
    lake = Lake(spark, data_dir)
    staged_df = lake.read(STAGED_CELLS)
    industries_df = lake.read(DIM_INDUSTRY)
    altered_df = industries_df.withColumn(
        "industry_group",
        when(held_out(), "Unheard of").otherwise(col("industry_group")),
    )

    before_df = predict_groups(staged_df, industries_df)
    after_df = predict_groups(staged_df, altered_df)

    assert_same_rows(after_df.drop("stored_group"), before_df.drop("stored_group"))
    assert set(values(after_df, "predicted_group")) <= set(
        values(after_df.where("split = 'train'"), "stored_group")
    )


@pytest.mark.parametrize("group", [None, "Energy"])
def test_group_classifier_handles_zero_or_one_class(spark, group):
    labelled_rows = (
        [{"sub_vertical": "wind", "industry_group": group, "is_current": True}]
        if group
        else []
    )
    predictions_df = predict_groups(
        make_df(spark, STAGED_CELLS, [make_cell()]),
        make_df(spark, DIM_INDUSTRY, labelled_rows),
    )
    assert set(values(predictions_df, "predicted_group")) == {(group,)}


def test_clusters_converge_with_low_within_cluster_variance(spark, data_dir):
    clusters_pdf = (
        insights.industry_peer_clusters(spark, data_dir)
        .toPandas()
        .set_index("sub_vertical")
    )

    cells_pdf = Lake(spark, data_dir).read(CANONICAL_CELLS).toPandas()
    log_means = (
        np.log(cells_pdf.median_multiple)
        .groupby([cells_pdf.sub_vertical, cells_pdf.metric_type])
        .mean()
    )
    points = log_means.unstack().dropna()
    assert sorted(clusters_pdf.index) == sorted(points.index)
    points = points.loc[clusters_pdf.index].to_numpy()
    assert np.log(
        clusters_pdf[["typical_ev_ebitda", "typical_ev_revenue"]].to_numpy()
    ) == pytest.approx(points)

    assert set(clusters_pdf.cluster_id) == set(range(8))
    centroids = np.array(
        [points[clusters_pdf.cluster_id == n].mean(axis=0) for n in range(8)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(points)), clusters_pdf.cluster_id]
    assert (assigned_distances <= distances.min(axis=1) + 0.01).all()
    assert (assigned_distances**2).sum() <= 0.25 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize("rare_points", [0, 3, 7, 9])
def test_rare_points_get_separate_clusters_when_one_point_dominates(spark, rare_points):
    medians = [5] * 300 + [5 + n / 1000 for n in range(1, rare_points + 1)]
    cells = [
        make_yearly_cell(2020, median, sub_vertical=str(n), metric_type=metric)
        for n, median in enumerate(medians)
        for metric in ("ev_ebitda", "ev_revenue")
    ]
    clustered_df = cluster_industries(make_df(spark, CANONICAL_CELLS, cells))
    assert set(values(clustered_df, "cluster_id")) == {
        (n,) for n in range(min(8, rare_points + 1))
    }
