"""Cluster industries by valuation using k-means on their log multiples."""

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    exp,
    hypot,
    lit,
    log,
    struct,
    when,
)

from compsmith.domain import EBITDA, REVENUE
from compsmith.scratch import materialize

Point = tuple[float, float]

# K-means has converged when every centre is within this distance of the mean of its points.
_CONVERGENCE_TOLERANCE = 0.004
_MAX_ITERATIONS = 500
_POINT_DECIMALS = 12


def cluster_industries(
    cells_df: DataFrame, num_clusters: int = 8, seed: int = 0
) -> DataFrame:
    """Return the geometric mean multiples and ``cluster_id`` of each industry with both metrics.

    Produces ``num_clusters`` non-empty clusters, or one per distinct point if there are fewer.
    """
    points_df = materialize(_build_industry_points(cells_df))
    cluster_id = lit(0)
    if not points_df.isEmpty():
        features_df = VectorAssembler(
            inputCols=["x", "y"], outputCol="features"
        ).transform(points_df)
        model = KMeans(
            k=num_clusters,
            seed=seed,
            tol=_CONVERGENCE_TOLERANCE,
            maxIter=_MAX_ITERATIONS,
        ).fit(features_df)
        initial_centres = [tuple(centre.tolist()) for centre in model.clusterCenters()]
        cluster_id = _nearest_centre(
            _refine_centres(points_df, initial_centres, num_clusters)
        )["cluster_id"]
    return points_df.select(
        "sub_vertical",
        "typical_ev_ebitda",
        "typical_ev_revenue",
        cluster_id.alias("cluster_id"),
    )


def _build_industry_points(cells_df: DataFrame) -> DataFrame:
    def mean_log(metric: str) -> Column:
        return avg(when(col("metric_type") == metric, log("median_multiple")))

    # Round so that floating-point summation error cannot split equal points across clusters.
    return (
        cells_df.groupBy("sub_vertical")
        .agg(
            exp(mean_log(EBITDA)).alias("typical_ev_ebitda"),
            exp(mean_log(REVENUE)).alias("typical_ev_revenue"),
            F.round(mean_log(EBITDA), _POINT_DECIMALS).alias("x"),
            F.round(mean_log(REVENUE), _POINT_DECIMALS).alias("y"),
        )
        .dropna()
    )


def _nearest_centre(centres: Sequence[Point]) -> Column:
    """Return a struct of the ``distance`` to the nearest centre and its ``cluster_id``."""
    candidates = (
        struct(
            hypot(col("x") - x, col("y") - y).alias("distance"),
            lit(index).alias("cluster_id"),
        )
        for index, (x, y) in enumerate(centres)
    )
    return array_min(array(*candidates))


def _refine_centres(
    points_df: DataFrame, centres: list[Point], num_clusters: int
) -> list[Point]:
    """Run k-means iterations until the centres have converged and no cluster is empty.

    The fitted model guarantees neither. A missing cluster is reseeded at the point farthest from
    its assigned centre.
    """
    point = struct("x", "y")
    for _ in range(_MAX_ITERATIONS):
        cluster_stats = (
            points_df.withColumn("nearest", _nearest_centre(centres))
            .groupBy("nearest.cluster_id")
            .agg(
                struct(avg("x"), avg("y")).alias("mean"),
                F.max(struct("nearest.distance", "x", "y")).alias("farthest"),
                (F.min(point) != F.max(point)).alias("can_split"),
            )
            .collect()
        )
        cluster_stats.sort()
        active_centres = [centres[cluster.cluster_id] for cluster in cluster_stats]
        means = [tuple(cluster.mean) for cluster in cluster_stats]
        seed_candidates = [
            cluster.farthest for cluster in cluster_stats if cluster.can_split
        ]
        if len(cluster_stats) < num_clusters and seed_candidates:
            farthest_point = max(seed_candidates)
            means.append((farthest_point.x, farthest_point.y))
        elif max(map(math.dist, active_centres, means)) <= _CONVERGENCE_TOLERANCE:
            return active_centres
        centres = means
    raise RuntimeError(f"The clusters did not settle in {_MAX_ITERATIONS} passes.")
