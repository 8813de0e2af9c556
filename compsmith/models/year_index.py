"""Market index adjusted for industry mix using a two-way fixed effects model.

Each log median is modelled as an industry effect plus a year effect, weighted by deal count.
Demeaning within each industry removes the industry effects, however many there are, and leaves one
linear equation per year. These equations form a graph with an edge between years that share an
industry. Spark aggregates the edges using a fixed number of columns. Only the aggregates are
collected to the driver, where they are solved as a sparse linear system.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, log

from compsmith.domain import BASE_YEAR

_INDUSTRY_KEY = ["metric_type", "sub_vertical"]
_TOLERANCE = 1e-14


def year_index(cells_df: DataFrame, base_year: int = BASE_YEAR) -> DataFrame:
    """Return the industry count and the year effect, as a base-100 index, per metric and year.

    The index is null for years not connected to ``base_year`` by a path of shared industries.
    """
    edges = build_year_edges(cells_df).toArrow()
    edges = edges.sort_by(
        [(name, "ascending") for name in ("metric_type", "year", "other_year")]
    )
    years = edges["year"].to_numpy()
    other_years = edges["other_year"].to_numpy()
    metric_offsets = (
        np.unique(edges["metric_type"].to_numpy(), return_inverse=True)[1] << 32
    )
    is_self_loop = years == other_years
    node_keys = (metric_offsets + years)[is_self_loop]
    src, dst = (
        np.searchsorted(node_keys, metric_offsets + endpoint)
        for endpoint in (years, other_years)
    )

    weights = edges["strength"].to_numpy() * ~is_self_loop
    weighted_diffs = edges["pull"].to_numpy()
    effects = _solve_year_effects(
        src, dst, weights, weighted_diffs, is_base=years[is_self_loop] == base_year
    )
    index = pa.array(np.exp(effects) * 100, mask=np.isnan(effects))
    result = edges.filter(is_self_loop).select(["metric_type", "year", "industries"])
    return cells_df.sparkSession.createDataFrame(
        result.append_column("year_index", index)
    )


def build_year_edges(cells_df: DataFrame) -> DataFrame:
    """Return one edge per metric and pair of years that share an industry, including self-loops.

    ``strength`` is the edge weight; ``pull`` is that weight times the mean log median difference.
    """
    yearly_df = cells_df.filter(col("source_year").isNotNull()).select(
        *_INDUSTRY_KEY,
        col("source_year").alias("year"),
        col("deal_count").cast("double").alias("weight"),
        log("median_multiple").alias("value"),
    )
    other_years_df = yearly_df.toDF(
        *_INDUSTRY_KEY, "other_year", "other_weight", "other_value"
    )
    totals_df = yearly_df.groupBy(_INDUSTRY_KEY).agg(F.sum("weight").alias("total"))
    edge_weight = col("weight") * col("other_weight") / col("total")
    return (
        yearly_df.join(totals_df, _INDUSTRY_KEY)
        .join(other_years_df, _INDUSTRY_KEY)
        .filter(col("year") <= col("other_year"))
        .groupBy("metric_type", "year", "other_year")
        .agg(
            count("*").alias("industries"),
            F.sum(edge_weight).alias("strength"),
            F.sum(edge_weight * (col("value") - col("other_value"))).alias("pull"),
        )
    )


def _solve_year_effects(
    src: np.ndarray,
    dst: np.ndarray,
    weights: np.ndarray,
    weighted_diffs: np.ndarray,
    is_base: np.ndarray,
) -> np.ndarray:
    """Solve for the year effects using the preconditioned conjugate gradient method.

    Nodes that are not connected to a base year get NaN.
    """
    num_nodes = len(is_base)
    is_connected = is_base.copy()
    while (is_frontier := is_connected[src] != is_connected[dst]).any():
        is_connected[src[is_frontier]] = is_connected[dst[is_frontier]] = True
    is_free = is_connected & ~is_base

    def net_outflow(flows: np.ndarray) -> np.ndarray:
        return (
            np.bincount(src, flows, num_nodes) - np.bincount(dst, flows, num_nodes)
        ) * is_free

    diagonal = (
        np.bincount(src, weights, num_nodes)
        + np.bincount(dst, weights, num_nodes)
        + ~is_free
    )
    effects = np.zeros(num_nodes)
    residual = net_outflow(weighted_diffs)
    direction = residual / diagonal
    error = initial_error = residual @ direction
    while error > initial_error * _TOLERANCE**2:
        matvec = net_outflow(weights * (direction[src] - direction[dst]))
        step_size = error / (direction @ matvec)
        effects = effects + step_size * direction
        residual = residual - step_size * matvec
        error, previous_error = residual @ (residual / diagonal), error
        direction = residual / diagonal + error / previous_error * direction
    return np.where(is_connected, effects, np.nan)
