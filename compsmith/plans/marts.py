"""Build the four business marts: benchmark, size premium, trend and ranking.

The marts are built from canonical cells, which are unique per business key. An industry therefore
has at most two cells per bracket and year, regardless of deal count, so a single shuffle by industry
serves both a pivot and the window that follows it; only a feed with millions of spurious brackets
or years could cause skew. Partitioning by year can be arbitrarily skewed, so rankings use the
distributed rank operator.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, when

from compsmith.domain import EBITDA, REVENUE
from compsmith.functions.numbers import percent_change, percentile_from_top
from compsmith.operators.ordering import with_rank
from compsmith.operators.rows import union_by_name
from compsmith.sources.table import Table

_MART_UNION_COLUMNS = (
    "mart",
    "sub_vertical",
    "ev_bracket",
    "year",
    "median_ev_ebitda",
    "median_ev_revenue",
    "p25_ev_ebitda",
    "p75_ev_ebitda",
    "deal_count",
    "yoy_change",
    "rank",
    "percentile",
    "valuation_premium",
)


def select_cells(cells: DataFrame, grain: str, *metrics: str) -> DataFrame:
    """Filter cells to the given metrics and a non-null ``grain`` (``ev_bracket`` or ``source_year``)."""
    return cells.filter(col(grain).isNotNull() & col("metric_type").isin(*metrics))


def pivot_metrics(cells: DataFrame) -> DataFrame:
    """Pivot both metrics into one row per industry and bracket or year; either may be missing.

    ``deal_count`` comes from EV/EBITDA, falling back to EV/Revenue. The two counts are never summed
    because they cover largely the same deals.
    """

    def metric_value(metric: str, column: str) -> Column:
        return F.max(when(col("metric_type") == metric, col(column)))

    return (
        cells.filter(col("metric_type").isin(EBITDA, REVENUE))
        .groupBy("sub_vertical", "ev_bracket", col("source_year").alias("year"))
        .agg(
            metric_value(EBITDA, "median_multiple").alias("median_ev_ebitda"),
            metric_value(REVENUE, "median_multiple").alias("median_ev_revenue"),
            metric_value(EBITDA, "p25").alias("p25_ev_ebitda"),
            metric_value(EBITDA, "p75").alias("p75_ev_ebitda"),
            coalesce(
                metric_value(EBITDA, "deal_count"), metric_value(REVENUE, "deal_count")
            ).alias("deal_count"),
        )
    )


def industry_valuation(cells: DataFrame) -> DataFrame:
    """Build the benchmark mart: both multiples for each industry and size bracket."""
    return pivot_metrics(cells).filter(col("ev_bracket").isNotNull()).drop("year")


def bracket_analysis(cells: DataFrame) -> DataFrame:
    """Build the size mart: each bracket's EV/EBITDA premium over the mean of its industry's brackets."""
    median = col("median_ev_ebitda")
    premium = percent_change(
        median, avg(median).over(Window.partitionBy("sub_vertical"))
    )
    return industry_valuation(cells.repartition("sub_vertical")).select(
        "ev_bracket",
        "sub_vertical",
        median,
        "median_ev_revenue",
        "deal_count",
        F.round(premium, 2).alias("valuation_premium"),
    )


def valuation_trend(cells: DataFrame, same_metric: bool = False) -> DataFrame:
    """Build the trend mart: each industry's yearly multiples and change from the prior calendar year.

    Each year uses EV/EBITDA, falling back to EV/Revenue, so by default the change can compare two
    different metrics. With ``same_metric``, such a change is null.
    """
    prior_year_window = (
        Window.partitionBy("sub_vertical").orderBy("year").rangeBetween(-1, -1)
    )

    def compute_yoy_change(multiple: Column) -> Column:
        return percent_change(multiple, F.max(multiple).over(prior_year_window))

    ebitda = col("median_ev_ebitda")
    revenue = col("median_ev_revenue")
    if same_metric:
        yoy_change = coalesce(
            compute_yoy_change(ebitda),
            compute_yoy_change(when(ebitda.isNull(), revenue)),
        )
    else:
        yoy_change = compute_yoy_change(coalesce(ebitda, revenue))
    return (
        pivot_metrics(cells.repartition("sub_vertical"))
        .filter(col("year").isNotNull())
        .select("year", "sub_vertical", ebitda, revenue, "deal_count")
        .withColumn("yoy_change", F.round(yoy_change, 2))
    )


def industry_ranking(cells: DataFrame) -> DataFrame:
    """Build the ranking mart: each industry's rank and percentile by median EV/EBITDA within a year."""
    ranked_df = _rank_within_year(cells)
    percentile = percentile_from_top(col("rank") - 1, col("industries"))
    return ranked_df.select(
        col("source_year").alias("year"),
        col("sub_vertical").alias("industry"),
        col("median_multiple").alias("median_ev_ebitda"),
        "rank",
        F.round(percentile, 2).alias("percentile"),
        "deal_count",
    )


def compare_rankings(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Compute the rank change between two cell snapshots for each industry ranked in ``after_df``."""
    is_after = col("is_after")
    snapshots_df = union_by_name(
        [
            before_df.withColumn("is_after", lit(False)),
            after_df.withColumn("is_after", lit(True)),
        ]
    )
    return (
        _rank_within_year(snapshots_df, "is_after")
        .groupBy(col("source_year").alias("year"), "sub_vertical")
        .agg(
            F.max(when(~is_after, col("median_multiple"))).alias("median_before"),
            F.max(when(is_after, col("median_multiple"))).alias("median_after"),
            F.max(when(~is_after, col("rank"))).alias("rank_before"),
            F.max(when(is_after, col("rank"))).alias("rank_after"),
        )
        .filter(col("rank_after").isNotNull())
        .withColumn("places_gained", col("rank_before") - col("rank_after"))
    )


def union_marts(marts: Mapping[Table, DataFrame]) -> DataFrame:
    """Union the four marts, recording each row's source in ``mart``. Missing columns are null."""
    return union_by_name(
        mart_df.withColumnRenamed("industry", "sub_vertical").withColumn(
            "mart", lit(table.name)
        )
        for table, mart_df in marts.items()
    ).select(*_MART_UNION_COLUMNS)


def _rank_within_year(cells: DataFrame, *extra_group_columns: str) -> DataFrame:
    ranked_df = with_rank(
        select_cells(cells, "source_year", EBITDA),
        col("median_multiple"),
        by=["source_year", *extra_group_columns],
        descending=True,
        group_size="industries",
    )
    return ranked_df.withColumn("rank", col("rank").cast("int"))
