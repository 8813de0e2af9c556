"""Industry group classification audits, reclassification history and group-level benchmarks."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    floor,
    get,
    lit,
    max_by,
    row_number,
    size,
    struct,
    trunc,
    when,
)

from compsmith.domain import BUSINESS_KEY, EBITDA
from compsmith.functions.industries import (
    FALLBACK_GROUP,
    GROUP_KEYWORDS,
    Keywords,
    matching_groups,
)
from compsmith.functions.numbers import round_for_comparison, weighted_mean
from compsmith.operators.joins import null_safe_join
from compsmith.operators.ordering import exact_quantiles, with_previous
from compsmith.plans.star import get_current_industries
from compsmith.scratch import materialize

_PEER_GROUP_COLUMNS = ("industry_group", "metric_type", "ev_bracket", "source_year")
# An outlier lies more than this many interquartile ranges outside its peers' quartiles.
_IQR_MULTIPLIER = 1.5
_VERSIONS_PER_SLICE = 100_000


def with_current_group(
    cells: DataFrame, dim_industry: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add each cell's current ``industry_group``; an inner join drops unmatched cells."""
    return cells.join(
        get_current_industries(dim_industry).drop("industry_key"), "sub_vertical", how
    )


def find_suspect_classifications(
    dim_industry: DataFrame, keywords: Keywords = GROUP_KEYWORDS
) -> DataFrame:
    """Return current industries whose keywords match several groups or contradict the stored one."""
    matches = col("matches")
    stored_group = col("industry_group")
    keyword_group = coalesce(get(matches, 0), lit(FALLBACK_GROUP))
    return (
        get_current_industries(dim_industry)
        .withColumn("matches", matching_groups(col("sub_vertical"), keywords))
        .select(
            "industry_key",
            "sub_vertical",
            stored_group.alias("stored_group"),
            keyword_group.alias("keyword_group"),
            array_join(matches, ",").alias("matching_groups"),
            (size(matches) > 1).alias("is_ambiguous"),
            (keyword_group != stored_group).alias("disagrees"),
        )
        .filter("is_ambiguous OR disagrees")
    )


def summarize_reclassifications(dim_industry: DataFrame) -> DataFrame:
    """Count reclassifications per month and group pair, with the prior version's mean duration."""
    effective_from = col("effective_from")
    slice_key = struct(effective_from, floor(col("industry_key") / _VERSIONS_PER_SLICE))
    version = struct("industry_group", effective_from)
    return (
        with_previous(
            dim_industry, ["sub_vertical"], ["industry_key"], slice_key, version
        )
        .select(
            "sub_vertical",
            trunc(effective_from, "month").alias("change_month"),
            col("previous.industry_group").alias("from_group"),
            col("industry_group").alias("to_group"),
            datediff(effective_from, "previous.effective_from").alias("days_before"),
        )
        .filter("from_group <> to_group")
        .groupBy("change_month", "from_group", "to_group")
        .agg(
            count("*").alias("moves"),
            count_distinct("sub_vertical").alias("industries"),
            avg("days_before").alias("avg_days_before"),
        )
    )


def restate_group_benchmarks(
    cells: DataFrame, dim_industry: DataFrame, as_of_dates: Sequence[date]
) -> DataFrame:
    """Aggregate current EV/EBITDA cells by the groups in effect on each of the ``as_of_dates``."""
    as_of_date = col("as_of_date")
    exploded_dates = explode(lit(sorted(set(as_of_dates))))
    is_expired = (col("effective_to") <= as_of_date).eqNullSafe(True)
    effective_groups = (
        dim_industry.withColumn("as_of_date", exploded_dates)
        .filter((col("effective_from") <= as_of_date) & ~is_expired)
        .groupBy("sub_vertical", as_of_date)
        .agg(max_by("industry_group", "industry_key").alias("industry_group"))
    )
    return (
        cells.filter(col("metric_type") == EBITDA)
        .groupBy("sub_vertical")
        .agg(count("*").alias("cells"), F.sum("median_multiple").alias("median_sum"))
        .withColumn("as_of_date", exploded_dates)
        .join(effective_groups, ["sub_vertical", "as_of_date"], "left")
        .groupBy(as_of_date, "industry_group")
        .agg(
            count("*").alias("industries"),
            F.sum("cells").alias("cells"),
            (F.sum("median_sum") / F.sum("cells")).alias("avg_median_ev_ebitda"),
        )
    )


def find_peer_outliers(cells: DataFrame, dim_industry: DataFrame) -> DataFrame:
    """Return cells outside the IQR fences for their industry group, metric and segment."""
    cells_with_group = with_current_group(
        cells.select(*BUSINESS_KEY, "median_multiple"), dim_industry
    )
    cells_with_group = materialize(cells_with_group)
    median = col("median_multiple")
    q1 = col("peer_q1")
    q3 = col("peer_q3")
    quartiles = exact_quantiles(
        cells_with_group,
        median,
        _PEER_GROUP_COLUMNS,
        {"peer_q1": 0.25, "peer_q3": 0.75},
    )
    iqr_margin = _IQR_MULTIPLIER * (q3 - q1)
    fences = quartiles.withColumnRenamed("group_size", "peers").withColumns(
        {
            "low": round_for_comparison(q1 - iqr_margin),
            "high": round_for_comparison(q3 + iqr_margin),
        }
    )
    rounded_median = round_for_comparison(median)
    outlier_side = when(rounded_median < col("low"), "low").when(
        rounded_median > col("high"), "high"
    )
    return (
        null_safe_join(cells_with_group, materialize(fences), _PEER_GROUP_COLUMNS)
        .select(
            *BUSINESS_KEY,
            "industry_group",
            median,
            "peers",
            q1,
            q3,
            outlier_side.alias("side"),
        )
        .filter(col("side").isNotNull())
    )


def build_market_overview(cells: DataFrame, dim_industry: DataFrame) -> DataFrame:
    """Aggregate multiples and deals per group and bracket or year, with subtotals and totals.

    Each metric and grain is aggregated separately. ``detail`` names the aggregation level, and
    rolled-up columns are null.
    """
    detail = col("detail")
    median = col("median_multiple")
    segmented_cells = with_current_group(cells, dim_industry).select(
        "sub_vertical",
        "metric_type",
        when(col("ev_bracket").isNotNull(), "bracket").otherwise("year").alias("grain"),
        "industry_group",
        coalesce("ev_bracket", col("source_year").cast("string")).alias("segment"),
        median,
        "deal_count",
    )
    # An industry has one cell per segment. Counting only its first cell at the levels that roll up
    # segments avoids a distinct count of industry names at all four levels.
    industry_window = Window.partitionBy(
        "sub_vertical", "metric_type", "grain"
    ).orderBy("segment")
    flagged_cells = segmented_cells.withColumn(
        "is_delegate", row_number().over(industry_window) == 1
    )

    is_group_level = detail.isin("group_segment", "group")
    is_segment_level = detail.isin("group_segment", "segment")
    expanded_cells = (
        materialize(flagged_cells.drop("sub_vertical"))
        .withColumn(
            "detail", explode(lit(["group_segment", "group", "segment", "total"]))
        )
        .withColumn("industry_group", when(is_group_level, col("industry_group")))
        .withColumn("segment", when(is_segment_level, col("segment")))
    )
    group_columns = ["metric_type", "grain", "detail", "industry_group", "segment"]
    totals = expanded_cells.groupBy(group_columns).agg(
        count_if(is_segment_level | col("is_delegate")).alias("industries"),
        count("*").alias("cells"),
        F.sum("deal_count").alias("total_deals"),
        weighted_mean(median, col("deal_count")).alias("weighted_multiple"),
    )
    medians = exact_quantiles(
        expanded_cells, median, group_columns, {"median_of_medians": 0.5}
    )
    return null_safe_join(totals, medians.drop("group_size"), group_columns)
