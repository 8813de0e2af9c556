"""The serving star schema and the transformations from the wide marts to its long-format fact table."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, inline, lit, struct, when

from compsmith.domain import EBITDA, REVENUE
from compsmith.operators.constraints import describe_violations, fits_type, max_length
from compsmith.operators.dimensions import Dimension, VersionedDimension
from compsmith.operators.rows import with_row_id
from compsmith.plans.marts import pivot_metrics
from compsmith.sources import tables

INDUSTRY_DIMENSION = VersionedDimension(
    "industry_key", "sub_vertical", tracked=["industry_group"]
)
BRACKET_DIMENSION = Dimension("ev_bracket_key", "ev_bracket", grows=False)
YEAR_DIMENSION = Dimension("year_key", "calendar_year", grows=False)
METRIC_DIMENSION = Dimension("metric_key", "metric_code", grows=False)

# Maximum string lengths in the serving layer, in code points.
MAX_SUB_VERTICAL_LENGTH = 100
MAX_GROUP_LENGTH = 50
MAX_BRACKET_LENGTH = 50
MAX_METRIC_LENGTH = 20


@dataclass(frozen=True)
class Dimensions:
    """The four dimension tables.

    Joins to them use no broadcast hints. Spark auto-broadcasts the bracket, year and metric tables
    based on size; the industry table grows with the data and is shuffled once it is too large.
    """

    industry: DataFrame
    bracket: DataFrame
    year: DataFrame
    metric: DataFrame


def get_current_industries(dim_industry: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the key, name, group and any ``extra_columns`` of each industry's current version."""
    columns = ("industry_key", "sub_vertical", "industry_group", *extra_columns)
    return dim_industry.filter("is_current").select(*columns)


def split_valid_industries(staged_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split staged industries into rows within the serving length limits and rejects with a reason."""
    max_lengths = {
        "sub_vertical": MAX_SUB_VERTICAL_LENGTH,
        "industry_group": MAX_GROUP_LENGTH,
    }
    reject_reason = describe_violations(
        [max_length(name, limit) for name, limit in max_lengths.items()]
    )
    is_valid = reject_reason == ""
    return staged_df.filter(is_valid), staged_df.filter(~is_valid).withColumn(
        "reject_reason", reject_reason
    )


def split_industry_conflicts(staged_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split industries into those with one group per load and conflicts, with their first and last group."""
    consistent_df, conflicts_df = INDUSTRY_DIMENSION.split_conflicts(staged_df)
    return consistent_df, conflicts_df.select(
        "sub_vertical",
        "load_date",
        col("one_value.industry_group").alias("one_group"),
        col("other_value.industry_group").alias("other_group"),
    )


def deduplicate_facts(fact_df: DataFrame) -> DataFrame:
    """Keep only facts from the benchmark and trend marts; the other two marts duplicate their cells."""
    mart_names = (tables.BENCHMARK_MART.name, tables.TREND_MART.name)
    return fact_df.filter(col("source_gold_table").isin(*mart_names))


def build_mart_measures(cells: DataFrame) -> DataFrame:
    """Build the union of the marts directly from the cells, omitting changes, ranks and premiums.

    This is all the fact table needs, and takes one scan and one shuffle instead of four mart builds.
    """
    has_bracket = col("ev_bracket").isNotNull()
    has_year = col("year").isNotNull()
    mart_names = array(
        when(has_bracket, tables.BENCHMARK_MART.name),
        when(has_bracket, tables.SIZE_MART.name),
        when(has_year, tables.TREND_MART.name),
        when(has_year & col("median_ev_ebitda").isNotNull(), tables.RANKING_MART.name),
    )
    is_benchmark = col("mart") == tables.BENCHMARK_MART.name
    is_ranking = col("mart") == tables.RANKING_MART.name
    return (
        pivot_metrics(cells)
        .withColumn("mart", explode(mart_names))
        .filter(col("mart").isNotNull())
        .withColumns(
            {
                "p25_ev_ebitda": when(is_benchmark, col("p25_ev_ebitda")),
                "p75_ev_ebitda": when(is_benchmark, col("p75_ev_ebitda")),
                "median_ev_revenue": when(~is_ranking, col("median_ev_revenue")),
            }
        )
    )


def get_distinct_years(df: DataFrame, column: str = "year") -> DataFrame:
    """Return the distinct non-null years in ``column`` as ``calendar_year``."""
    return df.select(col(column).alias("calendar_year")).dropna().distinct()


def unpivot_marts(marts_df: DataFrame) -> DataFrame:
    """Unpivot to one row per mart row and metric with a non-null median; most cells appear twice."""

    def metric_struct(code: str, p25: Column, median: Column, p75: Column) -> Column:
        return struct(
            lit(code).alias("metric_code"),
            p25.alias("p25"),
            median.alias("median_value"),
            p75.alias("p75"),
        )

    metrics = array(
        metric_struct(
            EBITDA, col("p25_ev_ebitda"), col("median_ev_ebitda"), col("p75_ev_ebitda")
        ),
        metric_struct(REVENUE, lit(None), col("median_ev_revenue"), lit(None)),
    )
    return marts_df.select(
        "sub_vertical",
        "ev_bracket",
        "year",
        inline(metrics),
        "deal_count",
        col("mart").alias("source_gold_table"),
    ).filter(col("median_value").isNotNull())


def split_valid_facts(unpivoted_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split facts into valid rows, cast to the fact staging schema, and rejects with a reason.

    Measures are rounded half up to four decimal places. Oversized values are rejected, never truncated.
    """
    reject_reason = describe_violations(
        [
            max_length("sub_vertical", MAX_SUB_VERTICAL_LENGTH),
            max_length("ev_bracket", MAX_BRACKET_LENGTH),
            *(
                fits_type(name, tables.SERVING_DECIMAL_TYPE)
                for name in ("p25", "median_value", "p75")
            ),
        ]
    )
    validated_df = unpivoted_df.withColumn("reject_reason", reject_reason)
    is_valid = col("reject_reason") == ""
    return tables.FACT_STAGING.conform(
        validated_df.filter(is_valid)
    ), validated_df.filter(~is_valid)


def build_fact(
    staged_df: DataFrame, dimensions: Dimensions, load_date: date | None
) -> DataFrame:
    """Look up surrogate keys for staged rows, using the industry's current version for all years.

    Rows with an unknown industry or metric are dropped; an unknown bracket or year gets a null key.
    """
    resolved_df = (
        staged_df.join(dimensions.metric, "metric_code")
        .join(dimensions.bracket, "ev_bracket", "left")
        .join(
            dimensions.year.withColumnRenamed("calendar_year", "year"), "year", "left"
        )
        .join(get_current_industries(dimensions.industry), "sub_vertical")
        .withColumn("load_date", lit(load_date))
    )
    return tables.FACT.conform(with_row_id(resolved_df, "valuation_key"))
