"""Profiling of readable documents: metadata, industry names, deal volumes and field usage.

Only the latest delivery per source and date is included. Each document is summarised first and
superseded ones are dropped afterwards, which is cheaper than shuffling payloads to deduplicate.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    flatten,
    lit,
    map_from_arrays,
    map_keys,
    map_values,
    transform,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from compsmith.domain import EBITDA, REVENUE, YEARLY_LAYOUT
from compsmith.functions.industries import is_catch_all
from compsmith.functions.numbers import parse_integer, parse_number
from compsmith.plans.documents import (
    KEYS_ONLY_SCHEMA,
    YEARLY_DOCUMENT_SCHEMA,
    parse_documents,
)
from compsmith.plans.landing import from_last_copies

# The top-level text fields of the two layouts.
_TEXT_FIELDS = (
    "generated_at",
    "schema_version",
    "license",
    "methodology",
    "source_window",
    "source",
)
_METADATA_SCHEMA = (
    "struct<data: struct<>, min_cell_n: string, min_n_per_cell: string, year_range: array<string>, "
    f"{', '.join(f'{name}: string' for name in _TEXT_FIELDS)}>"
)
_INDUSTRY_ENTRIES_SCHEMA = f"struct<data: map<string, {KEYS_ONLY_SCHEMA}>>"
_NESTED_KEYS_SCHEMA = (
    f"map<string, map<string, map<string, map<string, {KEYS_ONLY_SCHEMA}>>>>"
)


def extract_publishing_metadata(deliveries: DataFrame) -> DataFrame:
    """Extract each document's publisher, methodology, year range and minimum sample size."""
    document = col("document")

    def parse_year_at(index: int) -> Column:
        return parse_integer(try_element_at(document["year_range"], lit(index)))

    min_sample_size = coalesce(
        parse_integer(document["min_cell_n"]), parse_integer(document["min_n_per_cell"])
    )
    metadata = parse_documents(deliveries, _METADATA_SCHEMA, conforming=False).select(
        "file_id",
        "source_file",
        *(f"document.{name}" for name in _TEXT_FIELDS),
        min_sample_size.alias("min_cell_n"),
        parse_year_at(1).alias("year_from"),
        parse_year_at(-1).alias("year_to"),
    )
    return from_last_copies(metadata, deliveries).drop("file_id")


def profile_industry_names(deliveries: DataFrame) -> DataFrame:
    """Count documents and bracket or year entries per date, layout and industry.

    Catch-all industries are included and flagged.
    """
    return (
        parse_documents(deliveries, _INDUSTRY_ENTRIES_SCHEMA)
        .select("*", explode("document.data").alias("sub_vertical", "segments"))
        .withColumn("entries", zeroifnull(array_size(map_keys("segments"))))
        .transform(from_last_copies, deliveries)
        .groupBy("ingestion_date", "source_file", "sub_vertical")
        .agg(count("*").alias("documents"), F.sum("entries").alias("entries"))
        .withColumn("is_catch_all", is_catch_all(col("sub_vertical")))
    )


def summarize_deal_activity(deliveries: DataFrame) -> DataFrame:
    """Aggregate deal volume and average deal size per date and year from the yearly documents."""
    entry = col("entry")
    deals = col("deals")
    deal_value = col("deal_value")
    entries = (
        parse_documents(
            deliveries.filter(col("source_file") == YEARLY_LAYOUT),
            YEARLY_DOCUMENT_SCHEMA,
        )
        .select("*", explode("document.data").alias("sub_vertical", "years"))
        .filter(~is_catch_all(col("sub_vertical")))
        .select("*", explode("years").alias("year", "entry"))
        .withColumns(
            {
                "year": parse_integer(col("year")),
                "deals": parse_number(entry["n_deals"]),
                "deal_value": parse_number(entry["median_deal_value_m"]),
            }
        )
        .filter(entry.isNotNull() & col("year").isNotNull())
    )
    deals_with_value = when((deals > 0) & deal_value.isNotNull(), deals)
    document_totals = entries.groupBy("file_id", "year").agg(
        count("*").alias("entries"),
        count_if(entry[EBITDA].isNull() & entry[REVENUE].isNull()).alias(
            "without_multiples"
        ),
        zeroifnull(F.sum(deals)).alias("total_deals"),
        F.sum(deals_with_value).alias("valued_deals"),
        F.sum(deals_with_value * deal_value).alias("total_value"),
    )
    return (
        from_last_copies(document_totals, deliveries)
        .groupBy("ingestion_date", "year")
        .agg(
            F.sum("entries").alias("entries"),
            F.sum("without_multiples").alias("entries_without_multiples"),
            F.sum("total_deals").try_cast("bigint").alias("total_deals"),
            try_divide(F.sum("total_value"), F.sum("valued_deals")).alias(
                "avg_deal_value_m"
            ),
        )
    )


def profile_field_usage(deliveries: DataFrame) -> DataFrame:
    """Return usage counts and date ranges per layout, level (top, entry or cell) and field name."""

    def flatten_values(maps: Column) -> Column:
        return array_compact(flatten(transform(maps, map_values)))

    def flatten_keys(maps: Column) -> Column:
        return flatten(transform(maps, map_keys))

    document = col("document")
    entries = col("entries")
    levels = {
        "top": map_keys(document),
        "entry": flatten_keys(entries),
        "cell": flatten_keys(flatten_values(entries)),
    }
    names_by_level = map_from_arrays(lit(list(levels)), array(*levels.values()))
    group_columns = ("source_file", "field_level", "field_name")
    return (
        parse_documents(deliveries, _NESTED_KEYS_SCHEMA, conforming=False)
        .withColumn("entries", flatten_values(flatten_values(array(document["data"]))))
        .select("*", explode(names_by_level).alias("field_level", "names"))
        .withColumn("field_name", explode("names"))
        .groupBy(*group_columns, "file_id")
        .count()
        .transform(from_last_copies, deliveries)
        .groupBy(*group_columns)
        .agg(
            F.sum("count").alias("occurrences"),
            count("*").alias("documents"),
            count_distinct("source_name").alias("sources"),
            F.min("ingestion_date").alias("first_seen"),
            F.max("ingestion_date").alias("last_seen"),
        )
    )
