"""Deduplicating deliveries and validating them against the expected sources.

A source may deliver any number of files per landing key (ingestion date and source name). The file
to keep is selected using only the metadata columns and then joined back on its unique file id, so
a heavily skewed key never sends all of its payloads to a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    lit,
    max_by,
    octet_length,
    posexplode_outer,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from compsmith.domain import (
    BRACKET_LAYOUT,
    FAILED,
    FULL,
    INCREMENTAL,
    PASSED,
    YEARLY_LAYOUT,
)
from compsmith.functions.times import arrived_late
from compsmith.plans.calendar import ingestion_dates_subquery
from compsmith.plans.documents import extract_industry_names

LANDING_KEY = ["ingestion_date", "source_name"]


def select_deliveries(
    deliveries: DataFrame, sources: DataFrame | None = None
) -> DataFrame:
    """Select one ``file_id`` per landing key: the latest for FULL, the earliest for INCREMENTAL.

    Only the given ``sources`` are included. If omitted, all are included and treated as FULL.
    """
    delivery_summary = deliveries.groupBy(LANDING_KEY).agg(
        F.min(_arrival_order()).alias("first"),
        F.max(_arrival_order()).alias("last"),
        count("*").alias("copies"),
    )
    if sources is None:
        delivery_summary = delivery_summary.withColumn("load_type", lit(FULL))
    else:
        delivery_summary = delivery_summary.join(
            sources.select("source_name", "load_type"), "source_name"
        )
    is_incremental = col("load_type") == INCREMENTAL
    return delivery_summary.select(
        *LANDING_KEY,
        "load_type",
        when(is_incremental, col("first"))
        .otherwise(col("last"))["file_id"]
        .alias("file_id"),
        when(is_incremental, col("copies") - 1)
        .otherwise(0)
        .alias("deliveries_skipped"),
    )


def exclude_already_landed(selected: DataFrame, landed: DataFrame) -> DataFrame:
    """Drop selected INCREMENTAL deliveries whose landing key has already been loaded."""
    landed_keys = landed.select(*LANDING_KEY, lit(INCREMENTAL).alias("load_type"))
    return selected.join(landed_keys, [*LANDING_KEY, "load_type"], "left_anti")


def fetch_payloads(deliveries: DataFrame, selected: DataFrame) -> DataFrame:
    """Join the selected deliveries to their payloads.

    Materialize ``selected`` first so that Spark knows its size. Payloads are then shuffled only if
    it is too large to broadcast.
    """
    return deliveries.join(selected.drop(*LANDING_KEY), "file_id")


def from_last_copies(findings: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Filter ``findings`` to the latest delivery per landing key and prepend the key columns."""
    latest_deliveries = select_deliveries(deliveries).select("file_id", *LANDING_KEY)
    return latest_deliveries.join(findings.drop(*LANDING_KEY), "file_id")


def build_manifest(landed: DataFrame) -> DataFrame:
    """List the landed documents with their byte size and SHA-256 in place of the payload."""
    return landed.select(
        *LANDING_KEY,
        "load_type",
        "file_id",
        _payload_size_bytes().alias("size_bytes"),
        sha2("payload", 256).alias("payload_sha256"),
        "deliveries_skipped",
    )


def build_inventory(deliveries: DataFrame, sources: DataFrame) -> DataFrame:
    """List each expected or delivered landing key with its delivery count and latest file size."""
    expected = sources.select(
        explode(ingestion_dates_subquery(deliveries)).alias("ingestion_date"),
        "source_name",
        lit(True).alias("expected"),
    )
    delivered = (
        deliveries.withColumn("size", _payload_size_bytes())
        .groupBy(LANDING_KEY)
        .agg(
            count("*").alias("copies"),
            max_by("size", _arrival_order()).alias("size_bytes"),
        )
    )
    return (
        expected.join(delivered, LANDING_KEY, "full")
        .fillna({"expected": False, "copies": 0, "size_bytes": 0})
        .withColumn("file_exists", col("size_bytes") > 0)
        .select(*LANDING_KEY, "expected", "copies", "file_exists", "size_bytes")
    )


def summarize_landing(
    landed: DataFrame, sources: DataFrame, dates: DataFrame
) -> DataFrame:
    """Return a status per date in ``dates``: PASSED if every source landed a readable document."""
    layout = col("source_file")
    industry_names = col("names")
    bracket_industry_names = when(layout == BRACKET_LAYOUT, industry_names)
    # Reduce documents to their industry names before the join to avoid shuffling payloads.
    document_summaries = landed.select(
        *LANDING_KEY,
        layout,
        (_payload_size_bytes() > 0).alias("present"),
        extract_industry_names().alias("names"),
    ).join(sources.select("source_name"), "source_name")

    def count_documents_if(condition: Column) -> Column:
        return count_if(condition & (zeroifnull("position") == 0))

    is_readable = col("readable")
    daily_counts = (
        document_summaries.withColumn("readable", industry_names.isNotNull())
        .select(
            "*",
            posexplode_outer(bracket_industry_names).alias("position", "sub_vertical"),
        )
        .groupBy("ingestion_date")
        .agg(
            count_documents_if(col("present")).alias("files_present"),
            count_documents_if(is_readable).alias("files_readable"),
            count_documents_if(is_readable & (layout == BRACKET_LAYOUT)).alias(
                "bracket_documents"
            ),
            count_documents_if(is_readable & (layout == YEARLY_LAYOUT)).alias(
                "yearly_documents"
            ),
            count_distinct("sub_vertical").alias("sub_verticals_count"),
        )
    )
    expected_count = col("expected_sources")
    return (
        dates.withColumn("expected_sources", sources.agg(count("*")).scalar())
        .join(daily_counts, "ingestion_date", "left")
        .fillna(0)
        .withColumns(
            {
                "all_files_present": col("files_present") == expected_count,
                "status": when(
                    col("files_readable") == expected_count, PASSED
                ).otherwise(FAILED),
            }
        )
        .drop("files_readable")
    )


def compute_source_freshness(deliveries: DataFrame, sources: DataFrame) -> DataFrame:
    """Compute each source's readable dates, lag, longest gap and late delivery count.

    A date counts as readable if the source's latest delivery for that date is readable.
    """
    daily_status = (
        deliveries.withColumn("readable", extract_industry_names().isNotNull())
        .groupBy(LANDING_KEY)
        .agg(
            max_by("readable", _arrival_order()).alias("is_good"),
            count_if(arrived_late("landed_at", "ingestion_date")).alias("late_copies"),
        )
    )
    readable_date = when(col("is_good"), col("ingestion_date"))
    source_summary = daily_status.groupBy("source_name").agg(
        sort_array(collect_list(readable_date)).alias("good"),
        F.sum("late_copies").alias("late_copies"),
    )

    batch_dates = col("calendar")
    readable_dates = coalesce("good", array())
    positions = transform(readable_dates, lambda day: array_position(batch_dates, day))
    gaps = zip_with(
        concat(array(lit(0)), positions),
        concat(positions, array(size(batch_dates) + 1)),
        lambda start, end: end - start - 1,
    )
    return (
        sources.select("source_name")
        .join(source_summary, "source_name", "left")
        .withColumn("calendar", ingestion_dates_subquery(deliveries))
        .select(
            "source_name",
            size(readable_dates).alias("good_dates"),
            array_max(readable_dates).alias("latest_good_date"),
            datediff(array_max(batch_dates), array_max(readable_dates)).alias(
                "days_behind"
            ),
            array_max(gaps).cast("int").alias("longest_gap"),
            zeroifnull("late_copies").alias("late_copies"),
        )
    )


def _arrival_order() -> Column:
    return struct("landed_at", "file_id")


def _payload_size_bytes() -> Column:
    return zeroifnull(octet_length("payload")).cast("bigint")
