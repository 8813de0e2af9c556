"""Determine which sources to ingest from the source registry."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, col, lit, max_by, when

from compsmith.domain import FULL, INCREMENTAL


def active_sources(registry_df: DataFrame) -> DataFrame:
    """Return one row per active source, with its URL, target path and load type.

    A null ``is_active`` counts as active. A source registered more than once takes the URL and path
    of its latest active row, and is INCREMENTAL only if all its active rows have exactly that load
    type: copying a file again is harmless, while skipping one is not.
    """
    all_incremental = bool_and(col("load_type").eqNullSafe(INCREMENTAL))
    return (
        registry_df.filter(~col("is_active").eqNullSafe(False))
        .groupBy("source_name")
        .agg(
            max_by("source_url", "metadata_id").alias("source_url"),
            max_by("target_path", "metadata_id").alias("target_path"),
            when(all_incremental, INCREMENTAL).otherwise(FULL).alias("load_type"),
        )
    )


def plan_source_copies(sources_df: DataFrame, landed_today_df: DataFrame) -> DataFrame:
    """Add ``should_copy``, which is true unless the source is INCREMENTAL and has already landed."""
    landed_df = (
        landed_today_df.select("source_name")
        .distinct()
        .withColumn("already_landed", lit(True))
    )
    return (
        sources_df.join(landed_df, "source_name", "left")
        .fillna({"already_landed": False})
        .withColumn("should_copy", (col("load_type") == FULL) | ~col("already_landed"))
    )
